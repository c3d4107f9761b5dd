"""Word statistics of the toxicity classifier cover every text once."""

from __future__ import annotations

from tests.llm.test_text_operators import prose
from tomo.llm import toxicity


def test_counts_equal_plain_ones(spark):
    texts = [None, "", "12 !", *(prose(i, 12) for i in range(40)), *[prose(3, 12)] * 20]
    words = ["kal", "lom", "tuv", "dor", "sha", "none"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    total, having = toxicity.texts_with(docs, words)
    different = {t for t in texts if t}
    assert total == len(different)
    assert having.tolist() == [sum(w in toxicity.beginnings(t) for t in different) for w in words]
    empty_total, none = toxicity.texts_with(docs.limit(0), words)
    assert empty_total == 0 and not none.any()
