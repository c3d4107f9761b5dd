"""Matches of ratings with the same score."""

from __future__ import annotations

from pyspark.sql import functions as F

from tomo.plans import ratings


def test_matches_of_one_score_are_made_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(ratings, "MATCHES_AT_ONCE", 500, raising=False)
    rows = [(i, "isbn", "A" if i % 10 == 0 else f"t{i}", 7 if i < 200 else 8, 1) for i in range(205)]
    scores = spark.createDataFrame(rows, "seq long, isbn string, title string, score int, book_id long")
    found = ratings.title_score_matches(scores, "A").withColumn("task", F.spark_partition_id()).collect()
    assert sorted(tuple(r)[:4] for r in found) == sorted(
        (a[0], b[0], a[3], b[2]) for a in rows for b in rows if a[2] == "A" and a[3] == b[3])
    assert len({r.task for r in found if r.score == 7}) > 2
    assert ratings.title_score_matches(scores, "none").count() == 0
