"""Toxicity classifier learnt from confirmed toxic texts and unlabelled text.

Few texts are ever labelled, and those that are not may be toxic too. So the classifier
uses positive-unlabelled learning: unlabelled texts stand for the whole corpus, of which a
known share (the class prior) is toxic, and the risk on clean texts is the risk of calling
unlabelled text toxic minus the toxic share's part in it. That difference cannot be
negative for any real classifier; when it becomes so, the model has begun to memorise, and
the step goes back on it instead.

The classifier is linear over the presence of up to ``FEATURES`` word beginnings of three
to eight letters, which also find inflected forms: those whose share of confirmed toxic
texts is several times, and significantly, their share of all different texts. It is fitted in
numpy on bounded samples of distinct texts: up to ``MOST_TOXIC`` toxic and
``MOST_UNLABELLED`` unlabelled ones, chosen by a hash of the id. Every text is then scored
whole, by all its words.

Null and empty texts have no words and get the score of a text without any feature.
Labels for unknown ids, null labels and texts without a label are simply unlabelled.
Without any confirmed toxic text all scores are 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomo.llm.batches import map_columns
from tomo.session import pin

FEATURES = 256
MOST_TOXIC = 4000
MOST_UNLABELLED = 16000
STEPS = 600
RATE = 0.05
DECAY = 1e-4
BEGINNINGS = range(3, 9)
LEAST_RATIO = 3
LEAST_DEVIATIONS = 5
TOXIC_FROM = 0.3
WORDS = re.compile(r"[^\W\d_]+")


def beginnings(text: str | None, known: Mapping[str, object] | None = None) -> set[str]:
    """The distinct word beginnings of a text in lower case, only ``known`` ones if given."""
    words = set(WORDS.findall((text or "").lower()))
    if known is None:
        return {w[:n] for w in words for n in BEGINNINGS if len(w) >= n}
    return {w[:n] for w in words for n in BEGINNINGS if w[:n] in known}


def training_sample(docs: DataFrame, toxic_ids: DataFrame) -> DataFrame:
    """``(toxic, text)``: confirmed toxic texts and unlabelled ones, as many as the module's
    bounds allow, without repeats. ``docs`` has ``doc_id`` and ``text``."""
    mixed = F.xxhash64("doc_id")
    chosen = toxic_ids.select("doc_id").distinct().orderBy(mixed, "doc_id").limit(MOST_TOXIC)
    toxic = docs.join(F.broadcast(chosen), "doc_id", "left_semi")
    parts = max(1, docs.count() // MOST_UNLABELLED)
    unlabelled = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) == 0)
    return toxic.select(F.lit(True).alias("toxic"), "text").unionByName(
        unlabelled.select(F.lit(False).alias("toxic"), "text")).where("text <> ''").groupBy(
        "toxic", F.xxhash64("text").alias("same")).agg(F.first("text").alias("text")).select(
        "toxic", "text")


def texts_with(docs: DataFrame, words: list[str]) -> tuple[int, np.ndarray]:
    """How many different texts ``docs`` has, and how many of them have each word beginning. Only
    a text's hash and the numbers of its words travel."""
    number = {w: i for i, w in enumerate(words)}

    def find(batch: pa.RecordBatch) -> dict:
        return {"same": batch.column(0), "found": [
            [-1, *(number[w] for w in beginnings(t, number))] for t in batch.column(1).to_pylist()]}

    texts = map_columns(
        docs.where("text <> ''").select(F.xxhash64("text").alias("same"), "text"), find,
        "same bigint, found array<int>", pa.schema([("same", pa.int64()), ("found", pa.list_(pa.int32()))]))
    counts = texts.groupBy("same").agg(F.min("found").alias("found")).select(
        F.explode("found").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    total = np.zeros(len(words) + 1, np.int64)
    # One row for each of the words, and one (-1) for all texts.
    for r in counts.collect():
        total[r.word] = r.n
    return int(total[-1]), total[:-1]


def telling_beginnings(sample: DataFrame, docs: DataFrame) -> list[str]:
    """The word beginnings that mark toxic texts most clearly against all texts of ``docs``. The
    sample only names those worth counting, by half the limits."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[bool, Counter] = {True: Counter(), False: Counter()}
        for batch in batches:
            for toxic, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                counts[toxic].update(beginnings(text))
        words = list(counts[True].keys() | counts[False].keys())
        yield pa.RecordBatch.from_pydict(
            {"word": pa.array(words, pa.string()),
             "p": pa.array([counts[True][w] for w in words], pa.int64()),
             "u": pa.array([counts[False][w] for w in words], pa.int64())})

    n = {r.toxic: r.n for r in sample.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, other = n.get(True, 1), n.get(False, 1)
    p, u = F.col("p") / toxic, F.col("u") / other
    both = (F.col("p") + F.col("u") + 1) / (toxic + other + 2)
    deviations = (p - u) / F.sqrt(both * (1 - both) * (1 / toxic + 1 / other))
    counts = sample.mapInArrow(count, "word string, p bigint, u bigint").groupBy("word").agg(
        F.sum("p").alias("p"), F.sum("u").alias("u")).where("p >= 5")
    near = counts.where((p >= LEAST_RATIO / 2 * u) & (deviations >= LEAST_DEVIATIONS / 2)).collect()
    words, share = [r.word for r in near], np.array([r.p for r in near]) / toxic
    texts, having = texts_with(docs, words)
    both = (share * toxic + having + 1) / (toxic + texts + 2)
    apart = (share - having / max(texts, 1)) / np.sqrt(both * (1 - both) * (1 / toxic + 1 / max(texts, 1)))
    clear = (share >= LEAST_RATIO * having / max(texts, 1)) & (apart >= LEAST_DEVIATIONS)
    ranked = sorted((-a, w) for a, w, c in zip(apart.tolist(), words, clear.tolist(), strict=True) if c)
    return [w for _, w in ranked[:FEATURES]]


def presence(texts: Iterable[str | None], words: list[str]) -> np.ndarray:
    """One row per text, one column per word, and a last column of ones."""
    number = {w: i for i, w in enumerate(words)}
    found = np.zeros((0, len(words) + 1), np.float32)
    rows = []
    for text in texts:
        row = np.zeros(len(words) + 1, np.float32)
        row[[number[w] for w in beginnings(text, number)]] = 1
        row[-1] = 1
        rows.append(row)
    return np.stack(rows) if rows else found


def fit(toxic: np.ndarray, unlabelled: np.ndarray, prior: float) -> np.ndarray:
    """Weights of a logistic classifier with the least non-negative risk."""
    weights = np.zeros(toxic.shape[1], np.float32)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        of_toxic, of_any = toxic @ weights, unlabelled @ weights
        # Slopes of log(1 + e^-z) (called toxic) and log(1 + e^z) (called clean).
        toxic_as_clean = toxic.T @ (1 / (1 + np.exp(-of_toxic))) / len(toxic)
        toxic_as_toxic = toxic_as_clean - toxic.mean(axis=0)
        any_as_clean = unlabelled.T @ (1 / (1 + np.exp(-of_any))) / len(unlabelled)
        clean_risk = np.logaddexp(0, of_any).mean() - prior * np.logaddexp(0, of_toxic).mean()
        clean = any_as_clean - prior * toxic_as_clean
        slope = prior * toxic_as_toxic + clean if clean_risk >= 0 else -clean
        slope[:-1] += DECAY * weights[:-1]
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope ** 2
        weights -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return weights


def train_toxicity(docs: DataFrame, labels: DataFrame) -> tuple[list[str], np.ndarray]:
    """Feature beginnings and weights from ``docs`` (``doc_id``, ``text``) and those ``labels``
    (``doc_id``, ``toxic``) that may be learnt from."""
    prior = labels.where("toxic is not null").agg(F.avg(F.col("toxic").cast("double"))).head()[0]
    sample = pin(training_sample(docs.select("doc_id", "text"), labels.where("toxic = 1")))
    if not prior or not sample.where("toxic").count():
        return [], np.array([-np.inf])
    words = telling_beginnings(sample, docs)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.packbits(presence(batch.column(1).to_pylist(), words) > 0, axis=1)
            yield pa.RecordBatch.from_pydict({"toxic": batch.column(0),
                                              "bits": [r.tobytes() for r in found]})

    table = sample.mapInArrow(rows, "toxic boolean, bits binary").toPandas()
    bits = np.stack([np.frombuffer(b, np.uint8) for b in table["bits"]])
    matrix = np.unpackbits(bits, axis=1, count=len(words) + 1).astype(np.float32)
    toxic = table["toxic"].to_numpy(bool)
    return words, fit(matrix[toxic], matrix[~toxic] if (~toxic).any() else matrix, float(prior))


def score_toxicity(docs: DataFrame, words: list[str], weights: np.ndarray, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """``(doc_id, score, predicted)`` for every row of ``docs``."""
    weight, base = dict(zip(words, weights.tolist(), strict=False)), float(weights[-1])

    def score(batch: pa.RecordBatch) -> dict:
        total = np.array([base + sum(weight[w] for w in beginnings(t, weight))
                          for t in batch.column(1).to_pylist()])
        shares = 1 / (1 + np.exp(-np.clip(total, -500, 500)))
        return {"doc_id": batch.column(0), "score": shares,
                "predicted": (shares >= TOXIC_FROM).astype(np.int32)}

    return map_columns(docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), text), score,
                       "doc_id bigint, score double, predicted int",
                       pa.schema([("doc_id", pa.int64()), ("score", pa.float64()),
                                  ("predicted", pa.int32())]))
