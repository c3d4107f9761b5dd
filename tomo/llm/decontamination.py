"""Find documents that contain benchmark items, even with some words replaced.

Seeds are hashes of four words at fixed distances (``MASKS``); the words between are
ignored, so a replaced word spoils only the seeds that look at it. Every word position of
every document is hashed and looked up among the benchmark's seeds. A hit fixes how
document and item lie against each other, and the words around it are then compared in
place: a document contains an item if at least ``LEAST_SHARE`` of up to ``WINDOW`` item
words around a hit agree.

Everything is made of Spark's own functions. The benchmark's seeds are sent to the
documents in blocks of at most ``SEEDS_AT_ONCE`` rows, one pass over the documents for each
block, so documents never travel and a benchmark of any size works.

Words are what stands between ASCII white space, in lower case. Null and empty texts
contain nothing; items with fewer words than a seed covers are too short to prove anything
and are skipped. Items and documents may repeat.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tomo.session import pin

# Word offsets that a seed looks at.
MASKS = ((0, 1, 2, 4), (0, 1, 4, 6), (0, 2, 3, 7))
WINDOW = 24
LEAST_SHARE = 0.8
SEEDS_AT_ONCE = 1_000_000
# Up to so many contaminated texts, their hashes are sent to the documents.
MAX_SENT_TEXTS = 1_000_000


def words_of(text: str) -> Column:
    """The words of a text; one empty word if there is none."""
    lower = F.lower(F.coalesce(F.col(text), F.lit("")))
    return F.split(F.trim(F.regexp_replace(lower, r"[\x20\x09-\x0D]+", " ")), " ")


def _seeds(rows: DataFrame) -> DataFrame:
    """``rows`` (with ``words``) once per seed, with its position ``at`` and hash ``seed``."""
    span = max(map(max, MASKS))
    at = rows.select("*", F.posexplode("words").alias("at", "word")).drop("word") \
        .where(F.col("at") < F.size("words") - span)
    return at.select("*", F.explode(F.array(*[
        F.xxhash64(F.lit(i), *[F.get("words", F.col("at") + o) for o in mask])
        for i, mask in enumerate(MASKS)])).alias("seed"))


def benchmark_overlaps(docs: DataFrame, items: DataFrame, keep: list[str],
                       text: str = "text") -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``item_id``, ``start`` (the document's word where
    the item begins, negative if its beginning is missing), ``same`` and ``compared`` words, for
    every verified hit. ``items`` has ``item_id`` and ``text``."""
    known = pin(items.select("item_id", words_of("text").alias("words")).distinct()
                .withColumn("item", F.monotonically_increasing_id()))
    # The item's word from which on a hit at ``item_at`` is compared.
    first = F.greatest(F.lit(0), F.least(F.col("at") - WINDOW // 2, F.size("words") - WINDOW))
    seeds = pin(_seeds(known).select("item", "seed", F.col("at").alias("item_at"), first.alias("first")))
    blocks = max(1, math.ceil(seeds.count() / SEEDS_AT_ONCE))
    found = []
    for block in range(blocks):
        part = F.pmod(F.xxhash64("item"), F.lit(blocks)) == block
        rows = docs.select(*[F.col(c).alias(f"_{c}") for c in keep], words_of(text).alias("words"))
        hits = _seeds(rows).join(F.broadcast(seeds.where(part)), "seed")
        # A hit takes along only the words it is compared with: long texts have many hits.
        start = F.col("at") - F.col("item_at")
        begin = start + F.col("first")
        missing = F.least(begin, F.lit(0))
        hits = hits.select(*[f"_{c}" for c in keep], "item", "first", start.alias("start"),
                           missing.alias("missing"),
                           F.slice("words", begin - missing + 1, missing + WINDOW).alias("near"))
        hits = hits.join(F.broadcast(known.where(part).withColumnRenamed("words", "own")), "item")
        same = F.aggregate(
            F.transform(F.slice("own", F.col("first") + 1, WINDOW),
                        lambda w, i: (F.get("near", F.col("missing") + i) == w).cast("int")),
            F.lit(0), lambda n, x: n + F.coalesce(x, F.lit(0)))
        found.append(hits.select(
            *[F.col(f"_{c}").alias(c) for c in keep], "item_id", "start",
            same.alias("same"), F.least(F.size("own"), F.lit(WINDOW)).alias("compared")))
    return functools.reduce(DataFrame.unionByName, found).where(
        F.col("same") >= LEAST_SHARE * F.col("compared"))


def contaminated_documents(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """``(doc_id, item_id, first_word, share)``: every document with every item it contains, the
    item's first place and the greatest share of words that agree."""
    hits = benchmark_overlaps(docs, items, [doc_id])
    return hits.groupBy(F.col(doc_id).cast("bigint").alias("doc_id"), "item_id").agg(
        F.min("start").alias("first_word"), F.max(F.col("same") / F.col("compared")).alias("share"))


def without_benchmark(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, with all their columns."""
    def key() -> Column:
        return F.xxhash64(F.coalesce(F.col(text), F.lit("")))

    hashed = docs.select(text, key().alias("text_hash"))
    bad = pin(benchmark_overlaps(hashed, items, ["text_hash"], text).select("text_hash").distinct())
    if bad.count() <= MAX_SENT_TEXTS:
        bad = F.broadcast(bad)
    return docs.join(bad, key() == bad["text_hash"], "left_anti")
