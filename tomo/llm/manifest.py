"""A Merkle manifest: one digest for a whole dataset, and for every row the digests that
prove the row belongs to it.

Each row becomes a leaf, the SHA-256 of its fields. The leaves of a tree (say, of one
language), in order, are hashed ``BRANCH`` at a time until one digest is left, the tree's
subroot; the subroots, in order of their trees, are hashed the same way into the root.

Leaves are dealt into aligned blocks of ``BLOCK``. A block keeps each of its levels as one
string of fixed-width hexadecimal digests: substrings of ``BRANCH`` digests give the next
level, and the parts to the left and right of a digest are its siblings. The blocks' own
digests are the leaves of the next, ``BLOCK`` times smaller round. So a tree may hold all rows,
and still no task sees more than a block.

Null trees come first. Rows with equal order values are ordered by their digest; equal rows are
leaves of their own. An empty table gives an empty manifest.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tomo.session import pin

BRANCH = 8
# Three levels.
BLOCK = BRANCH ** 3

DIGEST = 64
NEXT_LEVEL = f"""array_join(transform(sequence(0, (length({{0}}) - 1) div {BRANCH * DIGEST}),
    i -> sha2(substring({{0}}, i * {BRANCH * DIGEST} + 1, {BRANCH * DIGEST}), 256)), '')"""
# The siblings of the node over leaf ``at`` in every level of its block.
SIBLINGS = f"""transform(levels, (level, height) -> named_struct(
    'before', substring(level, (shiftright(at, 3 * height) div {BRANCH}) * {BRANCH * DIGEST} + 1,
                        shiftright(at, 3 * height) % {BRANCH} * {DIGEST}),
    'after', substring(level, (shiftright(at, 3 * height) + 1) * {DIGEST} + 1,
                       ({BRANCH - 1} - shiftright(at, 3 * height) % {BRANCH}) * {DIGEST})))"""

PATH = "array<struct<before: string, after: string>>"


def record_digest(fields: Sequence[str]) -> Column:
    """SHA-256 of the fields: ``-`` for a null, else the value's length in bytes, a colon and
    the value."""
    texts = [F.col(f"`{name}`").cast("string") for name in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t),
                                        F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path give."""
    return F.aggregate(path, leaf, lambda digest, siblings: F.sha2(
        F.concat(siblings["before"], digest, siblings["after"]), 256))


def _number(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` in their tree, from 0, and the tree's number of rows
    (``total``). A sort by ranges splits even a tree that holds all rows."""
    ordered = pin(rows.orderBy("tree", *order).select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")))
    counts = ordered.groupBy("part", "tree").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("part", "tree", F.sum("n").over(tree).alias("total"), (
        F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return ordered.join(starts, ["part", "tree"]).select(
        *rows.columns, (F.col("row") + F.col("shift")).alias("place"), "total")


def _prove(leaves: DataFrame, single: bool = False) -> DataFrame:
    """``leaves`` (tree, place, total, digest, own) with the siblings on their path, the subroot
    and the root. ``single`` says that there is one tree, whose subroot is the root."""
    largest = leaves.agg(F.max("total")).first()[0] or 0
    blocks = leaves.groupBy("tree", F.expr(f"place div {BLOCK}").alias("block")).agg(
        F.max("total").alias("total"),
        F.sort_array(F.collect_list(F.struct("place", "digest", "own"))).alias("nodes"))
    blocks = blocks.withColumn("level_0", F.array_join("nodes.digest", ""))
    for i in range(3):
        blocks = blocks.withColumn(f"level_{i + 1}", F.expr(NEXT_LEVEL.format(f"level_{i}")))
    # A tree within one block is complete as soon as one digest is left.
    goes_on = F.col("total") > BLOCK
    levels = [F.col(f"level_{i}") for i in range(4)]
    complete = [F.when(~goes_on & (F.length(level) == DIGEST), level) for level in levels[:3]]
    blocks = pin(blocks.select(
        "tree", "block", "total", "nodes",
        F.filter(F.array(*levels[:3]), lambda level: goes_on | (F.length(level) > DIGEST)).alias("levels"),
        F.coalesce(*complete, levels[3]).alias("top")))

    if largest > BLOCK:
        above = _prove(blocks.select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("total") / BLOCK).alias("total"),
            F.col("top").alias("digest"), F.lit(None).alias("own")), single)
        above = above.select("tree", F.col("place").alias("block"), "path", "subroot", "root")
    elif single:
        above = blocks.select("tree", "block", F.array().cast(PATH).alias("path"),
                              F.col("top").alias("subroot"), F.col("top").alias("root"))
    else:
        trees = _number(blocks.select(F.lit("").alias("tree"), F.col("top").alias("digest"),
                                      F.col("tree").alias("own")), ["own"])
        above = _prove(trees, single=True).select(
            F.col("own").alias("tree"), F.lit(0).cast("bigint").alias("block"), "path",
            F.col("digest").alias("subroot"), "root")
    above = above.withColumnRenamed("path", "upper_path")
    return (blocks.join(above, ["tree", "block"])
            .select("*", F.posexplode("nodes").alias("at", "node"))
            .select("tree", "node.*", F.concat(F.expr(SIBLINGS), "upper_path").alias("path"), "subroot", "root"))


def dataset_manifest(rows: DataFrame, fields: Sequence[str], key: str, tree: str,
                     received: Mapping[str, str] | None = None) -> DataFrame:
    """``(<key>, leaf, path, subroot, root, folded_root, verified)`` for every row.

    ``fields`` make up the leaf; ``tree`` names the column whose values have a subroot each, and
    ``key`` the order within them. ``path`` holds the siblings of every level, as strings
    of digests ``before`` and ``after`` the row's own. To check a copy of the data, give its
    values as further columns: ``received`` maps a field to the column with its copy.
    ``folded_root`` is the root that the copy's leaf gives with the original siblings.
    """
    received = received or {}
    leaves = pin(rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(f"`{tree}`").cast("string")), F.lit("")).alias("tree"),
        record_digest(fields).alias("digest"),
        F.struct(F.col(f"`{key}`").alias("key"), record_digest(
            [received.get(name, name) for name in fields]).alias("copy")).alias("own")))
    proofs = _prove(_number(leaves, ["own.key", "digest"]))
    return proofs.select(
        F.col("own.key").alias(key), F.col("digest").alias("leaf"), "path", "subroot", "root",
        fold(F.col("own.copy"), F.col("path")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
