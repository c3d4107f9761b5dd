"""The Merkle manifest against a plain version that hashes whole levels."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tomo.llm.manifest import dataset_manifest

FIELDS = ("doc_id", "lang", "text")


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The last digest, and every leaf's siblings level by level."""
    paths, level, at = [[] for _ in nodes], nodes, list(range(len(nodes)))
    while len(level) > 1:
        for path, i in zip(paths, at, strict=True):
            run = level[i - i % 8:i - i % 8 + 8]
            path.append(("".join(run[:i % 8]), "".join(run[i % 8 + 1:])))
        level, at = [digest(*level[i:i + 8]) for i in range(0, len(level), 8)], [i // 8 for i in at]
    return level[0], paths


def plain_manifest(rows: list[tuple]) -> dict[int, tuple]:
    trees: dict = {}
    for row in sorted(rows, key=lambda r: r[0]):
        trees.setdefault(row[1], []).append(row)
    order = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    lower = {t: climb([leaf(r) for r in trees[t]]) for t in order}
    root, upper = climb([lower[t][0] for t in order])
    return {row[0]: (leaf(row), path + upper[i], lower[t][0], root)
            for i, t in enumerate(order) for row, path in zip(trees[t], lower[t][1], strict=True)}


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 8, None: 1}, {"a": 9, "b": 65, "": 2},
                                   {"a": 513, None: 512, "é": 5, "z": 1}, {"a": 4700, "b": 3}])
def test_manifest_equals_plain_version(spark, sizes):
    rows, number = [], 0
    for lang, size in sizes.items():
        for _ in range(size):
            number += 7
            rows.append((number * 31 % 100_003, lang, None if number % 5 == 0 else "é\n" * (number % 4)))
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(5)
    found = dataset_manifest(docs, FIELDS, "doc_id", "lang").collect()
    assert {r.doc_id: (r.leaf, [tuple(s) for s in r.path], r.subroot, r.root) for r in found} == plain_manifest(rows)
    assert len(found) == len(rows) and all(r.verified and r.folded_root == r.root for r in found)


def test_altered_copies_do_not_verify(spark):
    docs = spark.range(700).select(
        F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.lit("Text").alias("text"),
        F.when(F.col("id") % 3 == 0, "text").otherwise("Text").alias("received"),
        F.lit("clash").alias("path"), F.lit("clash").alias("tree"))
    found = dataset_manifest(docs, FIELDS, "doc_id", "lang", {"text": "received"}).collect()
    assert {r.doc_id for r in found if not r.verified} == set(range(0, 700, 3))


def test_repeated_rows_null_keys_and_empty_tables(spark):
    schema = "doc_id long, lang string, text string"
    rows = [(None, None, None), (None, None, None), (4, None, "x"), (4, None, "x")]
    found = dataset_manifest(spark.createDataFrame(rows, schema), FIELDS, "doc_id", "lang").collect()
    assert len(found) == 4 and all(r.verified for r in found)
    assert dataset_manifest(spark.createDataFrame([], schema), FIELDS, "doc_id", "lang").count() == 0
