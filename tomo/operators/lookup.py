"""Organise a table for lookups by key, and look keys up.

Instead of a hand-kept index, a table is laid out so that Spark skips what a
lookup does not need: a low-cardinality key (a score from 1 to 100) becomes
Parquet partition folders, so a lookup reads one folder; a high-cardinality key
(a title) is range-partitioned and sorted, so Parquet min/max statistics let the
scan skip row groups. With a ``tie_key`` that tells rows of one key apart, a hot key is split
across several files, so no single task writes a third of the table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cluster_by_key(df: DataFrame, path: str, partition_key: str | None = None,
                   sort_key: str | None = None, mode: str = "append",
                   tie_key: str | None = None) -> None:
    """Write ``df`` to ``path`` laid out for lookups by the given keys."""
    keys = [k for k in (partition_key, sort_key) if k]
    ranges = [*keys, tie_key] if tie_key else keys
    laid = df.repartitionByRange(*ranges).sortWithinPartitions(*keys) if keys else df
    writer = laid.write.mode(mode)
    if partition_key:
        writer = writer.partitionBy(partition_key)
    writer.parquet(path)


def lookup_by_key(df: DataFrame, key: str, values: Iterable | DataFrame) -> DataFrame:
    """All rows whose ``key`` equals one of ``values``; none for absent keys.

    A short list becomes an ``IN`` filter pushed into the scan; a DataFrame of
    keys becomes a semi join, which adaptive execution broadcasts when the key
    set is small.
    """
    if isinstance(values, DataFrame):
        keys = values.select(F.col(values.columns[0]).alias(key)).distinct()
        return df.join(keys, key, "left_semi")
    return df.where(F.col(key).isin(list(values)))
