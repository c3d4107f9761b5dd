"""Consecutive surrogate keys (1, 2, 3, ... without gaps) in a chosen order.

A global ``row_number()`` would move the whole table into one task, and
``monotonically_increasing_id()`` leaves gaps. Instead:

1. sort the rows with a range-partitioned ``orderBy`` (parallel, spills),
2. tag each row with its position (Spark's increasing id: the partition above
   33 bits for the place in it) and pin the columns to keep with a checkpoint,
   so the sampled range bounds cannot change between the next two steps,
3. count rows per partition (one row per partition) and turn the counts into
   running offsets,
4. broadcast the offsets (their size is the partition count) and add them.

Rows equal in every ordering column are interchangeable: they get distinct ids
in an unspecified order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tomo.session import pin

# Bits of an increasing id below the number of its partition.
PLACE_BITS = 33


def _order(c: Column | str) -> Column:
    return F.col(c).asc_nulls_first() if isinstance(c, str) else c


def assign_ids(df: DataFrame, order_by: list[Column | str], id_col: str = "id",
               start: int = 1, keep: list[str] | None = None) -> DataFrame:
    """Prepend ``id_col`` numbering the rows from ``start`` in ``order_by`` order
    (ascending, NULLs first, binary string order). ``keep`` names the columns to
    return, all by default; those that only order the rows need not be stored."""
    columns = df.columns if keep is None else keep
    tagged = pin(df.orderBy(*[_order(c) for c in order_by]).select(
        F.monotonically_increasing_id().alias("_pos"), *columns)).withColumn(
        "_part", F.shiftright("_pos", PLACE_BITS))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"),
                                         F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", "_first",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_part")
    new_id = (F.lit(start).cast("bigint") + F.col("_offset")
              + (F.col("_pos") - F.col("_first"))).alias(id_col)
    return numbered.select(new_id, *columns)
