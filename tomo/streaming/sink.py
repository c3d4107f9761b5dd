"""Exactly-once output for ``foreachBatch`` streams.

Spark's checkpoint guarantees that after a restart the last unfinished
micro-batch is replayed with the same batch id and the same input files. Each
batch writes its outputs into a fresh attempt folder and then appends one row
``(batch_id, attempt)`` to a small commit table; a replayed batch that finds
its id committed does nothing. Readers only see committed attempts, so output
from an attempt that died before committing is never read, and nothing is
ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tomo.sources.store import read_if_present

_BATCH = [T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.StringType())]
# A commit also holds the greatest numbers given so far, for the next batch to continue.
_COMMITS = T.StructType([*_BATCH, T.StructField("last_id", T.LongType()),
                         T.StructField("last_invoice", T.LongType())])


class BatchSink:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> DataFrame:
        commits = read_if_present(self.spark, _COMMITS, f"{self.root}/_commits")
        return self.spark.createDataFrame([], _COMMITS) if commits is None else commits

    def last_numbers(self) -> tuple[int, int]:
        """The greatest id and invoice number of all committed batches, 0 if none."""
        row = self._commits().agg(F.max("last_id"), F.max("last_invoice")).first()
        return row[0] or 0, row[1] or 0

    def _numbers(self, name: str, batch_id: int, attempt: str) -> tuple[int | None, int | None]:
        rows = self.spark.read.parquet(f"{self.root}/{name}/batch_id={batch_id}/attempt={attempt}")
        invoice = F.max("invoiceid") if "invoiceid" in rows.columns else F.lit(None)
        return tuple(rows.agg(F.max("id"), invoice).first())

    def is_committed(self, batch_id: int) -> bool:
        return self._commits().where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def new_attempt(self) -> str:
        return uuid.uuid4().hex

    def write(self, name: str, batch_id: int, attempt: str, df: DataFrame,
              partition_by: str | None = None, sort_by: str | None = None) -> None:
        """Write one batch output into its attempt folder, optionally laid out
        in folders by ``partition_by`` and sorted by ``sort_by`` inside them."""
        path = f"{self.root}/{name}/batch_id={batch_id}/attempt={attempt}"
        if partition_by is None:
            df.write.parquet(path)
            return
        keys = [k for k in (partition_by, sort_by) if k]
        # Ranging on the other columns too splits a hot key over several tasks.
        (df.repartitionByRange(*keys, *[c for c in df.columns if c not in keys]).sortWithinPartitions(*keys)
         .write.partitionBy(partition_by).parquet(path))

    def commit(self, batch_id: int, attempt: str, numbered: str | None = None) -> None:
        """Publish a batch. ``numbered`` names the output whose ids the next batch continues."""
        numbers = self._numbers(numbered, batch_id, attempt) if numbered else (None, None)
        (self.spark.createDataFrame([(batch_id, attempt, *numbers)], _COMMITS).coalesce(1)
         .write.mode("append").parquet(f"{self.root}/_commits"))

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """All committed rows of one output, in ``schema``."""
        full = T.StructType(list(schema.fields) + _BATCH)
        rows = read_if_present(self.spark, full, f"{self.root}/{name}")
        if rows is None:
            return self.spark.createDataFrame([], schema)
        committed = self._commits().select("batch_id", "attempt").distinct()
        return rows.join(committed, ["batch_id", "attempt"], "left_semi").select(
            *[f.name for f in schema.fields])
