"""Continuous versions of the rating, feed, basket and campaign jobs.

Each stream reads newly arrived request files, joins every micro-batch to fixed
lookup tables (books, editions, users, discounts) and writes accepted rows and
refusals through a ``BatchSink``. The batch logic is exactly the batch job's,
applied to the micro-batch. Every commit holds the greatest id and invoice number given
so far, and the next batch continues from there. No watermark is set: a request that
arrives late is processed like any other.

``on_batch`` (optional) is called with the batch id after a batch's outputs are
written and before they are committed; a monitoring hook, and the place where
a failure shows that an uncommitted batch is replayed, not lost or doubled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tomo.plans import commerce, ratings
from tomo.schemas import REQUEST_LAYOUTS
from tomo.streaming.sink import BatchSink


def read_requests_stream(spark: SparkSession, path: str, name: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files of one request table under ``path`` (a folder or glob)."""
    reader = spark.readStream.schema(REQUEST_LAYOUTS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


# Outputs laid out for lookups: name -> (folder column, sort column).
LAYOUTS = {"scores": ("score", "title")}


def _start(source: DataFrame, sink: BatchSink, process: Callable, checkpoint: str,
           available_now: bool, on_batch: Callable[[int], None] | None,
           numbered: str | None = None) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        if sink.is_committed(batch_id):
            return
        attempt = sink.new_attempt()
        for name, df in process(batch, *sink.last_numbers()).items():
            partition_by, sort_by = LAYOUTS.get(name, (None, None))
            sink.write(name, batch_id, attempt, df, partition_by, sort_by)
        if on_batch is not None:
            on_batch(batch_id)
        sink.commit(batch_id, attempt, numbered)

    writer = source.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime="30 seconds"))
    return writer.start()


def start_rating_stream(spark: SparkSession, source: str, books: DataFrame, editions: DataFrame,
                        sink_root: str, checkpoint: str, max_files_per_trigger: int | None = None,
                        available_now: bool = True,
                        on_batch: Callable[[int], None] | None = None) -> StreamingQuery:
    """Accept rating requests into ``scores``; refusals go to ``rejects``."""
    def process(batch: DataFrame, last_id: int, last_invoice: int) -> dict[str, DataFrame]:
        accepted, rejects = ratings.rating_intake(batch, books, editions)
        return {"scores": accepted, "rejects": rejects}

    stream = read_requests_stream(spark, source, "rating_requests", max_files_per_trigger)
    return _start(stream, BatchSink(spark, sink_root), process, checkpoint, available_now,
                  on_batch)


def start_feed_stream(spark: SparkSession, source: str, editions: DataFrame, users: DataFrame,
                      discounts: DataFrame, max_sales_id: int, sink_root: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True,
                      on_batch: Callable[[int], None] | None = None) -> StreamingQuery:
    """Price arriving feed lines into ``sales``; refused lines go to ``rejects``."""
    def process(batch: DataFrame, last_id: int, last_invoice: int) -> dict[str, DataFrame]:
        rows, rejects = commerce.sales_feed_pricing(
            batch, editions, users, discounts, max(max_sales_id, last_id))
        return {"sales": rows, "rejects": rejects}

    stream = read_requests_stream(spark, source, "feed_lines", max_files_per_trigger)
    return _start(stream, BatchSink(spark, sink_root), process, checkpoint, available_now,
                  on_batch, numbered="sales")


def start_basket_stream(spark: SparkSession, source: str, users: DataFrame, editions: DataFrame,
                        max_invoice: int, max_sales_id: int, sink_root: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True,
                        on_batch: Callable[[int], None] | None = None) -> StreamingQuery:
    """Record arriving baskets into ``sales``; refused items go to ``rejects``."""
    def process(batch: DataFrame, last_id: int, last_invoice: int) -> dict[str, DataFrame]:
        rows, rejects = commerce.basket_purchases(batch, users, editions,
                                                  max(max_invoice, last_invoice),
                                                  max(max_sales_id, last_id))
        return {"sales": rows, "rejects": rejects}

    stream = read_requests_stream(spark, source, "basket_requests", max_files_per_trigger)
    return _start(stream, BatchSink(spark, sink_root), process, checkpoint, available_now,
                  on_batch, numbered="sales")


def start_campaign_stream(spark: SparkSession, source: str, editions: DataFrame, sink_root: str,
                          checkpoint: str, max_files_per_trigger: int | None = None,
                          available_now: bool = True,
                          on_batch: Callable[[int], None] | None = None) -> StreamingQuery:
    """Turn arriving campaigns into ``discounts``; refused elements go to ``rejects``."""
    def process(batch: DataFrame, last_id: int, last_invoice: int) -> dict[str, DataFrame]:
        rows, rejects = commerce.discount_campaigns(batch, editions,
                                                    start=1 + last_id)
        return {"discounts": rows, "rejects": rejects}

    stream = read_requests_stream(spark, source, "discount_requests", max_files_per_trigger)
    return _start(stream, BatchSink(spark, sink_root), process, checkpoint, available_now,
                  on_batch, numbered="discounts")
