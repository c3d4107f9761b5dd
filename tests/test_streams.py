"""Streams give the batch jobs' rows, and a crash between writing a batch and
committing it neither loses nor repeats anything after a restart."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.errors import StreamingQueryException

from tests.conftest import assert_same_rows, delivery, spark_rows
from tomo.bookstore import Bookstore
from tomo.plans import commerce
from tomo.schemas import STORE_SCHEMAS
from tomo.session import pin
from tomo.streaming import (
    BatchSink,
    start_basket_stream,
    start_campaign_stream,
    start_feed_stream,
    start_rating_stream,
)


def split_into_files(spark, root, name, parts=3):
    """Write one request table as several files, the way requests arrive."""
    folder = tempfile.mkdtemp(prefix=f"tomo-{name}-")
    df = spark.read.parquet(f"{root}/{name}.parquet")
    part = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    for i in range(parts):
        df.where(part == i).write.parquet(f"{folder}/in/{i}")
    return f"{folder}/in/*"


class CrashOnce:
    """Fails the first time it sees ``batch``, after outputs are written."""

    def __init__(self, batch: int):
        self.batch, self.fired = batch, False

    def __call__(self, batch_id: int) -> None:
        if batch_id == self.batch and not self.fired:
            self.fired = True
            raise RuntimeError("simulated executor loss before commit")


def run_with_restart(start, out):
    crash = CrashOnce(1)
    with pytest.raises(StreamingQueryException):
        start(f"{out}/sink", f"{out}/ck", crash).awaitTermination()
    assert crash.fired
    start(f"{out}/sink", f"{out}/ck", None).awaitTermination()
    return BatchSink(start.spark, f"{out}/sink")


@pytest.fixture(scope="module")
def store(spark):
    return Bookstore.from_folder(spark, delivery("sf0.001"))


def test_rating_stream_survives_restart(spark, store):
    books, editions = pin(store.books), pin(store.editions)
    source = split_into_files(spark, store.raw.root, "rating_requests")

    def start(sink, ck, hook):
        return start_rating_stream(spark, source, books, editions, sink, ck,
                                   max_files_per_trigger=1, on_batch=hook)
    start.spark = spark
    sink = run_with_restart(start, tempfile.mkdtemp(prefix="tomo-rs-"))
    got = sink.read("scores", STORE_SCHEMAS["scores"])
    assert_same_rows(spark_rows(got), spark_rows(store.scores), "scores")
    rejects = sink.read("rejects", store.rating_intake[1].schema)
    assert_same_rows(spark_rows(rejects), spark_rows(store.rating_intake[1]), "rejects")


def _without_id(df):
    return df.select([c for c in df.columns if c not in ("id", "invoiceid")])


def test_feed_stream_survives_restart(spark, store):
    editions, users, discounts = pin(store.editions), pin(store.users), pin(store.discounts)
    source = split_into_files(spark, store.raw.root, "feed_lines")
    max_id = store.sales_extent[1]

    def start(sink, ck, hook):
        return start_feed_stream(spark, source, editions, users, discounts, max_id, sink, ck,
                                 max_files_per_trigger=1, on_batch=hook)
    start.spark = spark
    sink = run_with_restart(start, tempfile.mkdtemp(prefix="tomo-fs-"))
    got = sink.read("sales", STORE_SCHEMAS["sales"])
    batch = store.feed[0]
    cols = [c for c in got.columns if c != "id"]
    assert_same_rows(spark_rows(got.select(cols)), spark_rows(batch.select(cols)), "feed")
    ids = [r["id"] for r in got.select("id").collect()]
    assert len(ids) == len(set(ids)) and min(ids) > max_id


def test_basket_stream_survives_restart(spark, store):
    users, editions = pin(store.users), pin(store.editions)
    source = split_into_files(spark, store.raw.root, "basket_requests")
    max_invoice, max_id = store.sales_extent

    def start(sink, ck, hook):
        return start_basket_stream(spark, source, users, editions, max_invoice, max_id, sink, ck,
                                   max_files_per_trigger=1, on_batch=hook)
    start.spark = spark
    sink = run_with_restart(start, tempfile.mkdtemp(prefix="tomo-bs-"))
    got = sink.read("sales", STORE_SCHEMAS["sales"])
    batch, _ = commerce.basket_purchases(store.raw.basket_requests, store.users, store.editions,
                                         max_invoice, max_id)
    assert_same_rows(spark_rows(_without_id(got)), spark_rows(_without_id(batch)), "baskets")
    rows = got.collect()
    assert len({r["id"] for r in rows}) == len(rows) and min(r["id"] for r in rows) > max_id
    assert min(r["invoiceid"] for r in rows) > max_invoice


def test_campaign_stream_survives_restart(spark, store):
    editions = pin(store.editions)
    source = split_into_files(spark, store.raw.root, "discount_requests")

    def start(sink, ck, hook):
        return start_campaign_stream(spark, source, editions, sink, ck,
                                     max_files_per_trigger=1, on_batch=hook)
    start.spark = spark
    sink = run_with_restart(start, tempfile.mkdtemp(prefix="tomo-cs-"))
    got = sink.read("discounts", STORE_SCHEMAS["discounts"])
    batch, rejects = store.campaigns
    assert_same_rows(spark_rows(got.drop("id")), spark_rows(batch.drop("id")), "discounts")
    ids = [r["id"] for r in got.select("id").collect()]
    assert len(ids) == len(set(ids))
    got_rejects = sink.read("rejects", rejects.schema)
    assert_same_rows(spark_rows(got_rejects), spark_rows(rejects), "campaign rejects")
