"""The live store ends with the same rows in any order of arrival and after a crash."""

from __future__ import annotations

import itertools
import tempfile
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, delivery, spark_rows
from tests.edge_store import write_edge_store
from tests.test_streams import CrashOnce, split_into_files
from tomo import jobs
from tomo.bookstore import Bookstore
from tomo.plans import commerce, sales
from tomo.sources import TableStore
from tomo.streaming import current_sales, current_users, open_live_store, settle, start_live_store
from tomo.streaming.live import REQUESTS


def without_numbers(df):
    """Sales rows with the invoices of the baskets, which have no date, left out."""
    return spark_rows(df.select("user_id", "isbn", "price", "discount_id", "payment_method", "sale_date", F.when(
        F.col("sale_date").isNotNull(), F.col("invoiceid"))))


def test_live_store_equals_batch_jobs_after_a_crash(spark):
    root = delivery("sf0.001")
    bookstore, store = Bookstore.from_folder(spark, root), TableStore(spark, tempfile.mkdtemp(prefix="tomo-live-"))
    open_live_store(bookstore, store)
    sources = {name: split_into_files(spark, root, name) for name in REQUESTS}

    def run(hook=None):
        start_live_store(store, sources, f"{store.root}/checkpoint", 1, on_batch=hook).awaitTermination()

    crash = CrashOnce(1)
    with pytest.raises(StreamingQueryException):
        run(crash)
    assert crash.fired
    run()
    run()

    cancels = bookstore.raw.invoice_cancels
    loaded = commerce.invoice_cancellations(bookstore.sales, cancels)
    feed = commerce.invoice_cancellations(bookstore.feed[0], cancels)
    bought = bookstore.baskets[0]
    expected = loaded.unionByName(feed).unionByName(bought)
    assert_same_rows(without_numbers(current_sales(store)), without_numbers(expected), "live sales")
    totals = sales.user_expenses(expected)
    users = sales.refresh_user_expenses(bookstore.users, totals)
    assert_same_rows(spark_rows(current_users(store)), spark_rows(users), "live expenses")

    numbers = [r.id for r in current_sales(store).collect()]
    assert len(numbers) == len(set(numbers))
    last_invoice = bookstore.sales_extent[0]
    baskets = store.scan_table("sales").where("not cancellable")
    assert baskets.agg(F.min("invoiceid")).first()[0] > last_invoice
    assert baskets.select("invoiceid").distinct().count() == bought.select("invoiceid").distinct().count()
    for name, rejects in (("feed_line_rejects", bookstore.feed[1]), ("basket_item_rejects", bookstore.baskets[1])):
        assert_same_rows(spark_rows(store.scan_table(name)), spark_rows(rejects), name)

    before = spark_rows(current_sales(store)), spark_rows(current_users(store))
    settle(store)
    assert store.scan_table("sales").count() == len(before[0])
    assert_same_rows(spark_rows(current_sales(store)), before[0], "settled sales")
    assert_same_rows(spark_rows(current_users(store)), before[1], "settled users")


@pytest.mark.parametrize("order", list(itertools.permutations(REQUESTS))[::3])
def test_order_of_arrival_changes_nothing(spark, order):
    """Invoice 100 of the feed is cancelled before or after it arrives. The requests are made up."""
    root = write_edge_store(spark)
    cancels = spark.read.parquet(f"{root}/invoice_cancels.parquet")
    cancels.limit(1).withColumn("invoiceid", F.lit("100")).write.mode("append").parquet(f"{root}/invoice_cancels.parquet")
    store = TableStore(spark, tempfile.mkdtemp(prefix="tomo-live-"))
    open_live_store(Bookstore.from_folder(spark, root), store)
    nothing = tempfile.mkdtemp(prefix="tomo-none-")
    for name in order:
        sources = {own: f"{root}/{own}.parquet" if own == name else nothing for own in REQUESTS}
        start_live_store(store, sources, f"{store.root}/{name}").awaitTermination()
        settle(store)
    rows = sorted(((r.invoiceid if r.sale_date else None, r.user_id, r.isbn, r.price)
                   for r in current_sales(store).collect()), key=repr)
    assert rows == sorted([
        (None, None, "000000002X", Decimal("20.50")), (2, 2, "0000000003", None),
        (101, 2, "0000000001", Decimal("10.00")), (106, 1, "0000000003", None), (None, 3, "0000000001", Decimal("10.00")),
        (None, 3, "0000000001", Decimal("10.00")), (None, 1, "000000002X", Decimal("20.50"))], key=repr)
    spent = {(r.id, r.expenses) for r in current_users(store).collect()}
    assert spent == {(1, Decimal("20.50")), (2, Decimal("10.00")), (3, Decimal("20.00"))}


def test_live_jobs(spark):
    root = write_edge_store(spark)
    assert jobs.live_store(spark, root).count() > 0 and jobs.live_expenses(spark, root).count() == 3
