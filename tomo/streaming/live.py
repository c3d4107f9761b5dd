"""One store kept current while feed lines, purchases and invoice cancellations arrive.

A single stream reads all three kinds of request files, so every batch sees the whole state and
is published at once with a note of it; a batch that is replayed after a crash finds its note
and does nothing. No batch rewrites the sales. New sales are added to the table, cancelled
invoices to another, and ``current_sales`` leaves the cancelled ones out, whichever came first.
``settle`` rewrites the table without them, when no stream runs.

Expenses follow from changes too: a batch notes what its sales add to their buyers' totals and
what its cancellations take away from earlier ones. Only invoices that are cancelled for
the first time are looked up in the stored sales, which lie in order of invoices.

Cancellations name loaded and feed invoices. Purchases get their invoice numbers here, and no
request can mean them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tomo.plans import commerce, sales
from tomo.schemas import REQUEST_LAYOUTS, SALES_COLUMNS, STORE_SCHEMAS, USERS_COLUMNS
from tomo.session import pin
from tomo.sources import TableStore
from tomo.streaming.streams import read_requests_stream

REQUESTS = ("feed_lines", "basket_requests", "invoice_cancels")
BATCHES = "live_batches"
BATCHES_SCHEMA = "stream string, batch_id bigint, last_id bigint, last_invoice bigint"


def open_live_store(bookstore, store: TableStore) -> None:
    """Give the store a delivery's sales, users, editions and discounts, unless it has sales that
    are kept current already."""
    if store.exists(BATCHES):
        return
    loaded = bookstore.sales.withColumn("cancellable", F.lit(True))
    paths = {"sales": store.write_unpublished("sales", loaded)}
    stored = store.spark.read.parquet(paths["sales"])
    last_invoice, last_id = sales.max_invoice_and_id(stored)
    tables = {
        "users": bookstore.users.to(STORE_SCHEMAS["users"]),
        "editions": bookstore.edition_facts.select("isbn", "price"),
        "discounts": bookstore.discounts,
        "cancelled_invoices": store.spark.createDataFrame([], "invoiceid bigint"),
        "expense_changes": _spent(stored),
        BATCHES: store.spark.createDataFrame([(None, None, last_id, last_invoice)], BATCHES_SCHEMA)}
    store.publish(paths | {name: store.write_unpublished(name, df) for name, df in tables.items()})


def without_cancelled(rows: DataFrame, cancelled: DataFrame) -> DataFrame:
    """Sales that no request has cancelled."""
    named = cancelled.select(F.col("invoiceid").alias("cancelled_"))
    return rows.join(named, F.col("cancellable") & (F.col("invoiceid") == F.col("cancelled_")), "left_anti")


def _spent(rows: DataFrame) -> DataFrame:
    """What known buyers spent, and on how many priced copies."""
    return rows.where("user_id is not null and price is not null").groupBy("user_id").agg(
        F.sum("price").cast("decimal(22,2)").alias("amount"), F.count("price").alias("copies"))


def current_sales(store: TableStore) -> DataFrame:
    return without_cancelled(store.scan_table("sales"), store.scan_table("cancelled_invoices")).select(
        *SALES_COLUMNS)


def current_users(store: TableStore) -> DataFrame:
    """The users with their expenses by now; NULL for those without a priced sale."""
    totals = store.scan_table("expense_changes").groupBy(F.col("user_id").alias("id")).agg(
        F.sum("amount").alias("amount"), F.sum("copies").alias("copies"))
    return store.scan_table("users").drop("expenses").join(totals, "id", "left").withColumn(
        "expenses", F.when(F.col("copies") > 0, F.col("amount")).cast("decimal(22,2)")).select(*USERS_COLUMNS)


def settle(store: TableStore) -> None:
    """Rewrite the sales without the cancelled ones, the changes of expenses as one for each
    user, and the users with their expenses. The cancelled invoices stay known, for sales that
    still arrive."""
    kept = without_cancelled(store.scan_table("sales"), store.scan_table("cancelled_invoices"))
    changes = store.scan_table("expense_changes").groupBy("user_id").agg(
        F.sum("amount").cast("decimal(22,2)").alias("amount"), F.sum("copies").alias("copies"))
    store.write_tables({"sales": kept, "expense_changes": changes, "users": current_users(store)})


def _requests(spark, sources: Mapping[str, str], max_files_per_trigger: int | None) -> DataFrame:
    """All requests as one stream, each kind in a column of its own name."""
    def one(name: str) -> DataFrame:
        stream = read_requests_stream(spark, sources[name], name, max_files_per_trigger)
        return stream.select(*[(F.struct(*stream.columns) if own == name else F.lit(None).cast(REQUEST_LAYOUTS[own]))
                               .alias(own) for own in REQUESTS])
    return reduce(DataFrame.unionByName, map(one, REQUESTS))


def start_live_store(store: TableStore, sources: Mapping[str, str], checkpoint: str,
                     max_files_per_trigger: int | None = None, available_now: bool = True,
                     on_batch: Callable[[int], None] | None = None) -> StreamingQuery:
    """Apply the request files under ``sources`` (one path for each of ``REQUESTS``) to the store
    as they arrive. ``on_batch`` is called before a batch is published."""
    spark = store.spark
    editions, users = pin(store.scan_table("editions")), pin(store.scan_table("users"))
    # Pricing takes the first discount of an edition; the others never matter.
    discounts = pin(commerce.first_discounts(store.scan_table("discounts")).withColumnRenamed("discount_id", "id"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        done = store.scan_table(BATCHES)
        if not done.where((F.col("stream") == checkpoint) & (F.col("batch_id") == batch_id)).isEmpty():
            return
        feed, baskets, cancels = (batch.where(F.col(name).isNotNull()).select(f"{name}.*") for name in REQUESTS)
        last_id, last_invoice = done.agg(F.max("last_id"), F.max("last_invoice")).first()

        priced, feed_rejects = commerce.sales_feed_pricing(feed, editions, users, discounts, last_id)
        feed_invoice, feed_id = sales.max_invoice_and_id(priced)
        last_id, last_invoice = max(last_id, feed_id), max(last_invoice, feed_invoice)
        bought, basket_rejects = commerce.basket_purchases(baskets, users, editions, last_invoice, last_id)
        basket_invoice, basket_id = sales.max_invoice_and_id(bought)

        known = store.scan_table("cancelled_invoices")
        cancelled = pin(commerce.cancelled_invoices(cancels).join(known, "invoiceid", "left_anti"))
        added = store.write_unpublished("sales", priced.withColumn("cancellable", F.lit(True)).unionByName(
            bought.withColumn("cancellable", F.lit(False))))
        spent = _spent(without_cancelled(spark.read.parquet(added), known.unionByName(cancelled)))
        if not cancelled.isEmpty():
            lost = store.scan_table("sales").where("cancellable").join(cancelled, "invoiceid", "left_semi")
            spent = spent.unionByName(_spent(lost).select(
                "user_id", (-F.col("amount")).cast("decimal(22,2)").alias("amount"), (-F.col("copies")).alias("copies")))

        tables = {"cancelled_invoices": cancelled, "expense_changes": spent, "feed_line_rejects": feed_rejects,
                  "basket_item_rejects": basket_rejects, BATCHES: spark.createDataFrame(
                      [(checkpoint, batch_id, max(last_id, basket_id), max(last_invoice, basket_invoice))],
                      BATCHES_SCHEMA)}
        paths = {name: store.write_unpublished(name, df) for name, df in tables.items()}
        if on_batch is not None:
            on_batch(batch_id)
        store.publish({}, added=paths | {"sales": added})

    writer = _requests(spark, sources, max_files_per_trigger).writeStream.foreachBatch(apply).option(
        "checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now
            else writer.trigger(processingTime="30 seconds")).start()
