"""The day's writes applied to a loaded store.

After the nightly load, a day brings discount campaigns, sales feed files,
purchase baskets and invoice cancellations. ``apply_day_writes`` applies them in
that order to the current snapshots. The sales are written once, with everything
added and cancelled, and all tables are published together at the end with a note of
the delivery: a run that stops half-way changes nothing, and a delivery that was
applied already is not applied again. Refused items go to quarantine tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tomo.plans import commerce, sales
from tomo.schemas import SALES_COLUMNS
from tomo.sources import RawTables, TableStore

DAY_TABLES = ["discounts", "campaign_rejects", "sales", "feed_line_rejects",
              "basket_item_rejects", "users"]
APPLIED = "applied_deliveries"
APPLIED_SCHEMA = "delivery string, step string, rows string"


def added_before(store: TableStore, delivery: str, step: str) -> str | None:
    """The folder of the rows that a step of a delivery added to the store."""
    if not store.exists(APPLIED):
        return None
    note = store.scan_table(APPLIED).where(
        (F.col("delivery") == delivery) & (F.col("step") == step)).head()
    return note and note["rows"]


def append_once(store: TableStore, delivery: str, step: str,
                make: Callable[[], dict[str, DataFrame]]) -> DataFrame:
    """Append the tables that ``make`` gives, unless the delivery's ``step`` was applied before.
    All are published at once with a note of the step. Returns the rows that the step added to
    the first table, now or before."""
    added = added_before(store, delivery, step)
    if added is None:
        paths = store.write_additions(make())
        added = next(iter(paths.values()))
        note = store.spark.createDataFrame([(delivery, step, added)], APPLIED_SCHEMA)
        store.publish({}, added=paths | {APPLIED: store.write_unpublished(APPLIED, note)})
    return store.spark.read.parquet(added)


def apply_day_writes(raw: RawTables, store: TableStore, delivery: str | None = None) -> DataFrame:
    """Apply one delivery's requests to the store, once for each ``delivery`` (its name, by
    default its folder); returns ``(table_name, row_count)`` for every table of the day. Steps
    that were applied alone before are left out."""
    spark = raw.spark
    delivery = delivery or raw.root
    if added_before(store, delivery, "day") is None:
        _apply(raw, store, delivery)
    counts = [(name, store.scan_table(name).count()) for name in DAY_TABLES]
    schema = T.StructType([T.StructField("table_name", T.StringType()),
                           T.StructField("row_count", T.LongType())])
    return spark.createDataFrame(counts, schema)


def _apply(raw: RawTables, store: TableStore, delivery: str) -> None:
    spark = raw.spark
    editions, users = store.scan_table("editions"), store.scan_table("users")
    discounts, current = store.scan_table("discounts"), store.scan_table("sales", SALES_COLUMNS)
    campaigns, lines, baskets = (
        requests.where(F.lit(added_before(store, delivery, step) is None)) for step, requests in (
            ("discounts", raw.discount_requests), ("feed", raw.feed_lines), ("baskets", raw.basket_requests)))

    last = discounts.agg(F.max("id")).first()[0] or 0
    new_discounts, campaign_rejects = commerce.discount_campaigns(campaigns, editions, start=last + 1)

    # Feed sales, priced with the first discount of each edition.
    max_invoice, max_id = sales.max_invoice_and_id(current)
    feed, feed_rejects = commerce.sales_feed_pricing(
        lines, editions, users, discounts.unionByName(new_discounts), max_id)

    # Purchases, numbered after everything recorded so far.
    feed_invoice, feed_id = sales.max_invoice_and_id(feed)
    bought, basket_rejects = commerce.basket_purchases(
        baskets, users, editions, max(max_invoice, feed_invoice), max(max_id, feed_id))

    grown = current.unionByName(feed.select(*SALES_COLUMNS)).unionByName(
        bought.select(*SALES_COLUMNS))
    new_sales = store.write_unpublished(
        "sales", commerce.invoice_cancellations(grown, raw.invoice_cancels))
    totals = sales.user_expenses(spark.read.parquet(new_sales))
    added = store.write_additions({"discounts": new_discounts, "campaign_rejects": campaign_rejects,
                                   "feed_line_rejects": feed_rejects, "basket_item_rejects": basket_rejects})
    note = spark.createDataFrame([(delivery, step, rows) for step, rows in (
        ("day", new_sales), ("discounts", added["discounts"]), ("feed", new_sales), ("baskets", new_sales))],
        APPLIED_SCHEMA)
    store.publish(
        {"sales": new_sales,
         "users": store.write_unpublished("users", sales.refresh_user_expenses(users, totals))},
        added=added | {APPLIED: store.write_unpublished(APPLIED, note)})


__all__ = ["DAY_TABLES", "append_once", "apply_day_writes"]
