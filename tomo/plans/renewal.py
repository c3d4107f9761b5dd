"""A loaded store brought to the next full delivery by changing only what differs.

Most of a full delivery is in the store already. Sales, by far the largest table, are counted
by their values on both sides; only values with other counts are removed or added, and if none
has to go, the stored files stay and the new rows come in a folder of their own. Other tables
are written again only if their rows differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomo.operators import assign_ids
from tomo.plans.daily import APPLIED, DAY_TABLES
from tomo.plans.load import quarantine_tables
from tomo.plans.sales import SALES_ID_ORDER
from tomo.schemas import SALES_COLUMNS, STORE_SCHEMAS
from tomo.sources import TableStore

SALE_VALUES = [c for c in SALES_COLUMNS if c != "id"]
COPIES_AT_ONCE = 10_000
SHOWN = ["invoiceid", "user_id", "isbn", "price", "sale_date"]


def count_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The distinct rows whose number differs, with ``old_rows`` and ``new_rows``. Equal rows are
    counted inside each task first, so large groups of copies are no burden."""
    both = old.withColumn("_new", F.lit(0)).unionByName(new.withColumn("_new", F.lit(1)))
    return both.groupBy(*old.columns).agg(
        F.count_if(F.col("_new") == 0).alias("old_rows"),
        F.count_if(F.col("_new") == 1).alias("new_rows")).where("old_rows <> new_rows")


def _renewed_sales(stored: DataFrame, changes: DataFrame) -> tuple[DataFrame | None, DataFrame]:
    """``(kept, added)``: the stored sales that stay, None for all, and the new ones. Of values
    that get fewer, all rows go and the right number is added."""
    fewer = F.col("old_rows") > F.col("new_rows")
    missing = F.when(fewer, F.col("new_rows")).otherwise(F.col("new_rows") - F.col("old_rows"))
    # Copies are made in two steps, so that no array grows with their number.
    blocks = changes.where(missing > 0).select(*SALE_VALUES, missing.alias("missing"), F.explode(
        F.sequence(F.lit(0), missing - 1, F.lit(COPIES_AT_ONCE))).alias("done"))
    rows = blocks.select(*SALE_VALUES, F.explode(F.sequence(
        F.col("done") + 1, F.least("missing", F.col("done") + COPIES_AT_ONCE))).alias("copy"))
    last = stored.agg(F.max("id")).first()[0] or 0
    added = assign_ids(rows, [*SALES_ID_ORDER, "copy"], start=last + 1).select(*SALES_COLUMNS)
    gone = changes.where(fewer).select(*[F.col(c).alias(f"_{c}") for c in SALE_VALUES])
    if gone.isEmpty():
        return None, added
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in SALE_VALUES]
    return stored.join(gone, same, "left_anti"), added


def renew_store(store: TableStore, bookstore) -> DataFrame:
    """Give the store the rows that a load of ``bookstore`` would give it, ids of sales aside, and
    return the changes to its sales: ``(invoiceid, user_id, isbn, price, sale_date, old_rows,
    new_rows)``. As after a load, a day's writes to the store before are gone. Everything is
    published at once, after it is written; a second call changes nothing."""
    spark, current = store.spark, store.current_paths()
    tables = bookstore.store_tables()
    del tables["sales"]
    paths: dict = {name: None for name in (*DAY_TABLES, APPLIED)
                   if name not in STORE_SCHEMAS and current.get(name)}
    for name, df in (tables | quarantine_tables(bookstore)).items():
        folder = store.write_unpublished(name, df)
        if not current.get(name) or not count_changes(
                store.scan_table(name), spark.read.parquet(folder)).isEmpty():
            paths[name] = folder

    stored = store.scan_table("sales", SALES_COLUMNS)
    new_sales = bookstore.priced_sales.select(*SALE_VALUES)
    changes = spark.read.parquet(store.write_unpublished(
        "sale_changes", count_changes(stored.select(*SALE_VALUES), new_sales)))
    added = {}
    if not changes.isEmpty():
        kept, new = _renewed_sales(stored, changes)
        folder = store.write_unpublished("sales", new)
        if kept is None:
            added["sales"] = folder
        else:
            paths["sales"] = [store.write_unpublished("sales", kept), folder]
    if paths or added:
        store.publish(paths, added=added)
    return changes.groupBy(*SHOWN).agg(
        F.sum("old_rows").alias("old_rows"), F.sum("new_rows").alias("new_rows")).where("old_rows <> new_rows")


__all__ = ["count_changes", "renew_store"]
