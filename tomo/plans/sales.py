"""The sales half of the store: priced sales, spend per user and invoices.

Aggregations here run with Spark's partial (map-side) aggregation, so a hot key
(one edition holding a large share of all sales, or the anonymous-buyer group)
is collapsed inside each task before anything is shuffled.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tomo.operators import assign_ids
from tomo.schemas import SALES_COLUMNS, STORE_SCHEMAS, USERS_COLUMNS
from tomo.session import pin
from tomo.sources.raw import ROW_KEY

# Ordering of the sales ids; equal rows are interchangeable.
SALES_ID_ORDER = ["invoiceid", "user_id", "isbn", "sale_date", "price"]
# Listings up to which Spark chooses how to join sales to the price list.
SHORT_PRICE_LIST = 1_000_000
DEFAULT_PAYMENT_METHOD = 0
# Seeded payment methods of the store.
PAYMENT_METHODS = [(0, "Credit Card"), (1, "Cash"), (2, "Bitcoin")]


def price_lookup(staged_prices: DataFrame) -> DataFrame:
    """The price list for joining sales to it. One too long to be broadcast is hashed in parts, so
    that the sales, which are far more, need not be sorted by ISBN."""
    long = staged_prices.count() > SHORT_PRICE_LIST
    return staged_prices.hint("shuffle_hash") if long else staged_prices


def priced_sales(usable_sales: DataFrame, staged_prices: DataFrame) -> DataFrame:
    """Every usable raw sale paired with each price-list row of its ISBN.

    Sales of unlisted ISBNs vanish and an ISBN listed twice doubles its sales,
    as an inner join does. No discount, payment method 0. No ids: reports that
    only aggregate sales read this plan directly.
    """
    extra = [c for c in usable_sales.columns if c.startswith("_")]
    return usable_sales.join(staged_prices, "isbn").select(
        "invoiceid", "user_id", "isbn", "price", *_loaded_terms(), "sale_date", *extra)


def _loaded_terms() -> list:
    """What all loaded sales have in common."""
    return [F.lit(None).cast("bigint").alias("discount_id"),
            F.lit(DEFAULT_PAYMENT_METHOD).cast("bigint").alias("payment_method")]


def build_sales(priced: DataFrame, start: int = 1) -> DataFrame:
    """Priced sales with consecutive ids in (invoice, user, isbn, date, price)
    order, NULLs first.

    Exact copies of a sale are interchangeable; when the input carries a raw
    row key it breaks their ties, so the range sort can split even a huge
    group of copies across tasks. Only columns that differ between loaded sales
    are sorted and stored for the numbering.
    """
    order = SALES_ID_ORDER + [c for c in priced.columns if c == ROW_KEY]
    return assign_ids(priced.select(*order), order, start=start, keep=SALES_ID_ORDER).select(
        "*", *_loaded_terms()).select(*SALES_COLUMNS)


def build_sales_of(invoices: list[int], priced: DataFrame, usable_sales: DataFrame,
                   prices_by_isbn: DataFrame) -> DataFrame:
    """The rows of ``build_sales`` that belong to ``invoices``, with the same ids.

    Only these rows are sorted. The others are counted by the gap between listed
    invoices they fall in, and each invoice's ids move up by all rows in the gaps before it.
    """
    listed = sorted({int(i) for i in invoices})
    is_listed = F.col("invoiceid").isin(listed)
    gap = reduce(add, [(F.col("invoiceid") > i).cast("int") for i in listed], F.lit(0))
    others = usable_sales.where(~is_listed).groupBy("isbn", gap.alias("gap")).agg(F.count(F.lit(1)).alias("n"))
    # At most one row more than there are listed invoices.
    rows = dict(others.join(prices_by_isbn.select("isbn", "listings"), "isbn").groupBy("gap").agg(
        F.sum(F.col("n") * F.col("listings"))).collect())
    before = accumulate(rows.get(i, 0) for i in range(len(listed)))
    moved = reduce(lambda found, one: F.when(F.col("invoiceid") == one[0], F.lit(one[1])).otherwise(found),
                   zip(listed, before), F.lit(0)).cast("bigint")
    # Pinned, so that sorting does not read all sales again.
    return build_sales(pin(priced.where(is_listed))).withColumn("id", F.col("id") + moved)


def unpriced_sale_rows(usable_sales: DataFrame, staged_prices: DataFrame) -> DataFrame:
    """Usable sales whose ISBN has no price-list row (a NULL price still lists)."""
    return usable_sales.join(staged_prices.select("isbn"), "isbn", "left_anti").select(
        "invoiceid", "user_id", "isbn", "sale_date")


def user_expenses(sales: DataFrame) -> DataFrame:
    """Total spend per buyer; anonymous sales form one NULL group."""
    return sales.groupBy("user_id").agg(F.sum("price").cast("decimal(22,2)").alias("total"))


def user_spend_by_month(sales: DataFrame) -> DataFrame:
    """Spend per registered user and calendar month (its first day; NULL without a date)."""
    return (sales.where(F.col("user_id").isNotNull())
            .groupBy("user_id", F.trunc("sale_date", "month").alias("month"))
            .agg(F.sum("price").cast("decimal(22,2)").alias("spend")))


def refresh_user_expenses(users: DataFrame, totals: DataFrame) -> DataFrame:
    """Update join: a user whose id has a total takes it (even NULL); other
    users keep their stored expenses."""
    found = totals.where(F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("id"), "total", F.lit(True).alias("_found"))
    return users.join(found, "id", "left").select(
        *[c for c in USERS_COLUMNS if c != "expenses"],
        F.when(F.col("_found"), F.col("total")).otherwise(F.col("expenses"))
        .cast("decimal(22,2)").alias("expenses"),
    ).select(*USERS_COLUMNS)


def invoice_totals(sales: DataFrame) -> DataFrame:
    """Rows, priced rows and amount of every invoice."""
    return sales.groupBy("invoiceid").agg(
        F.count(F.lit(1)).alias("items"),
        F.count("price").alias("priced_items"),
        F.sum("price").cast("decimal(22,2)").alias("total"))


def registered_sales(sales: DataFrame) -> DataFrame:
    """Number of sales rows with a known buyer id."""
    return sales.agg(F.count("user_id").alias("num_sales"))


def max_invoice_and_id(sales: DataFrame) -> tuple[int, int]:
    """Greatest invoice number and greatest id of a sales table (0 when empty)."""
    row = sales.agg(F.max("invoiceid").alias("inv"), F.max("id").alias("id")).first()
    return int(row["inv"] or 0), int(row["id"] or 0)


# -- aggregates taken before pricing -------------------------------------------
#
# Every usable sale pairs with each price-list row of its ISBN, so aggregates
# over priced sales follow from copy counts: ``n`` sales of an ISBN listed
# ``listings`` times give ``n * listings`` priced rows and revenue
# ``n * price_sum``. Counting first (partial aggregation inside each task) and
# joining the small counts to the price list avoids moving the sales rows at all.

REVENUE = "decimal(38,2)"


def _priced_counts(usable_sales: DataFrame, prices_by_isbn: DataFrame) -> DataFrame:
    counts = usable_sales.groupBy("isbn").agg(F.count(F.lit(1)).alias("_n"))
    priced = counts.join(prices_by_isbn.select("isbn", "listings", "price_sum"), "isbn")
    return priced.select(
        "isbn", (F.col("_n") * F.col("listings")).alias("_rows"),
        (F.col("price_sum") * F.col("_n")).cast(REVENUE).alias("_revenue"))


def isbn_sales(usable_sales: DataFrame, prices_by_isbn: DataFrame) -> DataFrame:
    """Per ISBN of the loaded sales: ``(isbn, units, discounted, revenue)``."""
    priced = _priced_counts(usable_sales, prices_by_isbn)
    return priced.select("isbn", F.col("_rows").alias("units"),
                         F.lit(0).cast("bigint").alias("discounted"),
                         F.col("_revenue").alias("revenue"))


def sales_by_day(usable_sales: DataFrame, prices_by_isbn: DataFrame) -> DataFrame:
    """Per ISBN and day of the loaded sales: ``(isbn, sale_date, units, priced, revenue)``,
    ``priced`` being the copies that have a price. Sales without a date are left out."""
    counts = usable_sales.where("sale_date is not null").groupBy("isbn", "sale_date").agg(
        F.count(F.lit(1)).alias("_n"))
    return counts.join(prices_by_isbn.select("isbn", "listings", "priced_listings", "price_sum"), "isbn").select(
        "isbn", "sale_date", (F.col("_n") * F.col("listings")).alias("units"),
        (F.col("_n") * F.col("priced_listings")).alias("priced"),
        (F.col("price_sum") * F.col("_n")).cast(REVENUE).alias("revenue"))


def registered_sales_before_pricing(usable_sales: DataFrame,
                                    prices_by_isbn: DataFrame) -> DataFrame:
    """``registered_sales`` of the loaded sales, from copy counts per ISBN."""
    registered = usable_sales.where(F.col("user_id").isNotNull())
    priced = _priced_counts(registered, prices_by_isbn)
    return priced.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("num_sales"))
