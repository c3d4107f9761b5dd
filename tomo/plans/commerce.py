"""Bulk writes: discount campaigns, purchase baskets, invoice cancellations and
the daily sales feed.

Each job takes a whole DataFrame of requests and returns the new rows plus a
DataFrame of refused items with a ``reason``; accepted and refused items always
add up to the input. Lookups against users, editions and discounts are
set-based joins on reduced dimensions (one row per key), which adaptive
execution broadcasts when they are small and splits when a key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomo.functions import leading_int, parse_date, strict_long
from tomo.operators import assign_ids
from tomo.schemas import SALES_COLUMNS
from tomo.plans.sales import DEFAULT_PAYMENT_METHOD

OPEN_PERIOD = 64
DISCOUNT_COLUMNS = ["id", "isbn", "discount", "start_date", "end_date"]


def _elements(requests: DataFrame, key: str, *keep: str) -> DataFrame:
    """One row per list element: ``(key, position from 1, isbn, *keep)``."""
    return requests.select(key, *keep, F.posexplode("isbns").alias("pos", "isbn")).select(
        key, (F.col("pos") + 1).cast("int").alias("position"), "isbn", *keep)


def _known_isbns(editions: DataFrame) -> DataFrame:
    return editions.select("isbn", F.lit(True).alias("_known"))


# -- discount campaigns -------------------------------------------------------

def _campaign_elements(campaigns: DataFrame, editions: DataFrame) -> DataFrame:
    parsed = campaigns.select(
        "campaign_id", "isbns",
        leading_int("percent").alias("discount"),
        parse_date("start_date").alias("start_date"),
        parse_date("end_date").alias("end_date"))
    items = _elements(parsed, "campaign_id", "discount", "start_date", "end_date")
    items = items.join(_known_isbns(editions), "isbn", "left")
    bad_date = F.col("start_date").isNull() | F.col("end_date").isNull()
    return items.withColumn(
        "reason", F.when(bad_date, F.lit("bad_date"))
        .when(F.col("_known").isNull(), F.lit("unknown_isbn")))


def discount_campaigns(campaigns: DataFrame, editions: DataFrame,
                       start: int | None = 1) -> tuple[DataFrame, DataFrame]:
    """One discount per listed ISBN of each campaign; returns (discounts,
    rejects). Neither the percentage range nor the date order is checked.
    Ids run from ``start`` in (campaign, position) order; ``start=None``
    leaves them NULL for reports that only read the periods."""
    items = _campaign_elements(campaigns, editions)
    accepted = items.where(F.col("reason").isNull()).select(
        "campaign_id", "position", "isbn", "discount", "start_date", "end_date")
    if start is None:
        numbered = accepted.withColumn("id", F.lit(None).cast("bigint"))
    else:
        numbered = assign_ids(accepted, ["campaign_id", "position"], start=start)
    discounts = numbered.select(*DISCOUNT_COLUMNS)
    return discounts, campaign_rejects_of(items)


def campaign_rejects_of(items: DataFrame) -> DataFrame:
    return items.where(F.col("reason").isNotNull()).select(
        "campaign_id", "position", "isbn", "reason")


def campaign_rejects(campaigns: DataFrame, editions: DataFrame) -> DataFrame:
    return campaign_rejects_of(_campaign_elements(campaigns, editions))


# -- purchase baskets ---------------------------------------------------------

def buyers_by_nick(users: DataFrame) -> DataFrame:
    """The buyer of each nick: the least user id holding it."""
    return (users.where(F.col("nick").isNotNull()).groupBy("nick")
            .agg(F.min("id").alias("user_id")))


def user_by_nick(users: DataFrame, nicks: list[str]) -> DataFrame:
    """Every user whose nick equals a listed value exactly."""
    return users.where(F.col("nick").isin(list(nicks))).select("id", "nick", "name")


def _basket_items(baskets: DataFrame, users: DataFrame, editions: DataFrame) -> DataFrame:
    items = _elements(baskets, "basket_id", "nick")
    items = (items.join(buyers_by_nick(users), "nick", "left")
             .join(editions.select("isbn", "price", F.lit(True).alias("_known")), "isbn", "left"))
    return items.withColumn(
        "reason", F.when(F.col("user_id").isNull(), F.lit("unknown_nick"))
        .when(F.col("_known").isNull(), F.lit("unknown_isbn")))


def basket_purchases(baskets: DataFrame, users: DataFrame, editions: DataFrame,
                     max_invoice: int, max_id: int | None) -> tuple[DataFrame, DataFrame]:
    """Record baskets as new invoices; returns (sales rows, rejected items).

    Baskets with at least one recorded item take invoices ``max_invoice + 1``,
    ``+ 2``, ... in basket order; rows take ids after ``max_id`` in
    (basket, position) order (``max_id=None`` leaves ids NULL, for totals that
    do not need them). List price, no discount, payment method 0, no date.
    Stored user expenses are not changed.
    """
    items = _basket_items(baskets, users, editions)
    accepted = items.where(F.col("reason").isNull()).select(
        "basket_id", "position", "user_id", "isbn", "price")
    invoices = assign_ids(accepted.select("basket_id").distinct(), ["basket_id"],
                          id_col="invoiceid", start=max_invoice + 1)
    rows = accepted.join(invoices, "basket_id")
    if max_id is None:
        rows = rows.withColumn("id", F.lit(None).cast("bigint"))
    else:
        rows = assign_ids(rows, ["basket_id", "position"], start=max_id + 1)
    sales = rows.select(
        "id", "invoiceid", "user_id", "isbn", "price",
        F.lit(None).cast("bigint").alias("discount_id"),
        F.lit(DEFAULT_PAYMENT_METHOD).cast("bigint").alias("payment_method"),
        F.lit(None).cast("date").alias("sale_date"))
    return sales, basket_rejects_of(items)


def basket_rejects_of(items: DataFrame) -> DataFrame:
    return items.where(F.col("reason").isNotNull()).select(
        "basket_id", "position", "isbn", "reason")


def basket_item_rejects(baskets: DataFrame, users: DataFrame, editions: DataFrame) -> DataFrame:
    return basket_rejects_of(_basket_items(baskets, users, editions))


# -- invoice cancellations ----------------------------------------------------

def cancelled_invoices(cancels: DataFrame) -> DataFrame:
    """Distinct invoice numbers requested, read like ``atoi`` ('123b' is 123)."""
    return cancels.select(leading_int("invoiceid", "bigint").alias("invoiceid")).distinct()


def invoice_cancellations(sales: DataFrame, cancels: DataFrame) -> DataFrame:
    """Sales without the rows of any requested invoice; unknown ids are no-ops."""
    return sales.join(cancelled_invoices(cancels), "invoiceid", "left_anti").select(
        *sales.columns)


def invoice_lookup(sales: DataFrame, invoices: list[int]) -> DataFrame:
    """All sales rows of the listed invoices."""
    return sales.where(F.col("invoiceid").isin([int(i) for i in invoices]))


# -- sales feed ---------------------------------------------------------------

FEED_SPACE = r"[ \t\r\n]"


def _parse_feed(feed_lines: DataFrame) -> DataFrame:
    text = F.regexp_replace("line", f"^{FEED_SPACE}+|{FEED_SPACE}+$", "")
    fields = F.split(text, f"{FEED_SPACE}+")
    staged = feed_lines.select("file_name", "line_no", "line", text.alias("_text"),
                               fields.alias("_f"))
    f = F.col("_f")
    invoice = strict_long(F.get(f, 0))
    user = strict_long(F.get(f, 1))
    day = parse_date(F.get(f, 3))
    reason = (F.when(F.col("_text") == "", F.lit("empty"))
              .when(F.size(f) != 4, F.lit("fields"))
              .when(invoice.isNull() | user.isNull(), F.lit("bad_number"))
              .when(day.isNull(), F.lit("bad_date")))
    parsed = staged.select("file_name", "line_no", "line", "_f", reason.alias("reason"))
    ok = F.col("reason").isNull()
    return parsed.select(
        "file_name", "line_no", "line",
        F.when(ok, invoice).alias("invoiceid"),
        F.when(ok, user).alias("user_id"),
        F.when(ok, F.get(f, 2)).alias("isbn"),
        F.when(ok, day).alias("sale_date"),
        "reason")


def sales_feed_parse(feed_lines: DataFrame) -> DataFrame:
    """Typed ``invoice user isbn date`` records, one per feed line, with the
    reason a line is unusable (NULL when it parsed). Fields are separated by
    any run of spaces, tabs or line breaks."""
    return _parse_feed(feed_lines).drop("line")


def first_discounts(discounts: DataFrame) -> DataFrame:
    """Per ISBN, the discount with the least id; dates are not consulted."""
    return (discounts.where(F.col("isbn").isNotNull()).groupBy("isbn")
            .agg(F.min("id").alias("discount_id"),
                 F.min_by("discount", "id").alias("discount")))


def sale_terms(editions: DataFrame, discounts: DataFrame) -> DataFrame:
    """Per edition its list price and first discount, so that sales are joined by ISBN once and
    Spark can split those of a best-seller."""
    return editions.select("isbn", F.col("price").alias("list_price"), F.lit(True).alias("_known")).join(
        first_discounts(discounts), "isbn", "left")


def _least_valid(dates: DataFrame, periods: DataFrame, *keys: str) -> DataFrame:
    """Per row of ``dates`` (``sale_date`` and ``keys``) the least-id discount of ``periods`` valid then.

    Periods are found through bins. One of at most ``2 ** size`` days lies in two bins of that
    many days at most, however long it is, and a date looks up one bin for each size that
    occurs. Open periods share one bin.
    """
    first, last = (F.unix_date(c).cast("bigint") for c in ("start_date", "end_date"))
    binned = periods.where("start_date is null or end_date is null or start_date <= end_date").withColumn(
        "size", F.coalesce(F.length(F.bin(last - first)), F.lit(OPEN_PERIOD))).withColumn(
        "bin", F.explode(F.when(F.col("size") == OPEN_PERIOD, F.array(F.lit(0).cast("bigint"))).otherwise(
            F.sequence(F.call_function("shiftright", first, "size"), F.call_function("shiftright", last, "size"),
                       F.lit(1).cast("bigint")))))
    # At most as many sizes as a day number has bits.
    sizes = sorted(r["size"] for r in binned.select("size").distinct().collect())
    day = F.unix_date("sale_date").cast("bigint")
    looked_up = dates.withColumn("size", F.explode(F.lit(sizes).cast("array<int>"))).withColumn(
        "bin", F.when(F.col("size") == OPEN_PERIOD, 0).otherwise(F.call_function("shiftright", day, "size")))
    return looked_up.join(binned, ["size", "bin", *keys]).where(
        "coalesce(start_date <= sale_date, true) and coalesce(end_date >= sale_date, true)").groupBy(
        "sale_date", *keys).agg(F.min(F.struct(F.col("id").alias("discount_id"), "discount")).alias("valid"))


def valid_discounts(sold: DataFrame, discounts: DataFrame) -> DataFrame:
    """Per distinct ``(isbn, sale_date)`` of ``sold`` the discount with the least id that was valid
    then, for its edition or store-wide (NULL ISBN). A missing start or end date sets no limit."""
    dates = sold.where("sale_date is not null").select("isbn", "sale_date").distinct()
    own = _least_valid(dates, discounts.where("isbn is not null"), "isbn").withColumnRenamed("valid", "own")
    store_wide = _least_valid(dates.select("sale_date").distinct(), discounts.where("isbn is null").drop("isbn"))
    return (dates.join(own, ["isbn", "sale_date"], "left").join(store_wide, "sale_date", "left")
            .select("isbn", "sale_date", F.least("own", "valid").alias("valid")).where("valid is not null")
            .select("isbn", "sale_date", "valid.*"))


def with_valid_discounts(priced: DataFrame, discounts: DataFrame) -> DataFrame:
    """``priced`` with the discount valid on the sale date in place of the edition's first."""
    return priced.drop("discount_id", "discount").join(
        valid_discounts(priced, discounts), ["isbn", "sale_date"], "left")


def sales_feed_preview(parsed: DataFrame, editions: DataFrame, discounts: DataFrame,
                       respect_validity: bool = False) -> DataFrame:
    """Each valid feed sale with its list price and the discount pricing would
    apply; writes nothing. By default that is the edition's first discount,
    whatever its dates; with ``respect_validity`` it is the first discount valid
    on the sale date, store-wide discounts included."""
    valid = parsed.where(F.col("reason").isNull())
    priced = valid.join(sale_terms(editions, discounts), "isbn", "left")
    if respect_validity:
        priced = with_valid_discounts(priced, discounts)
    return priced.select("file_name", "line_no", "invoiceid", "user_id", "isbn", "list_price",
                         "discount_id", "discount")


def discounted_price(list_price, discount):
    """``list_price * (100 - discount) / 100`` rounded half away from zero to cents; NULL if
    that is more than a price can hold."""
    share = F.lit(100).cast("decimal(11,0)") - discount.cast("decimal(11,0)")
    return F.round(list_price * share / F.lit(100), 2).try_cast("decimal(12,2)")


def charged_price(discount_id: str, discount: str):
    """The list price, reduced if there is a discount."""
    return F.when(F.col(discount_id).isNull(), F.col("list_price")).otherwise(
        discounted_price(F.col("list_price"), F.col(discount))).cast("decimal(12,2)")


def _feed_checked(feed_lines: DataFrame, editions: DataFrame, users: DataFrame,
                  discounts: DataFrame, respect_validity: bool = False) -> DataFrame:
    parsed = _parse_feed(feed_lines)
    priced = parsed.join(sale_terms(editions, discounts), "isbn", "left")
    if respect_validity:
        priced = with_valid_discounts(priced, discounts)
    priced = priced.join(users.select(F.col("id").alias("user_id")).distinct()
                         .withColumn("_user", F.lit(True)), "user_id", "left")
    return priced.select(
        "*",
        F.coalesce(F.col("reason"),
                   F.when(F.col("_known").isNull(), F.lit("unknown_isbn"))
                   .when(F.col("_user").isNull(), F.lit("unknown_user"))).alias("why"))


def sales_feed_pricing(feed_lines: DataFrame, editions: DataFrame, users: DataFrame,
                       discounts: DataFrame, max_id: int | None,
                       respect_validity: bool = False) -> tuple[DataFrame, DataFrame]:
    """Price valid feed sales with each edition's first discount; returns
    (new sales rows, rejected lines). Ids continue after ``max_id`` in
    (file, line) order; with ``max_id=None`` rows are left unnumbered (NULL
    id), which is all an aggregate report needs. ``respect_validity`` prices
    with the first discount valid on the sale date, store-wide ones included,
    instead of the edition's first discount."""
    checked = _feed_checked(feed_lines, editions, users, discounts, respect_validity)
    accepted = checked.where(F.col("why").isNull()).select(
        "file_name", "line_no", "invoiceid", "user_id", "isbn", "sale_date", "discount_id",
        charged_price("discount_id", "discount").alias("price"))
    if max_id is None:
        numbered = accepted.withColumn("id", F.lit(None).cast("bigint"))
    else:
        numbered = assign_ids(accepted, ["file_name", "line_no"], start=max_id + 1)
    sales = numbered.select(
        "id", "invoiceid", "user_id", "isbn", "price", "discount_id",
        F.lit(DEFAULT_PAYMENT_METHOD).cast("bigint").alias("payment_method"), "sale_date")
    return sales.select(*SALES_COLUMNS), feed_rejects_of(checked)


def feed_rejects_of(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("why").isNotNull()).select(
        "file_name", "line_no", "line", F.col("why").alias("reason"))


def feed_line_rejects(feed_lines: DataFrame, editions: DataFrame, users: DataFrame,
                      discounts: DataFrame) -> DataFrame:
    """Feed lines that did not become sales, with the reason."""
    return feed_rejects_of(_feed_checked(feed_lines, editions, users, discounts))


def discount_date_audit(feed_lines: DataFrame, editions: DataFrame, users: DataFrame,
                        discounts: DataFrame) -> DataFrame:
    """Feed sales whose discount is not the one due: the first of their edition that was valid
    on the sale date. Discounts are looked up once for each edition and date, however often it
    was sold that day."""
    sold = _feed_checked(feed_lines, editions, users, discounts).where("why is null").select(
        "file_name", "line_no", "isbn", "sale_date", "discount_id", "list_price",
        charged_price("discount_id", "discount").alias("price"))
    valid = discounts.select("isbn", F.col("id").alias("_id"), F.col("discount").alias("_percent"),
                             "start_date", "end_date")
    due = (sold.select("isbn", "sale_date").distinct().join(valid, "isbn")
           .where(F.col("sale_date").between(F.col("start_date"), F.col("end_date")))
           .groupBy("isbn", "sale_date")
           .agg(F.min("_id").alias("due_discount_id"), F.min_by("_percent", "_id").alias("_percent")))
    return sold.join(due, ["isbn", "sale_date"], "left").where(
        ~F.col("discount_id").eqNullSafe(F.col("due_discount_id"))).select(
        "file_name", "line_no", "isbn", "sale_date", "discount_id", "price", "due_discount_id",
        charged_price("due_discount_id", "_percent").alias("due_price"))
