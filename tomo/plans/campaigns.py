"""What editions sold while a discount campaign ran, and just before.

Campaigns may cover the whole store or have no first or last day. Sales are summed per edition
and day, and each campaign reads running totals at the ends of its periods, so no sale is ever
joined to the days or campaigns that cover it, however long they run. Totals of single
editions are only kept for those that some campaign lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tomo.functions import parse_date

WHOLE_STORE = ""
FIRST_DAY, LAST_DAY = -(1 << 40), 1 << 40
UNITS, TOTAL = "decimal(38,0)", "decimal(38,2)"


def _day(column: str):
    return F.unix_date(column).cast("bigint")


def campaign_results(campaigns: DataFrame, editions: DataFrame, sales: DataFrame) -> DataFrame:
    """``results_by_day`` over single sales."""
    return results_by_day(campaigns, editions, sales.where("sale_date is not null").groupBy("isbn", "sale_date").agg(
        F.count(F.lit(1)).alias("units"), F.count("price").alias("priced"), F.sum("price").alias("revenue")))


def results_by_day(campaigns: DataFrame, editions: DataFrame, daily: DataFrame) -> DataFrame:
    """``(campaign_id, units, revenue, units_before)`` for every campaign. An empty list of ISBNs
    covers all editions; a date that cannot be read sets no limit. ``daily`` has the sales of each
    ISBN and day: ``(isbn, sale_date, units, priced, revenue)``."""
    known = editions.select("isbn").distinct()
    per_day = daily.select("isbn", _day("sale_date").alias("day"), "units", "priced",
                           F.col("revenue").cast(TOTAL).alias("revenue")).join(known, "isbn", "left_semi")
    all_editions = per_day.groupBy(F.lit(WHOLE_STORE).alias("isbn"), "day").agg(
        F.sum("units").alias("units"), F.sum("priced").alias("priced"), F.sum("revenue").cast(TOTAL).alias("revenue"))

    periods = campaigns.select(
        "campaign_id", F.array_distinct("isbns").alias("isbns"), _day(parse_date("start_date")).alias("start"),
        _day(parse_date("end_date")).alias("end"))
    listed = periods.withColumn("isbn", F.explode("isbns")).join(known, "isbn", "left_semi")
    covered = listed.unionByName(periods.where(F.size("isbns") == 0).withColumn("isbn", F.lit(WHOLE_STORE)))
    start, end = F.coalesce("start", F.lit(FIRST_DAY)), F.coalesce("end", F.lit(LAST_DAY))
    days = end - start + 1
    # A period's sum is the running total at its end less that before its start.
    ends = F.array(*[F.struct(day.alias("day"), F.lit(during).alias("during"), F.lit(before).alias("before"))
                     for day, during, before in ((end, 1, 0), (start - 1, -1, 1), (start - 1 - days, 0, -1))])
    points = covered.where(days > 0).select("campaign_id", "isbn", F.explode(ends).alias("end")).select(
        "campaign_id", "isbn", "end.*")

    until = Window.partitionBy("isbn").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    of_listed = per_day.join(listed.select("isbn").distinct(), "isbn", "left_semi")
    totals = of_listed.unionByName(all_editions).unionByName(points, allowMissingColumns=True).select(
        "campaign_id", "during", "before", *[F.coalesce(F.sum(c).over(until), F.lit(0)).cast(TOTAL).alias(c)
                                             for c in ("units", "priced", "revenue")])
    sums = totals.where("campaign_id is not null").groupBy("campaign_id").agg(
        F.sum(F.col("during") * F.col("units")).cast(UNITS).alias("units"),
        F.sum(F.col("during") * F.col("priced")).cast(UNITS).alias("priced"),
        F.sum(F.col("during") * F.col("revenue")).cast("decimal(22,2)").alias("revenue"),
        F.sum(F.col("before") * F.col("units")).cast(UNITS).alias("earlier"))
    count = {name: F.coalesce(name, F.lit(0)).cast("bigint") for name in ("units", "earlier")}
    return periods.join(sums, "campaign_id", "left").select(
        "campaign_id", count["units"].alias("units"), F.when(F.col("priced") > 0, F.col("revenue")).alias("revenue"),
        F.when(F.col("start").isNotNull() & F.col("end").isNotNull(), count["earlier"]).alias("units_before"))
