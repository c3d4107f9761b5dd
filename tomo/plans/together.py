"""What readers buy together, from the invoices that two editions share.

Pairs are counted once per invoice, in one direction, and only then mirrored. An invoice of
``n`` editions has about ``n * n / 2`` pairs; large ones are dealt out over several tasks, each
pairing a share of the editions with all of them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tomo.operators import assign_ids
from tomo.session import pin

# Editions of an invoice whose pairs one task makes.
EDITIONS_AT_ONCE = 500
EXACT = "decimal(38,0)"
# Sales whose buyers' suggestions one task works out: each edition held puts ``top`` others forward.
SALES_AT_ONCE = 200_000


def _pairs(bought: DataFrame, *facts: str) -> DataFrame:
    """``(isbn, other_isbn, invoices)`` for every two editions on a common invoice, the lesser ISBN
    first. ``bought`` holds distinct ``(invoiceid, isbn)`` and columns ``facts`` about the edition,
    which come along as themselves and as ``other_...``."""
    on_invoice = F.count(F.lit(1)).over(Window.partitionBy("invoiceid"))
    items = bought.withColumn("size", on_invoice).where("size > 1").withColumn(
        "parts", F.ceil(F.col("size") / EDITIONS_AT_ONCE))
    one = items.select("invoiceid", "isbn", *facts, F.pmod(F.xxhash64("isbn"), "parts").alias("part"))
    all_others = items.select("invoiceid", *[F.col(c).alias(f"other_{c}") for c in ("isbn", *facts)],
                              F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return one.join(all_others, ["invoiceid", "part"]).where("isbn < other_isbn").groupBy(
        "isbn", "other_isbn", *facts, *[f"other_{c}" for c in facts]).agg(F.count(F.lit(1)).alias("invoices"))


def _both_ways(pairs: DataFrame, value: str) -> DataFrame:
    """``(isbn, other_isbn, value)`` of every pair, and the same from the other edition's side."""
    return pairs.select(value, F.explode(F.array(
        F.struct("isbn", "other_isbn"), F.struct(F.col("other_isbn").alias("isbn"), F.col("isbn").alias(
            "other_isbn")))).alias("pair")).select("pair.*", value)


def pair_counts(bought: DataFrame) -> DataFrame:
    """``(isbn, other_isbn, invoices)`` for every two editions on a common invoice, both ways.
    ``bought`` holds distinct ``(invoiceid, isbn)``."""
    return _both_ways(_pairs(bought), "invoices")


def _first(rows: DataFrame, key: str, *order, top: int) -> DataFrame:
    """The ``top`` rows of every key with their rank."""
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return rows.withColumn("rank", rank).where(F.col("rank") <= top)


def bought_together(sales: DataFrame, top: int = 10) -> DataFrame:
    """The editions most often on the same invoice as each edition; ties go to the lower ISBN."""
    counts = pair_counts(sales.select("invoiceid", "isbn").distinct())
    return _first(counts, "isbn", F.desc("invoices"), "other_isbn", top=top).select(
        "isbn", "rank", "other_isbn", "invoices")


def user_suggestions(sales: DataFrame, top: int = 10) -> DataFrame:
    """Editions that each buyer lacks and that share more invoices with theirs than chance gives.

    Two editions on ``n(a)`` and ``n(b)`` of ``N`` invoices would share ``n(a) * n(b) / N``.
    What they share beyond that counts, for each edition's ``top`` neighbours. Excesses are
    compared exactly, as whole numbers ``N`` times as large.

    ISBNs are numbered in their order, and every edition held travels to its buyer once, with
    all its neighbours; only there are they added up.
    """
    rows, invoices = sales.agg(F.count(F.lit(1)), F.count_distinct("invoiceid")).first()
    bought = sales.select("invoiceid", "isbn").distinct()
    editions = pin(assign_ids(bought.groupBy("isbn").agg(F.count(F.lit(1)).alias("n")), ["isbn"], "number"))
    pairs = _pairs(bought.join(editions, "isbn").select("invoiceid", F.col("number").alias("isbn"), "n"), "n")
    excess = (F.col("invoices").cast("decimal(19,0)") * F.lit(invoices).cast("decimal(18,0)")
              - (F.col("n").cast("decimal(19,0)") * F.col("other_n").cast("decimal(18,0)"))).cast(EXACT)
    near = _first(_both_ways(pairs.withColumn("excess", excess).where("excess > 0"), "excess"),
                  "isbn", F.desc("excess"), "other_isbn", top=top)
    neighbours = near.groupBy(F.col("isbn").alias("number")).agg(
        F.collect_list(F.struct(F.col("other_isbn").alias("number"), "excess")).alias("near"))
    # An edition that is a neighbour has neighbours itself, so no edition held is missed here. It
    # joins its neighbours without an excess, which marks it as held.
    held = (sales.where("user_id is not null").select("user_id", "isbn").distinct()
            .join(neighbours.join(editions.select("number", "isbn"), "number"), "isbn")
            .select("user_id", F.array_append("near", F.struct(
                "number", F.lit(None).cast(EXACT).alias("excess"))).alias("near"))
            .repartition(math.ceil(rows / SALES_AT_ONCE) or 1, "user_id"))
    lacking = held.select("user_id", F.inline("near")).groupBy("user_id", "number").agg(
        F.sum("excess").cast(EXACT).alias("total"), F.count_if(F.isnull("excess")).alias("held")).where("held = 0")
    return _first(lacking, "user_id", F.desc("total"), "number", top=top).join(editions, "number").select(
        "user_id", "rank", F.col("isbn").alias("suggestion"),
        (F.col("total").cast("double") / F.lit(float(invoices or 1))).alias("score"))
