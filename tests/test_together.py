"""Editions bought together and campaign results against plain counts."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tests.test_plans import plan_text
from tomo.plans import campaigns, catalog, commerce, sales, together

SALES = "invoiceid long, user_id long, isbn string, price decimal(12,2), sale_date date"
FIRST = dt.date(2019, 1, 1)


def sales_rows(seed: int, invoices: int = 60) -> list[tuple]:
    """Made-up sales: one invoice with most editions, repeated copies, anonymous and undated rows."""
    rng, rows = random.Random(seed), []
    for invoice in range(invoices):
        size = 35 if invoice == 0 else rng.randint(1, 5)
        user, day = rng.choice([None, 1, 2, 3, 4, 5]), rng.choice([None, rng.randint(0, 40)])
        for _ in range(size):
            rows.append((invoice, user, f"{int(40 * rng.random() ** 2):02}", rng.choice([None, Decimal("1.10"), Decimal(3)]),
                         None if day is None else FIRST + dt.timedelta(day)))
    return rows


def ranked(scores: dict, top: int = 10) -> list:
    return sorted(scores.items(), key=lambda item: (-item[1], item[0]))[:top]


def test_only_editions_are_joined_to_find_pairs(spark):
    """How many editions an invoice has is counted beside them, not looked up."""
    bought = spark.createDataFrame(sales_rows(1), SALES).select("invoiceid", "isbn").distinct()
    joins = re.findall(r"^\(\d+\) \w+Join", plan_text(together.pair_counts(bought)), re.MULTILINE)
    assert len(joins) == 1


@pytest.mark.parametrize("at_once", [4, 500])
def test_pairs_equal_plain_counts(spark, monkeypatch, at_once):
    """With few editions at once, the large invoice is dealt out over several tasks."""
    monkeypatch.setattr(together, "EDITIONS_AT_ONCE", at_once)
    rows = sales_rows(at_once)
    invoices, owned = defaultdict(set), defaultdict(set)
    for invoice, user, isbn, *_ in rows:
        invoices[invoice].add(isbn)
        owned[user].add(isbn)
    pairs = Counter(pair for isbns in invoices.values() for pair in permutations(isbns, 2))
    alone = Counter(isbn for isbns in invoices.values() for isbn in isbns)
    together_with, excess = defaultdict(dict), defaultdict(dict)
    for (a, b), n in pairs.items():
        together_with[a][b] = n
        if (more := n - Fraction(alone[a] * alone[b], len(invoices))) > 0:
            excess[a][b] = more
    sales = spark.createDataFrame(rows, SALES)
    assert {(r.isbn, r.rank, r.other_isbn, r.invoices) for r in together.bought_together(sales).collect()} == {
        (a, i + 1, b, n) for a, others in together_with.items() for i, (b, n) in enumerate(ranked(others))}

    expected = {}
    for user in owned.keys() - {None}:
        scores: dict = defaultdict(Fraction)
        for isbn in owned[user]:
            for other, more in ranked(excess[isbn]):
                if other not in owned[user]:
                    scores[other] += more
        expected |= {(user, i + 1): (b, pytest.approx(float(s))) for i, (b, s) in enumerate(ranked(scores))}
    found = {(r.user_id, r["rank"]): (r.suggestion, r.score) for r in together.user_suggestions(sales).collect()}
    assert found == expected and found


def test_a_large_invoice_is_split(spark):
    """Two thousand editions on one invoice: no join key holds more than a share of the pairs."""
    bought = spark.range(2000).select(F.lit(1).alias("invoiceid"), F.format_string("%05d", "id").alias("isbn"))
    counts = together.pair_counts(bought)
    assert counts.count() == 2000 * 1999 and counts.where("invoices != 1").isEmpty()


def test_campaigns_equal_plain_counts(spark):
    """Listed, store-wide, open-ended, reversed and very long made-up campaigns."""
    rows = sales_rows(9, 300)

    def day(n: int) -> str:
        return str(FIRST + dt.timedelta(n))

    periods = [(day(5), day(20)), (day(10), day(10)), (day(9), day(3)), ("?", day(12)), (day(12), ""), ("", ""),
               ("1500-01-01", "2600-01-01"), (day(300), day(400))]
    requests = [(i, *period, isbns) for i, (period, isbns) in enumerate(
        (p, b) for p in periods for b in ([], ["01", "01", "nope"], ["00", "03", "39"], ["nope"]))]
    editions = [f"{i:02}" for i in range(38)]
    expected = {}
    for number, first, last, isbns in requests:
        start, end = (dt.date.fromisoformat(d) if len(d) == 10 else None for d in (first, last))
        own = [(price, date) for _, _, isbn, price, date in rows
               if date and isbn in editions and (not isbns or isbn in isbns)]
        during = [p for p, d in own if (start or dt.date.min) <= d <= (end or dt.date.max)]
        before = None
        if start and end:
            days = max((end - start).days + 1, 0)
            before = sum(0 < (start - d).days <= days for _, d in own)
        priced = [p for p in during if p is not None]
        expected[number] = (len(during), sum(priced) if priced else None, before)
    found = campaigns.campaign_results(
        spark.createDataFrame(requests, "campaign_id long, start_date string, end_date string, isbns array<string>"),
        spark.createDataFrame([(e,) for e in editions], "isbn string"), spark.createDataFrame(rows, SALES))
    assert {r.campaign_id: (r.units, r.revenue, r.units_before) for r in found.collect()} == expected


def test_sales_by_day_equal_those_of_priced_sales(spark):
    """Made-up sales, counted before pricing: listed twice, without a price, and not listed."""
    day = [FIRST, FIRST + dt.timedelta(1), None]
    usable = spark.createDataFrame([(i, None, f"0{i % 5}", day[i % 3]) for i in range(100)],
                                   "invoiceid long, user_id long, isbn string, sale_date date")
    prices = spark.sql("""select isbn, cast(price as decimal(12,2)) price from values
        ('00', 1.25), ('01', 2), ('01', null), ('02', null), ('03', 3), ('03', 4) as t(isbn, price)""")
    priced = sales.priced_sales(usable, prices).where("sale_date is not null").groupBy("isbn", "sale_date").agg(
        F.count(F.lit(1)), F.count("price"), F.sum("price"))
    found = sales.sales_by_day(usable, catalog.price_groups(prices)).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, priced.collect())) and len(found) == 8


def test_valid_discounts_equal_plain_lookup(spark):
    """Made-up periods of one day to a thousand years, open, reversed and store-wide."""
    rng = random.Random(3)
    periods = [(None, None), (FIRST, None), (None, FIRST), (dt.date(1500, 1, 1), dt.date(2500, 1, 1))]
    for _ in range(60):
        start = FIRST + dt.timedelta(rng.randint(-50, 400))
        periods.append((start, start + dt.timedelta(rng.choice([-1, 0, 1, 7, 8, 30, 200]))))
    # Only one edition has the open and the very long periods.
    owners = ["a"] * 4 + rng.choices([None, "a", "b", "c"], weights=[1, 3, 9, 3], k=60)
    discounts = [(i, owners[at], 10, *periods[at]) for i, at in enumerate(rng.sample(range(64), 64))]
    sold = [(isbn, FIRST + dt.timedelta(day)) for isbn in "abd" for day in range(-60, 420, 3)]
    expected = {}
    for isbn, day in sold:
        valid = [i for i, own, _, start, end in discounts if own in (None, isbn)
                 and (start or dt.date.min) <= day <= (end or dt.date.max)]
        if valid:
            expected[isbn, day] = min(valid)
    found = commerce.valid_discounts(
        spark.createDataFrame(sold * 2, "isbn string, sale_date date"),
        spark.createDataFrame(discounts, "id long, isbn string, discount int, start_date date, end_date date"))
    assert {(r.isbn, r.sale_date): r.discount_id for r in found.collect()} == expected and len(expected) < len(sold)


def test_suggestions_are_added_up_where_their_buyer_is(spark):
    """Only editions held are dealt out, not the many editions they put forward."""
    plan = together.user_suggestions(spark.createDataFrame(sales_rows(3), SALES))._jdf.queryExecution().toString()
    dealt = set(re.findall(r"hashpartitioning\(user_id#\w+(?:, ([a-z_]+)#)?", plan))
    assert dealt <= {"", "isbn"}
