"""Loads and writes that read a delivery's sales once."""

from __future__ import annotations

import tempfile

from tests.edge_store import write_edge_store
from tests.test_plans import plan_text
from tomo.bookstore import Bookstore
from tomo.plans import load, reports, sales
from tomo.sources import TableStore


def test_numbered_sales_tell_their_extent(spark):
    root = write_edge_store(spark)
    expected = Bookstore.from_folder(spark, root).sales_extent
    store = Bookstore.from_folder(spark, root)
    assert store.sales.count() == expected[1]
    store.usable_sales = None
    assert store.sales_extent == expected


def test_load_takes_expenses_from_the_stored_sales(spark):
    root = write_edge_store(spark)
    expected = sorted(map(str, Bookstore.from_folder(spark, root).loaded_users.collect()))
    store = Bookstore.from_folder(spark, root)
    store.priced_sales = None
    out = tempfile.mkdtemp(prefix="tomo-load-")
    load.load_store(store, out)
    assert sorted(map(str, TableStore(spark, out).scan_table("users").collect())) == expected


def test_sales_are_not_sorted_to_find_prices_in_a_long_list(spark, monkeypatch):
    root = write_edge_store(spark)
    expected = sorted(map(str, reports.monthly_sales(Bookstore.from_folder(spark, root).priced_sales).collect()))
    monkeypatch.setattr(sales, "SHORT_PRICE_LIST", 1)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        months = reports.monthly_sales(Bookstore.from_folder(spark, root).priced_sales)
        assert "SortMergeJoin" not in plan_text(months)
        assert sorted(map(str, months.collect())) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
