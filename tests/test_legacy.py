"""Reports over the older per-copy store, on made-up exports worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tests.conftest import spark_rows
from tomo.plans import legacy

EDITIONS = [("1", "Ana Ruiz"), ("2 ", "ANA RUIZ "), ("3", None), ("4", "Leo Paz")]
COPIES = [(10, "1 "), (11, "1"), (20, "2"), (30, "3"), (90, "no edition")]
SALES = [(1, 7, 10, "14.63", 0, "2012-03-04"), (2, None, 10, "10", 1, "2012-3-5"), (3, 7, 20, "x", 0, "ayer"),
         (4, 8, 30, "2.5", 0, "2013-01-01"), (5, 8, None, "9.99", 0, "2013-01-01"), (6, 8, 77, "9.99", 0, None),
         (7, 8, 90, "1.00", 0, "2014-12-31"), (8, 7, 11, "0.37", 2, "2014-12-31")]


def tables(spark):
    sales = spark.createDataFrame(SALES, "sale_id long, user_id long, product_id long, price string, "
                                         "payment_method long, sale_date string")
    return (legacy.typed_sales(sales), spark.createDataFrame(COPIES, "product_id long, edition_id string"),
            spark.createDataFrame(EDITIONS, "isbn string, editor_name string"))


def test_sales_take_the_isbn_of_their_copy(spark):
    sales, copies, _ = tables(spark)
    found = {r.sale_id: r for r in legacy.resolve_product_sales(sales, copies).collect()}
    assert {i: r.isbn for i, r in found.items()} == {1: "1", 2: "1", 3: "2", 4: "3", 5: None, 6: None,
                                                     7: "no edition", 8: "1"}
    assert (found[2].price, found[2].sale_date) == (Decimal("10.00"), dt.date(2012, 3, 5))
    assert (found[3].price, found[3].sale_date) == (None, None)


def test_revenue_by_editor(spark):
    assert set(spark_rows(legacy.revenue_by_editor(*tables(spark)))) == {
        ("ANA RUIZ", 4, Decimal("25.00")), (None, 1, Decimal("2.50"))}
