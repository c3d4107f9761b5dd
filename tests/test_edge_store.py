"""Hand-worked expectations on a tiny delivery with every awkward case."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from tests.conftest import assert_same_rows, duck_connection, spark_rows
from tests.edge_store import write_edge_store
from tomo import jobs, jobs_sql
from tomo.bookstore import Bookstore
from tomo.plans import commerce, ratings

TOMAS, LUCIA, ANA = "Tomás Ibarzábal Rey", "Lucía Morvedre Anaya", "Ana Ruiz"


@pytest.fixture(scope="module")
def root(spark):
    return write_edge_store(spark)


@pytest.fixture(scope="module")
def store(spark, root):
    return Bookstore.from_folder(spark, root)


def rows(df):
    return sorted(spark_rows(df), key=repr)


def test_authors_sorted_with_null_first(store):
    assert rows(store.authors) == sorted(
        [(1, None), (2, ANA), (3, LUCIA), (4, TOMAS)], key=repr)


def test_books_one_per_isbn_group(store):
    assert rows(store.books) == sorted([
        (1, "Epsilon", dt.date(2015, 3, 3)),      # the NULL-ISBN group comes first
        (2, "Alpha", dt.date(2001, 5, 1)),
        (3, "Beta", dt.date(2017, 10, 31)),      # '0000-00-00' read as 2017-10-31
        (4, "Gamma", dt.date(2010, 1, 1)),
        (5, "Delta", None),
        (6, "Epsilon", dt.date(2015, 3, 3)),
        (7, "Alpha", dt.date(2001, 5, 1)),
    ], key=repr)


def test_relations_link_every_book_with_the_title_and_date(store):
    assert rows(store.relations) == [(1, 1, 2), (2, 2, 4), (3, 3, 2), (4, 3, 3), (5, 4, 2),
                                     (6, 6, 2), (7, 7, 4)]


def test_editions_take_least_book_and_least_values(store):
    assert rows(store.editions) == sorted([
        ("0000000001", 2, "Pub A", "Español", D("10.00"), "Libro de bolsillo"),
        ("000000002X", 2, "Pub B ", "Inglés", D("20.50"), "Tapa dura"),
        ("0000000003", 3, "Pub A", "Inglés", None, "Tapa dura"),
        ("0000000006", 1, "Pub C", "Francés", D("7.25"), "Tapa dura"),
    ], key=repr)


def test_users_and_rejects(spark, root, store):
    assert rows(store.users) == sorted([(1, "Uno", "u1", "1234 5678", None),
                                        (2, "Dos", "u2", None, None),
                                        (3, "Tres", "u3", None, None)], key=repr)
    assert rows(jobs.user_row_rejects(spark, root)) == [("N/A", "bad", "Bad", "bad_uid")]


def test_sales_priced_and_numbered(spark, root, store):
    assert rows(store.sales) == [
        (1, 1, 1, "0000000001", D("10.00"), None, 0, dt.date(2018, 1, 1)),
        (2, 1, 1, "000000002X", D("20.50"), None, 0, dt.date(2018, 1, 1)),
        (3, 2, 2, "0000000003", None, None, 0, dt.date(2018, 2, 3)),
        (4, 3, None, "000000002X", D("20.50"), None, 0, None),
        (5, 5, 3, "0000000006", D("7.25"), None, 0, dt.date(2018, 1, 5)),
        (6, 5, 3, "0000000006", D("7.50"), None, 0, dt.date(2018, 1, 5)),
    ]
    reasons = sorted(r["reason"] for r in jobs.sale_row_rejects(spark, root).collect())
    assert reasons == ["bad_invoice", "bad_invoice", "bad_user"]
    assert rows(jobs.unpriced_sale_rows(spark, root)) == [(4, 2, "0000000004",
                                                           dt.date(2018, 1, 1))]


def test_expenses(spark, root):
    assert rows(jobs.user_expenses(spark, root)) == sorted(
        [(1, D("30.50")), (2, None), (None, D("20.50")), (3, D("14.75"))], key=repr)
    refreshed = {r["id"]: r["expenses"] for r in jobs.refresh_user_expenses(spark, root).collect()}
    assert refreshed == {1: D("30.50"), 2: None, 3: D("14.75")}


def test_reports(spark, root):
    assert rows(jobs.author_revenue(spark, root, author=TOMAS)) == [(D("51.00"),)]
    assert rows(jobs.author_units_sold(spark, root, author=TOMAS)) == [(3,)]
    assert rows(jobs.author_revenue(spark, root, author=ANA)) == [(D("14.75"),)]
    assert rows(jobs.author_revenue(spark, root, author="Nobody")) == [(None,)]
    assert rows(jobs.author_units_sold(spark, root, author="Nobody")) == [(0,)]
    assert rows(jobs.author_books(spark, root, author=ANA)) == [(1,), (3,), (4,), (6,)]
    assert rows(jobs.title_editions(spark, root, title="Alpha")) == [(2, 2)]
    assert rows(jobs.title_editions(spark, root, title="Epsilon")) == [(1, 1)]
    assert rows(jobs.publisher_revenue(spark, root, publisher="Pub B ")) == [(D("41.00"),)]
    assert rows(jobs.publisher_revenue(spark, root, publisher="Pub B")) == [(None,)]
    assert rows(jobs.registered_sales(spark, root)) == [(5,)]
    assert rows(jobs.language_buyers(spark, root, language="Inglés")) == [(2,)]
    assert rows(jobs.language_revenue(spark, root, language="Inglés")) == [(D("41.00"),)]
    assert rows(jobs.users_without_format(spark, root)) == [(2,), (3,)]


def test_coauthor_groups(spark, root):
    assert rows(jobs.coauthor_groups(spark, root)) == [(1, 1, 1), (2, 2, 2), (3, 2, 2),
                                                       (4, 4, 1)]


def test_ratings(spark, root, store):
    accepted, rejects = store.rating_intake
    assert rows(accepted) == [(1, "0000000001", "Alpha", 100, 2),
                              (2, "0000000003", "Beta", 85, 3),
                              (6, "0000000006", "Epsilon", 7, 1)]
    assert {r["req_id"]: r["reason"] for r in rejects.collect()} == {
        3: "no_edition", 4: "bad_score", 5: "unknown_title", 7: "no_edition"}
    assert rows(jobs.score_suggestions(spark, root, score=100)) == [(1, TOMAS, "Alpha")]
    assert rows(jobs.score_suggestions(spark, root, score=7)) == [
        (6, ANA, "Beta"), (6, ANA, "Epsilon"), (6, ANA, "Gamma")]
    assert rows(jobs.score_suggestions(spark, root, score=101)) == []
    assert rows(jobs.title_score_matches(spark, root, title="Alpha")) == [(1, 1, 100, "Alpha")]
    assert rows(ratings.score_lookup(accepted, 0)) == []


def test_discount_campaigns(store):
    discounts, rejects = store.campaigns
    assert rows(discounts) == [
        (1, "000000002X", 50, dt.date(2017, 1, 1), dt.date(2017, 1, 31)),
        (2, "000000002X", 50, dt.date(2017, 1, 1), dt.date(2017, 1, 31))]
    assert rows(rejects) == [(10, 2, "nope", "unknown_isbn"),
                             (11, 1, "0000000001", "bad_date")]


def test_feed_pricing_and_rejects(store):
    sales, rejects = store.feed
    assert rows(sales) == [
        (7, 100, 1, "000000002X", D("10.25"), 1, 0, dt.date(2018, 3, 1)),
        (8, 101, 2, "0000000001", D("10.00"), None, 0, dt.date(2018, 3, 2)),
        (9, 106, 1, "0000000003", None, None, 0, dt.date(2018, 3, 3)),
    ]
    assert {r["line_no"]: r["reason"] for r in rejects.collect()} == {
        3: "empty", 4: "bad_number", 5: "unknown_user", 6: "unknown_isbn", 7: "fields",
        8: "bad_date"}


def test_basket_purchases(spark, store):
    sales, rejects = commerce.basket_purchases(store.raw.basket_requests, store.users,
                                               store.edition_facts, 5, 6)
    assert rows(sales) == [(7, 6, 3, "0000000001", D("10.00"), None, 0, None),
                           (8, 6, 3, "0000000001", D("10.00"), None, 0, None),
                           (9, 7, 1, "000000002X", D("20.50"), None, 0, None)]
    assert rows(rejects) == [(21, 1, "0000000001", "unknown_nick"),
                             (22, 1, "nope", "unknown_isbn")]


def test_cancellations_and_day_of_writes(spark, root, store):
    kept = sorted(r["id"] for r in jobs.invoice_cancellations(spark, root).collect())
    assert kept == [3, 4]
    after = rows(jobs.sales_after_writes(spark, root))
    # Feed invoices 100, 101 and 106 stay; baskets take invoices 107 and 108 after them.
    assert sorted(r[1] for r in after) == [2, 3, 100, 101, 106, 107, 107, 108]
    ids = [r[0] for r in after]
    assert sorted(ids) == [3, 4, 7, 8, 9, 10, 11, 12]


@pytest.mark.parametrize("name", ["build_sales", "revenue_by_author", "language_summary",
                                  "sales_after_writes", "author_catalogue", "editions_by_title",
                                  "discounted_units_by_author", "feed_line_rejects",
                                  "refresh_expenses_after_writes", "rating_suggestions_all"])
def test_edge_store_matches_sql(spark, root, name):
    con = duck_connection(root)
    expected = con.execute(getattr(jobs_sql, name.upper() + "_SQL")).fetchall()
    assert_same_rows(spark_rows(getattr(jobs, name)(spark, root)), expected, name)


def test_all_at_once_reports_agree_with_one_parameter_reports(spark, root, store):
    by_author = {r["name"]: r for r in jobs.revenue_by_author(spark, root).collect()}
    for name in (TOMAS, ANA, LUCIA):
        one = jobs.author_revenue(spark, root, author=name).first()["revenue"]
        assert by_author[name]["revenue"] == one
    by_pub = {r["editorial_name"]: r["revenue"]
              for r in jobs.revenue_by_publisher(spark, root).collect()}
    assert by_pub["Pub B "] == D("41.00")


def test_pricing_can_respect_discount_validity(spark, store):
    # Made-up discounts: one for an ISBN in early March, one store-wide for
    # March 2nd and 3rd, one whose period ends before it starts.
    discounts = spark.createDataFrame([
        (1, "000000002X", 50, dt.date(2018, 3, 1), dt.date(2018, 3, 1)),
        (2, None, 10, dt.date(2018, 3, 2), dt.date(2018, 3, 3)),
        (3, "0000000001", 90, dt.date(2018, 3, 5), dt.date(2018, 3, 1)),
        (4, "0000000001", 30, dt.date(2018, 1, 1), dt.date(2018, 1, 31)),
    ], "id long, isbn string, discount int, start_date date, end_date date")
    sales, _ = commerce.sales_feed_pricing(store.raw.feed_lines, store.edition_facts,
                                           store.users, discounts, 100, respect_validity=True)
    assert {r["invoiceid"]: (r["price"], r["discount_id"]) for r in sales.collect()} == {
        100: (D("10.25"), 1), 101: (D("9.00"), 2), 106: (None, 2)}
    plain, _ = commerce.sales_feed_pricing(store.raw.feed_lines, store.edition_facts,
                                           store.users, discounts, 100)
    assert {r["invoiceid"]: r["discount_id"] for r in plain.collect()} == {
        100: 1, 101: 3, 106: None}


def test_discounted_copies_come_from_the_feed(spark, root):
    assert rows(jobs.author_discounted_units(spark, root, author=TOMAS)) == [(1,)]
    assert rows(jobs.author_discounted_units(spark, root, author=ANA)) == [(0,)]
    by_author = {r["name"]: (r["units"], r["discounted"])
                 for r in jobs.discounted_units_by_author(spark, root).collect()}
    # Tomás: three loaded sales and two priced feed sales of his editions.
    assert by_author[TOMAS] == (5, 1)
