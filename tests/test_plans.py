"""Plan shape and invariants: what the jobs must look like at scale."""

from __future__ import annotations

import contextlib
import inspect
import io
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import delivery, spark_rows
from tomo import jobs
from tomo.bookstore import Bookstore
from tomo.functions import parse_price, strict_long
from tomo.operators import assign_ids, ids
from tomo.plans import catalog, commerce, ratings, sales
from tomo.session import pin
from tomo.sources import TableStore

STREAMS = {"rating_stream", "sales_feed_stream", "basket_stream", "campaign_stream"}
WRITERS = {"load_store", "check_constraints"}
JOB_NAMES = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                   if f.__module__ == "tomo.jobs" and not n.startswith("_")
                   and n not in STREAMS | WRITERS)


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def root():
    return delivery("sf0.001")


@pytest.fixture(scope="module")
def text_root(spark, root):
    """The same delivery as tab-separated text files."""
    folder = tempfile.mkdtemp(prefix="tomo-text-")
    for name in ("book_rows", "price_rows", "user_rows", "sale_rows"):
        rows = spark.read.parquet(f"{root}/{name}.parquet")
        rows.select(F.concat_ws("\t", *[F.coalesce(F.translate(F.col(c).cast("string"), "\t\r\n", "   "), F.lit(""))
                                        for c in rows.columns])).write.text(f"{folder}/{name}.txt")
    return folder


@pytest.mark.parametrize("name", JOB_NAMES)
def test_no_python_udf_or_cartesian_product(spark, root, text_root, name):
    text = plan_text(getattr(jobs, name)(spark, text_root if name == "load_text_delivery" else root))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plans a {bad}"


def test_scans_read_only_needed_columns(spark, root):
    text = plan_text(jobs.publisher_revenue(spark, root))
    book_scans = [line for line in text.splitlines()
                  if "ReadSchema" in line and "author_name" in line]
    assert book_scans and all("pages" not in line for line in book_scans)
    sale_scans = [line for line in text.splitlines()
                  if "ReadSchema" in line and "invoiceid" in line]
    assert sale_scans and all("sale_date" not in line for line in sale_scans)


def test_header_filter_is_pushed_into_the_scan(spark, root):
    text = plan_text(jobs.stage_price_rows(spark, root))
    assert "PushedFilters" in text and "ISBN" in text


def test_score_lookup_reads_one_score_folder(spark, root):
    store = Bookstore.from_folder(spark, root)
    path = tempfile.mkdtemp(prefix="tomo-scores-") + "/scores"
    ratings.write_score_store(store.scores, path)
    stored = spark.read.parquet(path)
    looked_up = ratings.score_lookup(stored, 31)
    assert "PartitionFilters: [isnotnull(score" in plan_text(looked_up)
    assert sorted(spark_rows(looked_up)) == sorted(
        spark_rows(ratings.score_lookup(store.scores, 31)))


def test_ids_do_not_depend_on_partitioning(spark):
    data = spark.range(0, 5000).select(
        (F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 13).alias("v"))
    few = assign_ids(data.repartition(3), ["k"])
    many = assign_ids(data.repartition(17), ["k"])
    assert sorted(spark_rows(few)) == sorted(spark_rows(many))
    got = sorted(spark_rows(few))
    assert [r[0] for r in got] == list(range(1, 5001))
    assert all(r[0] == r[1] + 1 for r in got)


def test_ids_start_where_asked_and_keep_nulls_first(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",), ("a",)], "name string")
    got = sorted(spark_rows(assign_ids(df, ["name"], start=10)), key=lambda r: r[0])
    assert [r[0] for r in got] == [10, 11, 12, 13]
    assert [r[1] for r in got] == [None, "a", "a", "b"]


def test_columns_that_only_order_rows_are_not_stored(spark):
    df = spark.createDataFrame([("b", 2), ("a", 3), ("a", 1)], "name string, tie int")
    numbered = assign_ids(df, ["name", "tie"], keep=["name"])
    assert sorted(spark_rows(numbered)) == [(1, "a"), (2, "a"), (3, "b")]
    assert "tie" not in numbered._jdf.queryExecution().toString()


def test_adding_then_cancelling_an_invoice_restores_sales(spark, root):
    store = Bookstore.from_folder(spark, root)
    max_invoice, max_id = store.sales_extent
    nick = store.users.where(F.col("nick").isNotNull()).orderBy("id").first()["nick"]
    isbn = store.editions.orderBy("isbn").first()["isbn"]
    baskets = spark.createDataFrame([(1, None, nick, [isbn, isbn])],
                                    "basket_id long, requested_at timestamp, nick string, "
                                    "isbns array<string>")
    added, _ = commerce.basket_purchases(baskets, store.users, store.editions,
                                         max_invoice, max_id)
    grown = store.sales.unionByName(added)
    cancels = spark.createDataFrame([(1, None, str(max_invoice + 1))],
                                    "cancel_id long, requested_at timestamp, invoiceid string")
    restored = commerce.invoice_cancellations(grown, cancels)
    assert added.count() == 2
    assert sorted(spark_rows(restored)) == sorted(spark_rows(store.sales))


def test_accepted_and_refused_add_up_to_the_requests(spark, root):
    store = Bookstore.from_folder(spark, root)
    raw = store.raw
    elements = raw.discount_requests.select(F.explode("isbns")).count()
    discounts, rejects = store.campaigns
    assert discounts.count() + rejects.count() == elements
    items = raw.basket_requests.select(F.explode("isbns")).count()
    sales, refused = commerce.basket_purchases(raw.basket_requests, store.users,
                                               store.edition_facts, 0, 0)
    assert sales.count() + refused.count() == items
    feed_sales, feed_rejects = store.feed
    assert feed_sales.count() + feed_rejects.count() == raw.feed_lines.count()
    accepted, refused_ratings = store.rating_intake
    assert accepted.count() + refused_ratings.count() == raw.rating_requests.count()
    users_in = raw.user_rows.where(F.col("uid") != "uid").count()
    assert jobs.user_row_rejects(spark, raw.root).count() <= users_in


def test_invoice_lookup_takes_lists_of_any_length(spark, root):
    sales = Bookstore.from_folder(spark, root).sales
    every = [r["invoiceid"] for r in sales.select("invoiceid").distinct().collect()]
    assert len(every) > 100
    found = spark_rows(jobs.invoice_lookup(spark, root, invoices=[*every, -1]))
    assert sorted(found, key=repr) == sorted(spark_rows(sales), key=repr)
    few = spark_rows(jobs.invoice_lookup(spark, root, invoices=[every[0], 10**12]))
    assert sorted(few, key=repr) == sorted((r for r in found if r[1] == every[0]), key=repr)


def test_a_short_invoice_list_sorts_only_its_own_sales(spark, monkeypatch):
    """Made-up sales: an ISBN listed twice, one that is not listed, and a negative invoice."""
    usable = spark.createDataFrame(
        [(i % 40 - 3, None if i % 5 == 0 else i % 7, f"0{i % 4}", None) for i in range(400)],
        "invoiceid long, user_id long, isbn string, sale_date date")
    prices = spark.createDataFrame([("00", 1), ("01", 2), ("01", 3), ("02", None)], "isbn string, price int").select(
        "isbn", F.col("price").cast("decimal(12,2)").alias("price"))
    priced = sales.priced_sales(usable, prices)
    listed = [20, -3, 7, 7, 1000]
    every = [r for r in spark_rows(sales.build_sales(priced)) if r[1] in listed]
    most = []

    def counting(df):
        kept = pin(df)
        most.append(kept.count())
        return kept
    monkeypatch.setattr(ids, "pin", counting)
    found = spark_rows(sales.build_sales_of(listed, priced, usable, catalog.price_groups(prices)))
    assert sorted(found, key=repr) == sorted(every, key=repr)
    assert most == [len(every)]


def test_ratings_are_resolved_once(spark, root):
    """Storing the accepted and the refused ones does not build the books again."""
    for ratings_table in Bookstore.from_folder(spark, root).rating_intake:
        assert "Join" not in plan_text(ratings_table)


def test_write_jobs_keep_their_rows_and_refusals_in_the_store(spark, root, tmp_path):
    out = str(tmp_path / "store")
    first = spark_rows(jobs.discount_campaigns(spark, root, out_root=out))
    jobs.sales_feed_pricing(spark, root, out_root=out)
    jobs.basket_purchases(spark, root, out_root=out)
    store = TableStore(spark, out)
    assert sorted(spark_rows(store.scan_table("discounts"))) == sorted(first)
    assert {"discounts", "campaign_rejects", "sales", "feed_line_rejects",
            "basket_item_rejects"} <= set(store.current_paths())


def test_integers_and_prices_do_not_end_in_a_line_break(spark):
    row = spark.createDataFrame([("12\n", "3,5\n")], "a string, b string").select(
        strict_long("a"), parse_price("b")).first()
    assert tuple(row) == (None, None)


def test_any_whole_percentage_can_be_applied(spark):
    row = spark.createDataFrame([(-2147483647, 20)], "a int, b int").select(
        *[commerce.discounted_price(F.lit("10.00").cast("decimal(12,2)"), F.col(c)) for c in "ab"])
    assert [str(x) for x in row.first()] == ["214748374.70", "8.00"]
