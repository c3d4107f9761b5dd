"""Reports over stored tables, the day's writes and concurrent appends."""

from __future__ import annotations

import itertools
import tempfile
from decimal import Decimal

import pytest

from tests.conftest import spark_rows
from tests.edge_store import write_edge_store
from tomo import jobs
from tomo.plans import daily
from tomo.plans.names import author_variant_pairs
from tomo.sources import RawTables, TableStore

REPORTS = ["author_books", "author_catalogue", "author_revenue", "author_units_sold",
           "bestsellers_by_language", "editions_by_title", "invoice_totals", "language_buyers",
           "language_revenue", "language_summary", "monthly_sales", "publisher_revenue",
           "registered_sales", "revenue_by_author", "revenue_by_publisher", "title_editions",
           "user_expenses", "user_spend_by_month", "users_without_format"]


@pytest.fixture(scope="module")
def root(spark):
    return write_edge_store(spark)


@pytest.fixture(scope="module")
def loaded(spark, root):
    out = tempfile.mkdtemp(prefix="tomo-loaded-")
    jobs.load_store(spark, root, out_root=out)
    return TableStore(spark, out)


def rows(df):
    return sorted(spark_rows(df), key=repr)


@pytest.mark.parametrize("name", REPORTS)
def test_reports_agree_on_a_delivery_and_its_store(spark, root, loaded, name):
    report = getattr(jobs, name)
    assert rows(report(spark, loaded)) == rows(report(spark, root))


def test_a_delivery_is_applied_once_and_all_at_once(spark, root, monkeypatch):
    out = tempfile.mkdtemp(prefix="tomo-day-")
    jobs.load_store(spark, root, out_root=out)
    store = TableStore(spark, out)
    before = store.current_paths()
    with monkeypatch.context() as patch:
        patch.setattr(store, "publish", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            daily.apply_day_writes(RawTables(spark, root), store)
    assert store.current_paths() == before
    first = rows(daily.apply_day_writes(RawTables(spark, root), store))
    paths = store.current_paths()
    assert rows(daily.apply_day_writes(RawTables(spark, root), store)) == first
    assert store.current_paths() == paths != before


def test_a_day_is_applied_again_after_a_new_load(spark, root):
    out = tempfile.mkdtemp(prefix="tomo-again-")
    first = rows(jobs.day_writes(spark, root, out_root=out))
    assert rows(jobs.day_writes(spark, root, out_root=out)) == first


def test_standard_reports_agree_with_single_reports(spark, root):
    out = tempfile.mkdtemp(prefix="tomo-reports-")
    found = {(r.report, r.subject): r.value
             for r in jobs.store_report_run(spark, root, out_root=out).collect()}
    store = TableStore(spark, out)
    for name, subject in [("author_units_sold", "Ana Ruiz"), ("author_revenue", "Ana Ruiz"),
                          ("author_discounted_units", "Tomás Ibarzábal Rey"),
                          ("author_revenue", "Lucía Morvedre Anaya"),
                          ("publisher_revenue", "Pub B "), ("language_buyers", "Inglés"),
                          ("language_revenue", "Francés"), ("title_editions", "Delta"),
                          ("registered_sales", None)]:
        single = getattr(jobs, name)(spark, store, *([subject] if subject else [])).first()[0]
        assert found[name, subject] == single, name
    # Made-up delivery: both discounts are on an edition of "Pub B ".
    assert found["publisher_discount_periods", "Pub B "] == 2
    assert found["publisher_discount_periods", "Pub A"] == 0
    assert found["users_without_format", "Libro de bolsillo"] == Decimal(
        jobs.users_without_format(spark, store).count())
    # Five titles, three each of named authors, publishers and languages.
    assert len(found) == 5 * 2 + 3 * 3 + 3 * 2 + 3 * 2 + 2


def test_appends_that_overlap_are_both_kept(spark):
    root = tempfile.mkdtemp(prefix="tomo-appends-")
    one, two = TableStore(spark, root), TableStore(spark, root)
    one.write_snapshot("numbers", spark.range(1))
    # The second writer publishes between the first one's write and publication.
    path = one.write_unpublished("numbers", spark.range(1, 2))
    two.append_rows("numbers", spark.range(2, 3))
    one.publish({}, added={"numbers": path})
    assert rows(one.scan_table("numbers")) == [(0,), (1,), (2,)]
    one.write_snapshot("numbers", spark.range(5, 6))
    assert rows(two.scan_table("numbers")) == [(5,)]


def test_variant_pairs_match_comparing_all_names(spark):
    # Made-up spellings; the folded forms are written beside them.
    names = {"Ana Ruiz": "ana ruiz", "RUIZ, Ána": "ana ruiz", "Ana Ruis": "ana ruis",
             "Ana Riuz": "ana riuz", "Ana Ruizo": "ana ruizo", "Bo": "bo", "Ob": "ob", "B": "b",
             "Nob": "nob", "!": "", "": "", "Ana R. Uiz": "ana r uiz", "aab": "aab", "aba": "aba",
             "baa": "baa"}
    ids = {i: n for i, n in enumerate(names)}

    def edits(a, b):
        if a == b:
            return 0
        letters = set(a + b)
        near = {a[:i] + a[i + 1:] for i in range(len(a))}
        near |= {a[:i] + c + a[i + k:] for i in range(len(a) + 1) for c in letters for k in (0, 1)}
        near |= {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
        return 1 if b in near else None

    expected = [(i, ids[i], j, ids[j], n) for i, j in itertools.combinations(ids, 2)
                if names[ids[i]] and names[ids[j]]
                and (n := edits(names[ids[i]], names[ids[j]])) is not None]
    authors = spark.createDataFrame([*ids.items(), (99, None)], "id long, name string")
    assert rows(author_variant_pairs(authors)) == sorted(expected, key=repr)


def test_separate_writes_continue_the_numbers_of_the_store(spark, root):
    """Discounts, feed and baskets, each applied twice to a loaded store."""
    out = tempfile.mkdtemp(prefix="tomo-writes-")
    jobs.load_store(spark, root, out_root=out)
    store = TableStore(spark, out)
    loaded = store.scan_table("sales").count()
    writes = [jobs.discount_campaigns, jobs.sales_feed_pricing, jobs.basket_purchases]
    first = [rows(write(spark, root, out_root=out)) for write in writes]
    assert [rows(write(spark, root, out_root=out)) for write in writes] == first
    assert [len(r) for r in first] == [2, 3, 3]
    stored = store.scan_table("sales").collect()
    assert len(stored) == loaded + 6 == len({r.id for r in stored})
    ids = [r.id for r in store.scan_table("discounts").collect()]
    assert sorted(ids) == [1, 2]
    # The feed's discounted sale names a stored discount.
    assert {r.discount_id for r in stored} == {None, 1}
    # The day's writes find nothing left but the cancellations.
    daily.apply_day_writes(RawTables(spark, root), store)
    kept = store.scan_table("sales").collect()
    assert {r.id for r in kept} < {r.id for r in stored} and len(kept) == len({r.id for r in kept})
