"""A store brought to its next delivery equals one loaded from it; authors merged by spelling, the
older store moved over, and buyers counted at every level. All rows are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import re
import tempfile
from collections import Counter, defaultdict
from decimal import Decimal as D

import pytest

from tests import edge_store
from tests.conftest import spark_rows
from tomo import jobs
from tomo.bookstore import Bookstore
from tomo.plans import load, renewal, reports
from tomo.plans.renewal import SHOWN, renew_store
from tomo.schemas import SALES_COLUMNS, STORE_SCHEMAS
from tomo.sources import TableStore


def new_store(spark) -> TableStore:
    return TableStore(spark, tempfile.mkdtemp(prefix="tomo-renewal-"))


def contents(store: TableStore) -> dict[str, Counter]:
    """The rows of every table, without the ids of sales."""
    return {name: Counter(spark_rows(store.scan_table(name).drop(*["id"] if name == "sales" else [])))
            for name in (*STORE_SCHEMAS, "user_row_rejects", "sale_row_rejects") if store.exists(name)}


@pytest.fixture(scope="module")
def roots(spark):
    """Two deliveries: the second has other prices, books, users and refusals, more copies of one
    sale and fewer of another."""
    same = ("1", "1", "000000002X", "2018-01-01")
    other = ("2", "2", "0000000001", None)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(edge_store, "SALE_ROWS", [*edge_store.SALE_ROWS, *[other] * 5])
        first = edge_store.write_edge_store(spark)
        patch.setattr(edge_store, "SALE_ROWS", [
            *(r for r in edge_store.SALE_ROWS if r != other and r[0] not in ("5", "F-9")), *[other] * 2, *[same] * 6])
        patch.setattr(edge_store, "PRICE_ROWS", [*edge_store.PRICE_ROWS[:-2], ("0000000004", "3,10")])
        patch.setattr(edge_store, "USER_ROWS", [*edge_store.USER_ROWS, ("7", "u7", "Siete", None, None, None)])
        return first, edge_store.write_edge_store(spark)


@pytest.mark.parametrize("order", [(0, 1), (1, 0), (0, 0)])
def test_renewed_store_equals_a_new_load(spark, roots, order, monkeypatch):
    monkeypatch.setattr(renewal, "COPIES_AT_ONCE", 2)
    old, new = (Bookstore.from_folder(spark, roots[i]) for i in order)
    store, expected = new_store(spark), new_store(spark)
    load.load_store(old, store.root)
    before = contents(store)["sales"]
    load.load_store(new, expected.root)
    changes = spark_rows(renew_store(store, new))
    assert contents(store) == contents(expected)
    ids = [r.id for r in store.scan_table("sales").collect()]
    assert len(set(ids)) == len(ids)

    shown = [[c for c in SALES_COLUMNS if c != "id"].index(c) for c in SHOWN]
    counts: dict = defaultdict(lambda: [0, 0])
    for i, sales in enumerate((before, contents(expected)["sales"])):
        for row, n in sales.items():
            counts[tuple(row[c] for c in shown)][i] += n
    assert sorted(changes, key=repr) == sorted(
        ((*row, *n) for row, n in counts.items() if n[0] != n[1]), key=repr)
    assert bool(changes) == (order != (0, 0))

    paths = store.current_paths()
    assert renew_store(store, new).isEmpty() and store.current_paths() == paths


def test_more_sales_are_added_without_writing_the_others_again(spark, roots):
    store = new_store(spark)
    load.load_store(Bookstore.from_folder(spark, roots[0]), store.root)
    folders = store.current_paths()["sales"]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(edge_store, "SALE_ROWS", [
            *edge_store.SALE_ROWS, *[("2", "2", "0000000001", None)] * 5, ("9", "1", "0000000001", "2018-01-09")])
        more = Bookstore.from_folder(spark, edge_store.write_edge_store(spark))
    assert spark_rows(renew_store(store, more)) == [(9, 1, "0000000001", D("10.00"), dt.date(2018, 1, 9), 0, 1)]
    assert store.current_paths()["sales"][:-1] == folders


def test_buyers_of_every_level_equal_plain_sets(spark):
    editions = {"a": ("P", "es"), "b": ("P", None), "c": (None, "es"), "d": ("P ", "ES")}
    bought = [(i % 7 or None, "abcde"[i * i % 5], None if i % 6 == 0 else dt.date(2015 + i % 3, 1, 1))
              for i in range(90)]
    expected = defaultdict(set)
    for user, isbn, day in bought:
        if user and isbn in editions:
            values = (*editions[isbn], day and day.year)
            for level in itertools.product([True, False], repeat=3):
                expected[level + tuple(v if used else None for v, used in zip(values, level, strict=True))].add(user)
    found = reports.buyer_cube(
        spark.createDataFrame(bought, "user_id long, isbn string, sale_date date"),
        spark.createDataFrame([(k, *v) for k, v in editions.items()], "isbn string, editorial_name string, language string"))
    assert sorted(spark_rows(found), key=repr) == sorted(((*k, len(v)) for k, v in expected.items()), key=repr)


def test_buyers_are_not_dealt_out_once_per_level(spark, monkeypatch):
    monkeypatch.setattr(reports, "SALES_AT_ONCE", 10, raising=False)
    found = reports.buyer_cube(
        spark.createDataFrame([(i, "a", None) for i in range(40)], "user_id long, isbn string, sale_date date"),
        spark.createDataFrame([("a", "P", "es")], "isbn string, editorial_name string, language string"))
    dealt = re.findall(r"hashpartitioning\(([^)]*)\)", found._jdf.queryExecution().toString())
    assert dealt and not [keys for keys in dealt if "user_id" in keys and "language" in keys and "year" in keys
                          and ("by_" in keys or "grouping" in keys)]
    assert {r.buyers for r in found.collect()} == {40}


def test_authors_are_stored_once(spark):
    """``Ruiz, ana`` has two rows of one book that Ana Ruiz has too, and one of another."""
    books = [("Ana Ruiz", "A", "1"), ("Ana Ruiz", "B", "2"), ("Ana Ruiz", "C", "3"), ("Ruiz, ana", "A", "1"),
             ("Ruiz, ana", "D", "4"), ("ANÁ RUIZ", "D", "4"), ("Eva Gil", "A", "1"), ("eva gil", "B", "2"),
             (None, "E", "5"), ("???", "E", "5"), ("!!!", "F", None)]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(edge_store, "BOOK_ROWS", [
            (name, title, None, None, None, "2001-01-01", None, isbn) for name, title, isbn in books])
        root = edge_store.write_edge_store(spark)
    store = new_store(spark)
    assert sorted(spark_rows(jobs.author_merge(spark, root, out_root=store.root)), key=repr) == sorted([
        ("Ana Ruiz", 3, 4), ("Eva Gil", 2, 2), (None, 1, 0), ("???", 1, 1), ("!!!", 1, 1)], key=repr)
    assert sorted(spark_rows(store.scan_table("author_spellings"))) == [
        ("ANÁ RUIZ", "Ana Ruiz"), ("Ruiz, ana", "Ana Ruiz"), ("eva gil", "Eva Gil")]
    later = Bookstore.from_folder(spark, root, author_spellings=store.scan_table("author_spellings"))
    assert Counter(spark_rows(later.authors)) == Counter(spark_rows(store.scan_table("authors")))


def test_older_store_is_moved_over(spark):
    root = edge_store.write_edge_store(spark)
    old = {"edition": ("isbn string, name string, editor_name string, editorial_name string, language_iso string, "
                       "price string, edition_date string, info string", [
                           ("0000000001", "Other", None, "Other", "FR", "1", None, None),
                           ("77 ", "Zeta", "E", "Pub Z", "ES", "3,50", "1999-1-2", None),
                           ("77", "Omega", "E", None, "EU", "2.00", None, "X_Y"), ("78", "Kilo", None, None, None, "x", "?", None)]),
           "copy": ("product_id long, edition_id string", [(1, "0000000001 "), (2, "77"), (3, "99")]),
           "sale": ("sale_id long, user_id long, product_id long, price string, payment_method long, sale_date string", [
               (5, 1, 1, "4,00", 1, "2010-01-01"), (6, None, 2, "2.25", 2, None), (7, 1, 2, "?", 0, "x"),
               (8, 1, None, "9", 0, None), (9, 1, 44, "9", 0, None), (10, 1, 3, "9", 0, None)])}
    for name, (schema, rows) in old.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/old_{name}_rows.parquet")
    store, now = new_store(spark), Bookstore.from_folder(spark, root)
    found = {r.isbn: tuple(r)[1:] for r in jobs.old_store_migration(spark, root, out_root=store.root).collect()}
    assert found["77"] == ("Omega", dt.date(1999, 1, 2), "Pub Z", "EU", D("2.00"), "X_Y", 2, D("2.25"))
    assert found["78"] == ("Kilo", None, None, None, None, None, 0, None)
    assert found["0000000001"][0] == "Alpha" and found["0000000001"][-2:] == (2, D("14.00"))
    assert found.keys() == {r.isbn for r in now.editions.collect()} | {"77", "78"}
    moved = store.scan_table("sales").where("invoiceid is null").orderBy("id").collect()
    assert [(r.user_id, r.isbn, r.payment_method) for r in moved] == [
        (1, "0000000001", 1), (None, "77", 2), (1, "77", 0), (1, None, 0), (1, None, 0), (1, "99", 0)]
    for table in ("books", "sales"):
        ids = sorted(r.id for r in store.scan_table(table).collect())
        assert ids == list(range(1, len(ids) + 1))
