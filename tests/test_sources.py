"""Sources and sinks: raw files, feed files, the snapshot store and the load."""

from __future__ import annotations

import os
import tempfile

from tests.conftest import spark_rows
from tests.edge_store import write_edge_store
from tomo import jobs
from tomo.plans import load
from tomo.bookstore import Bookstore
from tomo.schemas import STORE_SCHEMAS
from tomo.sources import TableStore, malformed_lines, read_feed_files, read_staging, register_views
from tomo.operators import ConstraintRule, check_constraints
from tomo.sources.store import drop_views


def test_staging_reader_keeps_text_as_is(spark):
    folder = tempfile.mkdtemp(prefix="tomo-tsv-")
    # Made-up price list lines in the raw file's encoding, with a header and dirt.
    lines = ["ISBN\tPrecio", "0000000001\t14,63", '"000000002X\t7,20', "0000000003\t",
             "00000000\\4\t1,00", ""]
    with open(os.path.join(folder, "precios.txt"), "wb") as f:
        f.write("\n".join(lines).encode("iso-8859-1"))
    got = spark_rows(read_staging(spark, folder, "price_rows"))
    assert got == [("ISBN", "Precio"), ("0000000001", "14,63"), ('"000000002X', "7,20"),
                   ("0000000003", None), ("00000000\\4", "1,00")]


def test_staging_reader_decodes_latin1(spark):
    folder = tempfile.mkdtemp(prefix="tomo-tsv-")
    # A made-up catalogue line with accents, in Latin-1.
    line = "Tomás Ibarzábal\tAño\tTapa dura\t100\tPub\t2001-5-1\tInglés\t0000000001\n"
    with open(os.path.join(folder, "libros.txt"), "wb") as f:
        f.write(line.encode("iso-8859-1"))
    row = read_staging(spark, folder, "book_rows").first()
    assert row["author_name"] == "Tomás Ibarzábal" and row["language"] == "Inglés"


def test_lines_with_other_numbers_of_fields_are_set_apart(spark):
    """Made-up price lines: too few fields, too many, only empty ones, outer spaces."""
    folder = tempfile.mkdtemp(prefix="tomo-tsv-")
    with open(os.path.join(folder, "precios.txt"), "wb") as f:
        f.write("1\n2\t3\t\n\t\n ñ \t 'x\n".encode("iso-8859-1"))
    assert spark_rows(read_staging(spark, folder, "price_rows")) == [(None, None), (" ñ ", " 'x")]
    assert spark_rows(malformed_lines(spark, folder, "price_rows")) == [
        ("price_rows", "1", 1), ("price_rows", "2\t3\t", 3)]


def test_a_large_feed_file_is_read_by_several_tasks(spark):
    """Made-up lines of different lengths, some empty."""
    folder, lines = tempfile.mkdtemp(prefix="tomo-feed-"), [f"{i} " * (i % 7) for i in range(5000)]
    for name in ("a.tsv", "b.tsv"):
        with open(os.path.join(folder, name), "w") as f:
            f.write("\n".join(lines))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        rows = read_feed_files(spark, folder)
        assert spark.read.text(folder).rdd.getNumPartitions() > 6
        assert sorted(spark_rows(rows)) == [(name, i + 1, line) for name in ("a.tsv", "b.tsv")
                                            for i, line in enumerate(lines)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_feed_files_keep_file_names_and_line_numbers(spark):
    folder = tempfile.mkdtemp(prefix="tomo-feed-")
    # Made-up feed files.
    with open(os.path.join(folder, "ventas_a.tsv"), "w") as f:
        f.write("1\t2\t0000000001\t2018-01-01\n\n3 4 0000000002 2018-01-02\r\n")
    with open(os.path.join(folder, "ventas_b.tsv"), "w") as f:
        f.write("5\t6\t0000000003\t2018-01-03\n")
    got = sorted(spark_rows(read_feed_files(spark, folder)))
    assert got == [("ventas_a.tsv", 1, "1\t2\t0000000001\t2018-01-01"),
                   ("ventas_a.tsv", 2, ""),
                   ("ventas_a.tsv", 3, "3 4 0000000002 2018-01-02\r"),
                   ("ventas_b.tsv", 1, "5\t6\t0000000003\t2018-01-03")]


def test_table_store_snapshots(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="tomo-store-"))
    store.create_table("payment_methods", STORE_SCHEMAS["payment_methods"])
    store.create_table("payment_methods", STORE_SCHEMAS["payment_methods"])
    assert store.scan_table("payment_methods").count() == 0
    store.append_rows("payment_methods", spark.createDataFrame([(0, "Credit Card")],
                                                               "id long, description string"))
    appended = store.current_paths()["payment_methods"]
    assert len(appended) == 2
    old = store.scan_table("payment_methods")
    store.write_snapshot("payment_methods", old.union(
        spark.createDataFrame([(1, "Cash")], "id long, description string")))
    assert store.current_paths()["payment_methods"] != appended
    assert sorted(spark_rows(store.scan_table("payment_methods", ["id"]))) == [(0,), (1,)]
    assert spark.read.parquet(*appended).count() == 1
    store.drop_table("payment_methods")
    assert not store.exists("payment_methods")


def test_views_expose_tables_to_sql(spark):
    names = register_views({"tiny_numbers": spark.range(3)})
    assert spark.sql("SELECT sum(id) AS s FROM tiny_numbers").first()["s"] == 3
    drop_views(spark, names)
    assert not spark.catalog.tableExists("tiny_numbers")


def test_load_store_writes_publishes_and_checks(spark):
    root = write_edge_store(spark)
    out = tempfile.mkdtemp(prefix="tomo-load-")
    counts = dict(spark_rows(jobs.load_store(spark, root, out_root=out)))
    assert counts == {"books": 7, "editions": 4, "authors": 4, "relations": 7, "users": 3,
                      "payment_methods": 3, "sales": 6, "discounts": 0}
    store = TableStore(spark, out)
    assert store.scan_table("sales").count() == 6
    assert store.scan_table("user_row_rejects").count() == 1
    users = {r["id"]: r["expenses"] for r in store.scan_table("users").collect()}
    assert str(users[1]) == "30.50"
    rerun = dict(spark_rows(jobs.load_store(spark, root, out_root=out)))
    assert rerun == counts
    report = {r["rule"]: r["violations"]
              for r in load.store_constraints(
                  {n: store.scan_table(n) for n in STORE_SCHEMAS if n != "scores"}).collect()}
    assert len(report) == len(load.STORE_RULES)
    # Sales of 0000000006 are priced but the ISBN's edition exists, so no sale
    # breaks its foreign key; the duplicated user row was collapsed.
    assert report["fk:sales.isbn"] == 0 and report["pk:users.id"] == 0
    assert report["fk:sales.user_id"] == 0


def test_strict_constraints_fail_on_violations(spark):
    dup = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c")], "id long, name string")
    rules = [ConstraintRule("pk", "authors", "id")]
    assert check_constraints({"authors": dup}, rules).first()["violations"] == 3
    try:
        check_constraints({"authors": dup}, rules, strict=True)
    except ValueError as exc:
        assert "pk:authors.id=3" in str(exc)
    else:
        raise AssertionError("strict check did not fail")


def test_bookstore_tables_have_declared_schemas(spark):
    store = Bookstore.from_folder(spark, write_edge_store(spark))
    for name, df in store.store_tables().items():
        assert [f.name for f in df.schema.fields] == [f.name for f in STORE_SCHEMAS[name].fields]


def test_day_writes_on_the_stored_store_match_the_jobs(spark):
    root = write_edge_store(spark)
    out = tempfile.mkdtemp(prefix="tomo-day-")
    counts = dict(spark_rows(jobs.day_writes(spark, root, out_root=out)))
    store = TableStore(spark, out)
    assert sorted(spark_rows(store.scan_table("sales"))) == sorted(
        spark_rows(jobs.sales_after_writes(spark, root)))
    assert sorted(spark_rows(store.scan_table("users")), key=repr) == sorted(
        spark_rows(jobs.refresh_expenses_after_writes(spark, root)), key=repr)
    assert counts["discounts"] == 2 and counts["feed_line_rejects"] == 6
    assert counts["basket_item_rejects"] == 2 and counts["campaign_rejects"] == 2


def test_strict_load_publishes_nothing_when_rules_fail(spark):
    import pytest

    from tests.conftest import delivery
    root = delivery("odd")
    out = tempfile.mkdtemp(prefix="tomo-strict-")
    with pytest.raises(ValueError, match="pk:users.id"):
        load.load_store(Bookstore.from_folder(spark, root), out, strict=True)
    assert TableStore(spark, out).current_paths() == {}
