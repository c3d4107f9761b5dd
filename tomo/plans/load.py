"""The nightly load: raw files in, a constraint-checked store out.

All eight tables are written as new snapshots and published together only
after every one is written and checked, so readers never see a half-loaded
store. Refused user and sale rows go to quarantine tables beside the store. A load
starts anew: the refusals and notes of a day's writes to the store before are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tomo.operators import ConstraintRule as R
from tomo.operators import check_constraints
from tomo.plans import staging
from tomo.plans.daily import APPLIED, DAY_TABLES
from tomo.schemas import STORE_SCHEMAS
from tomo.sources import TableStore

# Declared keys, foreign keys, required columns and length limits of the store.
STORE_RULES: list[R] = [
    R("pk", "books", "id"), R("pk", "editions", "isbn"), R("pk", "authors", "id"),
    R("pk", "relations", "id"), R("pk", "users", "id"), R("pk", "payment_methods", "id"),
    R("pk", "sales", "id"), R("pk", "discounts", "id"),
    R("fk", "editions", "book_id", "books", "id"),
    R("fk", "relations", "book_id", "books", "id"),
    R("fk", "relations", "author_id", "authors", "id"),
    R("fk", "discounts", "isbn", "editions", "isbn"),
    R("fk", "sales", "user_id", "users", "id"),
    R("fk", "sales", "isbn", "editions", "isbn"),
    R("fk", "sales", "discount_id", "discounts", "id"),
    R("fk", "sales", "payment_method", "payment_methods", "id"),
    R("notnull", "books", "title"), R("notnull", "relations", "book_id"),
    R("notnull", "relations", "author_id"), R("notnull", "discounts", "discount"),
    R("len", "books", "title", limit=512), R("len", "editions", "isbn", limit=13),
    R("len", "editions", "editorial_name", limit=256),
    R("len", "editions", "language", limit=20), R("len", "editions", "info", limit=1024),
    R("len", "authors", "name", limit=256), R("len", "users", "name", limit=128),
    R("len", "users", "nick", limit=128), R("len", "users", "card", limit=19),
    R("len", "discounts", "isbn", limit=13),
]


def store_constraints(tables: dict[str, DataFrame], strict: bool = False) -> DataFrame:
    return check_constraints(tables, STORE_RULES, strict=strict)


def quarantine_tables(bookstore) -> dict[str, DataFrame]:
    """The rows and lines of a delivery that the store cannot take."""
    raw = bookstore.raw
    tables = {"user_row_rejects": staging.user_row_rejects(raw.user_rows),
              "sale_row_rejects": staging.sale_row_rejects(raw.sale_rows)}
    malformed = raw.malformed_lines()
    return tables if malformed is None else tables | {"malformed_lines": malformed}


def load_store(bookstore, out_root: str, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Write the store and its quarantine tables under ``out_root``.

    Returns ``(row counts per table, constraint report)``. With ``strict=True``
    a violated rule stops the load before the new store is published.
    """
    spark: SparkSession = bookstore.spark
    store = TableStore(spark, out_root)
    paths = {"sales": store.write_unpublished("sales", bookstore.sales.to(STORE_SCHEMAS["sales"]))}
    # The stored sales have their prices, so expenses need no second reading of the delivery.
    for name, df in bookstore.store_tables(sold=spark.read.parquet(paths["sales"])).items():
        if name not in paths:
            paths[name] = store.write_unpublished(name, df)
    written = {name: spark.read.parquet(path) for name, path in paths.items()}
    report = store_constraints(written, strict=strict)
    report = spark.createDataFrame(report.collect(), report.schema)
    for name, df in quarantine_tables(bookstore).items():
        path = store.new_snapshot_path(name)
        df.write.parquet(path)
        paths[name] = path
    # Writes applied to the store before are not in the new one.
    store.publish(dict.fromkeys([*DAY_TABLES, APPLIED]) | paths)
    counts = [(name, written[name].count()) for name in written]
    schema = T.StructType([T.StructField("table_name", T.StringType()),
                           T.StructField("row_count", T.LongType())])
    return spark.createDataFrame(counts, schema), report


__all__ = ["STORE_RULES", "load_store", "quarantine_tables", "store_constraints"]
