"""Shared fixtures: one local Spark session, DuckDB views over a delivery
folder, and row-multiset comparison."""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from pathlib import Path

import duckdb
import pytest

from tomo import build_session

RAW_TABLES = ["book_rows", "price_rows", "user_rows", "sale_rows", "feed_lines",
              "rating_requests", "discount_requests", "basket_requests", "invoice_cancels",
              "new_price_rows", "old_edition_rows", "old_copy_rows", "old_sale_rows"]


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(root)


def delivery(name: str) -> str:
    path = data_root() / name
    if not path.exists():
        pytest.skip(f"no test delivery {name}")
    return str(path)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="tomo-tests", shuffle_partitions=8)
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tomo-test-ckpt-"))
    yield session
    session.stop()


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in RAW_TABLES:
        path = Path(root) / f"{table}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], context: str = "") -> None:
    a, e = Counter(actual), Counter(expected)
    if a != e:
        missing = list((e - a).elements())[:5]
        extra = list((a - e).elements())[:5]
        raise AssertionError(
            f"{context}: {len(actual)} rows vs {len(expected)} expected; "
            f"missing {missing}; unexpected {extra}")
