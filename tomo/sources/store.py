"""A folder of Parquet tables kept as immutable snapshots.

Parquet files cannot be updated in place, so every change is written to new
folders first and then published by appending one row per table to a small
catalogue table: a rewrite (refreshed expenses, cancelled invoices, a nightly
reload) names the table's new folder, an append (new sales, new discounts) one
more. A reader never sees a half-written change, a job may read a table while
writing its next state, and nothing already published is modified. Jobs may append
to a table at the same time; a rewrite must be its table's only writer.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CATALOGUE = "_catalogue"
_CATALOGUE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("paths", T.StringType()),
    T.StructField("published_ns", T.LongType()),
    T.StructField("added", T.BooleanType()),
])


def read_if_present(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame | None:
    """The Parquet rows under ``path``, or None if there is no such path. Any other read
    error is raised: taking it for an empty table could hide or repeat data."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class TableStore:
    """Snapshot tables under ``root``; ``root`` must be reachable by every executor."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- catalogue -----------------------------------------------------------
    def _catalogue(self) -> DataFrame | None:
        return read_if_present(self.spark, _CATALOGUE_SCHEMA, f"{self.root}/{CATALOGUE}")

    def current_paths(self) -> dict[str, list[str] | None]:
        """Folders of the current state of each table (None when dropped): those last
        published as a whole and all added since."""
        cat = self._catalogue()
        if cat is None:
            return {}
        whole = cat.where("not added").groupBy("table_name").agg(
            F.max("published_ns").alias("since"))
        rows = cat.join(whole, "table_name", "left").where(
            F.col("added") & F.col("since").isNull() | (F.col("published_ns") >= F.col("since")))
        found: dict[str, list[str] | None] = {}
        # One row per table and append.
        for r in rows.orderBy("published_ns", "added").collect():
            folders = json.loads(r["paths"]) if r["paths"] else None
            found[r["table_name"]] = (found.get(r["table_name"]) or []) + folders \
                if r["added"] else folders
        return found

    def publish(self, paths: Mapping[str, list[str] | str | None],
                added: Mapping[str, str] | None = None) -> None:
        """Make the folders in ``paths`` the current state of their tables and add those in
        ``added`` to theirs, all at once."""
        now = time.time_ns()
        rows = [(name, json.dumps([folder]), now, True) for name, folder in (added or {}).items()]
        for name, folders in paths.items():
            if isinstance(folders, str):
                folders = [folders]
            rows.append((name, json.dumps(folders) if folders else None, now, False))
        (self.spark.createDataFrame(rows, _CATALOGUE_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{self.root}/{CATALOGUE}"))

    def new_snapshot_path(self, name: str) -> str:
        return f"{self.root}/{name}/v{time.time_ns()}-{uuid.uuid4().hex[:8]}"

    # -- operations ----------------------------------------------------------
    def exists(self, name: str) -> bool:
        return self.current_paths().get(name) is not None

    def _folders(self, name: str) -> list[str]:
        folders = self.current_paths().get(name)
        if not folders:
            raise KeyError(f"no table {name!r} in {self.root}")
        return folders

    def create_table(self, name: str, schema: T.StructType) -> None:
        """Create an empty typed table unless it exists."""
        if self.exists(name):
            return
        path = self.new_snapshot_path(name)
        self.spark.createDataFrame([], schema).write.parquet(path)
        self.publish({name: [path]})

    def drop_table(self, name: str) -> None:
        """Unpublish a table; its files stay for readers still using them."""
        if name in self.current_paths():
            self.publish({name: None})

    def write_unpublished(self, name: str, df: DataFrame) -> str:
        """Write a new folder for the table and return it, for a later ``publish``."""
        path = self.new_snapshot_path(name)
        df.write.parquet(path)
        return path

    def write_tables(self, tables: Mapping[str, DataFrame]) -> dict[str, str]:
        """Write each table as a new snapshot, then publish all of them at once."""
        paths = {name: self.write_unpublished(name, df) for name, df in tables.items()}
        self.publish(paths)
        return paths

    def write_snapshot(self, name: str, df: DataFrame) -> str:
        return self.write_tables({name: df})[name]

    def append_rows(self, name: str, df: DataFrame) -> None:
        """Append rows, cast to the table's schema, as a new folder of the table."""
        self._folders(name)
        self.append_tables({name: df})

    def write_additions(self, tables: Mapping[str, DataFrame]) -> dict[str, str]:
        """Write a new folder for each table, in the columns that the table has so far, for a later
        ``publish`` as additions."""
        current, paths = self.current_paths(), {}
        for name, df in tables.items():
            folders = current.get(name) or []
            if folders:
                df = df.to(self.spark.read.parquet(folders[0]).schema)
            paths[name] = self.write_unpublished(name, df)
        return paths

    def append_tables(self, tables: Mapping[str, DataFrame]) -> None:
        """Append to several tables, creating those that are missing, and publish all at
        once."""
        self.publish({}, added=self.write_additions(tables))

    def scan_table(self, name: str, columns: list[str] | None = None) -> DataFrame:
        """Read the current state, optionally projecting columns (pruned at the
        Parquet scan)."""
        df = self.spark.read.parquet(*self._folders(name))
        return df.select(*columns) if columns else df


def register_views(tables: Mapping[str, DataFrame]) -> list[str]:
    """Expose DataFrames as temporary views so users can query them in SQL."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return list(tables)


def drop_views(spark: SparkSession, names: list[str]) -> None:
    for name in names:
        spark.catalog.dropTempView(name)
