"""Readers for the bookstore's raw inputs.

The raw files are read with fixed all-text schemas and never with schema
inference, so a dirty value is kept as text and judged by the cleaning step.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tomo.schemas import RAW_LAYOUTS, REQUEST_LAYOUTS


ROW_KEY = "_row_key"


def read_raw_table(spark: SparkSession, root: str, name: str,
                   with_row_key: bool = False) -> DataFrame:
    """A raw source already split into text columns, stored as Parquet.

    ``with_row_key`` adds ``_row_key``, a hash of the row's file and position
    in it: a deterministic tiebreaker that tells exact copies of a row apart.
    It is read only when a plan uses it.
    """
    layout = RAW_LAYOUTS[name]
    df = spark.read.parquet(f"{root}/{name}.parquet")
    columns = [F.col(f.name).cast("string") for f in layout.fields]
    if with_row_key:
        columns.append(F.xxhash64(F.col("_metadata.file_path"),
                                  F.col("_metadata.row_index")).alias(ROW_KEY))
    return df.select(columns)


def read_request_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A request or feed table stored as Parquet, in its delivered schema."""
    layout = REQUEST_LAYOUTS[name]
    df = spark.read.parquet(f"{root}/{name}.parquet")
    return df.select([F.col(f.name).cast(f.dataType) for f in layout.fields])


def _fields(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    """``(line, fields)`` of every line that is not empty: split at tabs and nothing else, so
    quotes, backslashes and outer spaces are ordinary text. Large files are read in splits."""
    line = F.col("value")
    if encoding.upper() != "UTF-8":
        line = F.decode(line.cast("binary"), encoding)
    return spark.read.text(path).where("value != ''").select(line.alias("line")).select(
        "line", F.split("line", "\t").alias("fields"))


def read_staging(spark: SparkSession, path: str, layout: str, encoding: str = "ISO-8859-1",
                 with_row_key: bool = False) -> DataFrame:
    """A tab-separated source file without a header of its own as text columns. An empty field is
    NULL. Lines with too few or too many fields are left to ``malformed_lines``."""
    names = RAW_LAYOUTS[layout].names
    columns = [F.nullif(F.get("fields", F.lit(i)), F.lit("")).alias(name) for i, name in enumerate(names)]
    if with_row_key:
        columns.append(F.monotonically_increasing_id().alias(ROW_KEY))
    return _fields(spark, path, encoding).where(F.size("fields") == len(names)).select(columns)


def malformed_lines(spark: SparkSession, path: str, layout: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """``(table_name, line, fields)`` of the lines with another number of fields than the layout."""
    return _fields(spark, path, encoding).select(
        F.lit(layout).alias("table_name"), "line", F.size("fields").alias("fields")).where(
        F.col("fields") != len(RAW_LAYOUTS[layout]))


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Sales feed files as ``(file_name, line_no, line)``, one row per line.

    A large file is read in splits by several tasks. A first pass counts the lines that begin in
    each split, so the second knows every line's number in its file.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"), F.col("value").alias("line"))
    splits = lines.groupBy("file", "split").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("file", "split", (F.coalesce(F.sum("n").over(earlier), F.lit(0))
                                             - F.col("first")).alias("shift"))
    return lines.join(starts, ["file", "split"]).select(
        F.element_at(F.split("file", "/"), -1).alias("file_name"),
        (F.col("row") + F.col("shift") + 1).alias("line_no"), "line")


@dataclass
class RawTables:
    """The raw inputs of one delivery: a folder holding one Parquet table each."""

    spark: SparkSession
    root: str

    def raw(self, name: str) -> DataFrame:
        return read_raw_table(self.spark, self.root, name)

    def malformed_lines(self) -> DataFrame | None:
        """Lines that could not be split into the columns of their table, if there can be any."""
        return None

    def requests(self, name: str) -> DataFrame:
        return read_request_table(self.spark, self.root, name)

    @property
    def book_rows(self) -> DataFrame:
        return self.raw("book_rows")

    @property
    def price_rows(self) -> DataFrame:
        return self.raw("price_rows")

    @property
    def new_price_rows(self) -> DataFrame:
        return self.raw("new_price_rows")

    @property
    def user_rows(self) -> DataFrame:
        return self.raw("user_rows")

    @property
    def sale_rows(self) -> DataFrame:
        return self.raw("sale_rows")

    @property
    def sale_rows_keyed(self) -> DataFrame:
        """Sale rows with a tiebreaker that tells exact copies apart."""
        return read_raw_table(self.spark, self.root, "sale_rows", with_row_key=True)

    @property
    def feed_lines(self) -> DataFrame:
        return self.requests("feed_lines")

    @property
    def rating_requests(self) -> DataFrame:
        return self.requests("rating_requests")

    @property
    def discount_requests(self) -> DataFrame:
        return self.requests("discount_requests")

    @property
    def basket_requests(self) -> DataFrame:
        return self.requests("basket_requests")

    @property
    def invoice_cancels(self) -> DataFrame:
        return self.requests("invoice_cancels")


@dataclass
class TextTables(RawTables):
    """The four source files of a delivery as tab-separated text, ``<name>.txt`` each."""

    encoding: str = "ISO-8859-1"

    def raw(self, name: str) -> DataFrame:
        return read_staging(self.spark, f"{self.root}/{name}.txt", name, self.encoding)

    @property
    def sale_rows_keyed(self) -> DataFrame:
        return read_staging(self.spark, f"{self.root}/sale_rows.txt", "sale_rows", self.encoding, True)

    def malformed_lines(self) -> DataFrame:
        return reduce(DataFrame.unionByName, [
            malformed_lines(self.spark, f"{self.root}/{name}.txt", name, self.encoding)
            for name in ("book_rows", "price_rows", "user_rows", "sale_rows")])
