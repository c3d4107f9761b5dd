"""Cleaning of the raw source files (the staging step of the nightly load).

Everything here is a narrow, per-row projection or filter: no shuffle, and the
filters sit directly above the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomo.functions import (
    DEFAULT_AUTHOR_RULES,
    DEFAULT_FORMAT_RULES,
    apply_rules,
    parse_date,
    parse_price,
    strict_long,
)

# A catalogue date of '0000-00-00' stands for this day.
ZERO_DATE_DEFAULT = dt.date(2017, 10, 31)
ZERO_DATE_TEXT = "0000-00-00"

# Header labels that appear as data rows wherever a file was concatenated.
BOOK_HEADER = ("author_name", "Autor")
PRICE_HEADER = ("isbn", "ISBN")
USER_HEADER = ("uid", "uid")


def drop_header_rows(df: DataFrame, column: str, label: str) -> DataFrame:
    """Remove every row whose column equals its header label; NULLs stay."""
    return df.where(~F.col(column).eqNullSafe(F.lit(label)))


def default_zero_dates(c, default: dt.date = ZERO_DATE_DEFAULT):
    """Parse a catalogue date, reading the text '0000-00-00' as ``default``."""
    text = F.col(c) if isinstance(c, str) else c
    return F.when(text == ZERO_DATE_TEXT, F.lit(default)).otherwise(parse_date(text))


def canonical_author_names(book_rows: DataFrame, rules=DEFAULT_AUTHOR_RULES) -> DataFrame:
    """Each distinct raw author spelling and the canonical name it maps to."""
    names = (drop_header_rows(book_rows, *BOOK_HEADER)
             .select(F.col("author_name").alias("raw_name"))
             .where(F.col("raw_name").isNotNull()).distinct())
    return names.select("raw_name",
                        apply_rules(F.col("raw_name"), rules).alias("canonical_name"))


def stage_book_rows(book_rows: DataFrame, author_rules=DEFAULT_AUTHOR_RULES,
                    format_rules=DEFAULT_FORMAT_RULES,
                    zero_date: dt.date = ZERO_DATE_DEFAULT) -> DataFrame:
    """Catalogue rows with headers dropped, author spellings and formats
    unified, dates parsed and ISBNs right-trimmed. Repeated rows stay."""
    rows = drop_header_rows(book_rows, *BOOK_HEADER)
    return rows.select(
        apply_rules(F.col("author_name"), author_rules).alias("author_name"),
        "book_name",
        apply_rules(F.col("format"), format_rules).alias("format"),
        "pages",
        "editorial",
        default_zero_dates("publication_date", zero_date).alias("publication_date"),
        "language",
        F.rtrim("isbn").alias("isbn"),
    )


def stage_price_rows(price_rows: DataFrame) -> DataFrame:
    """Price list rows with headers dropped, ISBNs right-trimmed and decimal-comma
    prices read as exact money. Repeated ISBNs stay."""
    rows = drop_header_rows(price_rows, *PRICE_HEADER)
    return rows.select(F.rtrim("isbn").alias("isbn"), parse_price("price").alias("price"))


# -- users -------------------------------------------------------------------

def _user_rows_typed(user_rows: DataFrame) -> DataFrame:
    rows = drop_header_rows(user_rows, *USER_HEADER)
    return rows.withColumn("_id", strict_long("uid"))


def build_users(user_rows: DataFrame) -> DataFrame:
    """Users with a numeric id; join date and expiry are dropped and expenses
    start unknown. Rows equal in every kept column appear once."""
    typed = _user_rows_typed(user_rows).where(F.col("_id").isNotNull())
    return typed.select(
        F.col("_id").alias("id"), "name", "nick", F.rtrim("ccard").alias("card"),
        F.lit(None).cast("decimal(22,2)").alias("expenses"),
    ).distinct()


def user_row_rejects(user_rows: DataFrame) -> DataFrame:
    """Raw user rows whose uid is not a number (the header row excepted)."""
    typed = _user_rows_typed(user_rows).where(F.col("_id").isNull())
    return typed.select("uid", "nick", "name", F.lit("bad_uid").alias("reason"))


# -- sales -------------------------------------------------------------------

def _sale_rows_typed(sale_rows: DataFrame) -> DataFrame:
    return sale_rows.select(
        "*",
        strict_long("invoiceid").alias("_invoice"),
        strict_long("user_id").alias("_user"),
    )


def usable_sale_rows(sale_rows: DataFrame) -> DataFrame:
    """Raw sales with a numeric invoice and a numeric or absent user, typed.
    A ``_row_key`` tiebreaker, when the input has one, is kept."""
    typed = _sale_rows_typed(sale_rows).where(
        F.col("_invoice").isNotNull()
        & (F.col("user_id").isNull() | F.col("_user").isNotNull()))
    extra = [c for c in sale_rows.columns if c.startswith("_")]
    return typed.select(
        F.col("_invoice").alias("invoiceid"),
        F.col("_user").alias("user_id"),
        F.rtrim("isbn").alias("isbn"),
        parse_date("sale_date").alias("sale_date"),
        *extra,
    )


def sale_row_rejects(sale_rows: DataFrame) -> DataFrame:
    """Raw sales whose invoice, or present user, is not a number."""
    typed = _sale_rows_typed(sale_rows)
    bad_invoice = F.col("_invoice").isNull()
    bad_user = F.col("user_id").isNotNull() & F.col("_user").isNull()
    return typed.where(bad_invoice | bad_user).select(
        "invoiceid", "user_id", "isbn", "sale_date",
        F.when(bad_invoice, F.lit("bad_invoice")).otherwise(F.lit("bad_user")).alias("reason"),
    )
