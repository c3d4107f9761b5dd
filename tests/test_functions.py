"""Column parsers and rename rules on hand-picked odd values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tomo.functions import (
    DEFAULT_AUTHOR_RULES,
    apply_rules,
    cast_columns,
    leading_int,
    parse_date,
    parse_price,
    strict_long,
)


def one_column(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_strict_long(spark):
    got = one_column(spark, ["12", " 7 ", "+5", "-3", "1e3", "F-12", "", None,
                             "9223372036854775807", "9223372036854775808", "\t4"], strict_long)
    assert got == [12, 7, 5, -3, None, None, None, None, 9223372036854775807, None, None]


def test_leading_int_reads_like_atoi(spark):
    got = one_column(spark, ["15%", "x", " 20", "-10", "+40", "55.5", "7/10", "", "90 ",
                             "- 5", "123b"], leading_int)
    assert got == [15, 0, 20, -10, 40, 55, 7, 0, 90, 0, 123]


def test_parse_date(spark):
    got = one_column(spark, ["2003-4-7", "2003-04-07", "2017-02-30", "ayer", "31/12/2018",
                             "12345-1-1", " 2003-4-7", "2016-2-29", None], parse_date)
    assert got == [dt.date(2003, 4, 7), dt.date(2003, 4, 7), None, None, None, None, None,
                   dt.date(2016, 2, 29), None]


def test_parse_price(spark):
    got = one_column(spark, ["14,63", "7", "0,5", ",5", "1.234,56", "abc", None, "-3,10"],
                     parse_price)
    assert got == [D("14.63"), D("7.00"), D("0.50"), D("0.50"), None, None, None, D("-3.10")]


def test_author_rules_first_match_wins(spark):
    values = ["Tomas Ibarzabal Rey", "T. Ibarzabal", "T. Ibarzabal Jr", "Morvedre, Lucia",
              "LUCIA MORVEDRE ANAYA", "lucia morvedre", "Quintanar Soto, A.", None,
              "Bruno Escalentes"]
    got = one_column(spark, values, lambda c: apply_rules(c, DEFAULT_AUTHOR_RULES))
    assert got == ["Tomás Ibarzábal Rey", "Tomás Ibarzábal Rey", "T. Ibarzabal Jr",
                   "Lucía Morvedre Anaya", "Lucía Morvedre Anaya", "lucia morvedre",
                   "Adela Quintanar Soto", None, "Bruno Escalante Vidal"]


def test_cast_columns(spark):
    df = spark.createDataFrame([(" 42", "2001-2-3", "3,5", "x"), ("n/a", "bad", "", "1.5")],
                               "a string, b string, c string, d string")
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.DateType()),
                           T.StructField("c", T.DecimalType(12, 2)),
                           T.StructField("d", T.DoubleType())])
    got = [tuple(r) for r in cast_columns(df, schema).collect()]
    assert got == [(42, dt.date(2001, 2, 3), D("3.50"), None), (None, None, None, 1.5)]


def test_dates_are_read_without_a_pattern(spark):
    """A pattern takes several times as long as a cast, for every sale."""
    dates = spark.range(1).select(F.col("id").cast("string").alias("v")).select(parse_date("v"))
    assert "timestamp" not in dates._jdf.queryExecution().toString()
    assert one_column(spark, ["0000-01-01", "2016-2-29", "2017-2-29", "2017-1-1 ", "2017-1-1T"],
                      lambda c: parse_date(c).cast("string")) == ["0000-01-01", "2016-02-29", None, None, None]
