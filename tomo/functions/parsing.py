"""Text-to-value parsers for the raw files.

All parsers return NULL instead of failing, so a bad value can be routed to a
quarantine table instead of aborting a load (ANSI mode stays on for everything
else).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# An optionally signed run of digits, the only text accepted as an integer key.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Four-digit year, one- or two-digit month and day: the accepted date shape.
DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# A plain decimal number once the decimal comma has become a point.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
MONEY = "decimal(12,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_long(c: Column | str) -> Column:
    """Integer that fits 64 bits after removing surrounding spaces, else NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def leading_int(c: Column | str, type_name: str = "int") -> Column:
    """The integer formed by leading spaces, an optional sign and digits.

    Reads a number the way C's ``atoi`` does: ``'15%'`` is 15, ``'55.5'`` is 55,
    ``' 85'`` is 85 and text without leading digits (``'x'``, ``''``) is 0.
    A value too large for the type is NULL.
    """
    digits = F.regexp_extract(_col(c), r"^ *([+-]?[0-9]+)", 1)
    return F.when(digits == "", F.lit(0).cast(type_name)).otherwise(
        digits.try_cast(type_name))


def parse_date(c: Column | str) -> Column:
    """A ``yyyy-M-d`` date naming a real calendar day, else NULL. A cast reads it several times
    as fast as a date pattern."""
    text = _col(c)
    return F.when(text.rlike(DATE_TEXT), text.try_cast("date"))


def parse_price(c: Column | str) -> Column:
    """Decimal-comma text as exact money with two places, else NULL."""
    text = F.translate(_col(c), ",", ".")
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(MONEY))


def cast_value(c: Column | str, data_type: T.DataType) -> Column:
    """Text to a typed value by the store's rules, NULL when it does not parse:
    integers must be whole signed numbers, dates ``yyyy-M-d``, decimals may
    use a decimal comma; other types use Spark's own ``try_cast``."""
    text = _col(c)
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return strict_long(text).try_cast(data_type)
    if isinstance(data_type, T.DateType):
        return parse_date(text)
    if isinstance(data_type, T.DecimalType):
        decimal = F.translate(text, ",", ".")
        return F.when(decimal.rlike(DECIMAL_TEXT), decimal.try_cast(data_type))
    if isinstance(data_type, T.StringType):
        return text
    return text.try_cast(data_type)


def cast_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast the text columns named in ``schema`` to its types, one pass, no
    failure on bad values (they become NULL)."""
    return df.select([cast_value(F.col(f.name), f.dataType).alias(f.name)
                      for f in schema.fields])
