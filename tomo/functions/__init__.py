"""Column-level helpers: every one is a built-in Spark expression, so it runs
inside whole-stage code generation."""

from tomo.functions.parsing import (
    cast_columns,
    cast_value,
    leading_int,
    parse_date,
    parse_price,
    strict_long,
)
from tomo.functions.rules import (
    DEFAULT_AUTHOR_RULES,
    DEFAULT_FORMAT_RULES,
    Rule,
    apply_rules,
)

__all__ = [
    "DEFAULT_AUTHOR_RULES",
    "DEFAULT_FORMAT_RULES",
    "Rule",
    "apply_rules",
    "cast_columns",
    "cast_value",
    "leading_int",
    "parse_date",
    "parse_price",
    "strict_long",
]
