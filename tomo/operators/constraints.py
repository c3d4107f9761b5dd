"""Integrity rules checked in bulk: keys, foreign keys, required columns and
length limits. Each rule becomes one aggregate; a table's NOT NULL and length
rules share a single scan."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Rule:
    """One declared constraint.

    kind is 'pk', 'fk', 'notnull' or 'len'. For 'fk', ``parent`` names the
    referenced table and ``parent_column`` its key; for 'len', ``limit`` is the
    largest allowed number of characters.
    """

    kind: str
    table: str
    column: str
    parent: str | None = None
    parent_column: str | None = None
    limit: int | None = None

    @property
    def name(self) -> str:
        return f"{self.kind}:{self.table}.{self.column}"


def _count(df: DataFrame, rule: Rule) -> DataFrame:
    return df.select(F.lit(rule.table).alias("table_name"), F.lit(rule.name).alias("rule"),
                     F.col("violations").cast("bigint"))


def _all_differ(df: DataFrame, column: str) -> bool:
    """Whether a whole-number column has no NULL and no value twice. Every 64 neighbouring numbers
    share one row with a bit for each, so that consecutive ids are told apart inside each task
    and hardly any row is moved."""
    key = F.col(column)
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), key.bitwiseAND(63).cast("int"))
    groups = df.groupBy(F.shiftright(key, 6).alias("k")).agg(F.count(F.lit(1)).alias("n"), F.bit_or(bit).alias("seen"))
    repeated = F.col("k").isNull() | (F.col("n") > F.bit_count("seen"))
    return not groups.agg(F.count_if(repeated)).first()[0]


def _primary_key(tables: Mapping[str, DataFrame], rule: Rule) -> DataFrame:
    df, key = tables[rule.table], F.col(rule.column)
    if isinstance(df.schema[rule.column].dataType, T.LongType) and _all_differ(df, rule.column):
        return _count(df.sparkSession.createDataFrame([(0,)], "violations bigint"), rule)
    groups = df.groupBy(key.alias("k")).agg(F.count(F.lit(1)).alias("n"))
    bad = F.when(F.col("k").isNull() | (F.col("n") > 1), F.col("n")).otherwise(0)
    return _count(groups.agg(F.coalesce(F.sum(bad), F.lit(0)).alias("violations")), rule)


def _foreign_key(tables: Mapping[str, DataFrame], rule: Rule) -> DataFrame:
    # One row for each value, however many rows have it.
    child = tables[rule.table].groupBy(F.col(rule.column).alias("k")).agg(
        F.count(F.lit(1)).alias("n")).where(F.col("k").isNotNull())
    parent = tables[rule.parent].select(F.col(rule.parent_column).alias("k")).distinct()
    orphans = child.join(parent, "k", "left_anti")
    return _count(orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations")), rule)


def _row_rules(df: DataFrame, rules: list[Rule]) -> DataFrame:
    counts = []
    for rule in rules:
        c = F.col(rule.column)
        bad = c.isNull() if rule.kind == "notnull" else F.length(c) > rule.limit
        counts.append(F.count_if(bad).alias(rule.name))
    wide = df.agg(*counts)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(r.table).alias("table_name"), F.lit(r.name).alias("rule"),
                 F.col(f"`{r.name}`").cast("bigint").alias("violations"))
        for r in rules])).alias("r")).select("r.*")


def check_constraints(tables: Mapping[str, DataFrame], rules: list[Rule],
                      strict: bool = False) -> DataFrame:
    """One row per rule: ``(table_name, rule, violations)``.

    With ``strict=True`` the counts are computed at once and a ValueError is
    raised when any rule is violated.
    """
    parts = []
    for rule in rules:
        if rule.kind == "pk":
            parts.append(_primary_key(tables, rule))
        elif rule.kind == "fk":
            parts.append(_foreign_key(tables, rule))
    by_table: dict[str, list[Rule]] = {}
    for rule in rules:
        if rule.kind in ("notnull", "len"):
            by_table.setdefault(rule.table, []).append(rule)
    for table, table_rules in by_table.items():
        parts.append(_row_rules(tables[table], table_rules))
    result = reduce(DataFrame.unionByName, parts)
    if strict:
        bad = [r for r in result.collect() if r["violations"]]
        if bad:
            raise ValueError("constraint violations: " + ", ".join(
                f"{r['rule']}={r['violations']}" for r in bad))
    return result
