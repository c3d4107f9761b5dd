"""Ordered rename rules: a value takes the name of the first rule it matches.

A rule matches when the value starts with one of its prefixes or equals one of
its exact values. Matching is case-, accent- and space-sensitive. The whole list
compiles to a single CASE expression, so it costs one pass and no join.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    prefixes: tuple[str, ...] = field(default_factory=tuple)
    exact: tuple[str, ...] = field(default_factory=tuple)


# Canonical authors of the store's catalogue and the spellings that map to them.
DEFAULT_AUTHOR_RULES: tuple[Rule, ...] = (
    Rule("Lucía Morvedre Anaya",
         ("Lucia Morvedre", "Lucía Morvedre", "LUCIA MORVEDRE"),
         ("Morvedre, Lucia",)),
    Rule("Tomás Ibarzábal Rey",
         ("Tomas Ibarzabal", "Tomás Ibarzábal", "TOMAS IBARZABAL"),
         ("T. Ibarzabal",)),
    Rule("Adela Quintanar Soto",
         ("Adela Quintanar", "Quintanar Soto"),
         ("A. Quintanar", "Adela QUINTANAR SOTO")),
    Rule("Bruno Escalante Vidal",
         ("Bruno Escalante", "Bruno Escalente", "Brnuo Escalante"),
         ("Mr Bruno Escalante",)),
)

# Format spellings: any 'Libro de ...' is a paperback, 'Turtleback' a hardcover.
DEFAULT_FORMAT_RULES: tuple[Rule, ...] = (
    Rule("Libro de bolsillo", ("Libro de ",)),
    Rule("Tapa dura", (), ("Turtleback",)),
)


def rule_matches(value: Column, rule: Rule) -> Column:
    tests = [value.startswith(p) for p in rule.prefixes]
    if rule.exact:
        tests.append(value.isin(list(rule.exact)))
    return reduce(lambda a, b: a | b, tests) if tests else F.lit(False)


def apply_rules(value: Column | str, rules: tuple[Rule, ...] | list[Rule]) -> Column:
    """Rename ``value`` by the first matching rule; unmatched values (and NULL)
    pass through unchanged."""
    value = F.col(value) if isinstance(value, str) else value
    out = None
    for rule in rules:
        test = rule_matches(value, rule)
        out = F.when(test, F.lit(rule.name)) if out is None else out.when(
            test, F.lit(rule.name))
    return value if out is None else out.otherwise(value)
