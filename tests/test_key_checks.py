"""Primary keys checked in groups of neighbouring numbers."""

from __future__ import annotations

from tomo.operators import ConstraintRule, check_constraints
from tomo.operators.constraints import _all_differ


def test_keys_are_told_apart_in_groups(spark):
    rules = [ConstraintRule("pk", "t", "id")]
    for ids, violations in (([*range(-70, 200)], 0), ([-1, 63, 64, 127, 2 ** 63 - 1, -2 ** 63], 0), ([], 0),
                            ([5, 5, 6, 5], 3), ([1, 65, 129, 65], 2), ([1, None], 1)):
        table = spark.createDataFrame([(i,) for i in ids], "id long")
        assert _all_differ(table, "id") == (violations == 0)
        assert check_constraints({"t": table}, rules).first()["violations"] == violations
