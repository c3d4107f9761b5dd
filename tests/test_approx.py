"""The approximate buyer count stays within its error bound of the exact one."""

from __future__ import annotations

import pytest

from tests.conftest import delivery
from tests.edge_store import write_edge_store
from tomo import jobs


def check_within_bound(spark, root):
    exact = {r["language"]: r["buyers"]
             for r in jobs.language_summary(spark, root).collect() if r["units"] > 0}
    approx = {r["language"]: r["approx_buyers"]
              for r in jobs.language_buyers_approx(spark, root).collect()}
    assert set(approx) == set(exact)
    for language, want in exact.items():
        got = approx[language]
        if want == 0:
            assert got == 0
        elif want < 100:
            assert abs(got - want) <= 5, (language, got, want)
        else:
            assert abs(got - want) <= 0.05 * want, (language, got, want)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_approx_buyers_within_bound(spark, name):
    check_within_bound(spark, delivery(name))


def test_approx_buyers_on_hand_made_delivery(spark):
    check_within_bound(spark, write_edge_store(spark))
