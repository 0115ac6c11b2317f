"""Information value of each derived ratio next to its raw comparator."""

from __future__ import annotations

import math

from scorewright.plans.binning import RATIO_COMPARATORS, ratio_iv_uplift


def test_one_row_per_ratio_with_consistent_uplift(spark, sf001):
    rows = {r["ratio"]: r for r in ratio_iv_uplift(spark, sf001).collect()}
    assert set(rows) == {r for r, _ in RATIO_COMPARATORS}
    for ratio, comparator in RATIO_COMPARATORS:
        r = rows[ratio]
        assert r["comparator"] == comparator
        assert r["ratio_iv"] >= 0 and r["comparator_iv"] >= 0
        assert math.isclose(r["uplift"], r["ratio_iv"] - r["comparator_iv"], abs_tol=1e-12)
