"""Score bands cut on approximate deciles keep exact counts for their edges."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from scorewright.plans import scorecard


def test_approx_bands_cover_every_account_once(spark, sf001):
    bands = scorecard.approx_score_bands(spark, sf001).collect()
    sizes = {r["split"]: r["n"] for r in scorecard.score_loans(spark, sf001).groupBy("split").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    by_split = {}
    for r in bands:
        by_split.setdefault(r["split"], []).append(r)
    assert set(by_split) == set(sizes)
    for split, rows in by_split.items():
        rows.sort(key=lambda r: r["band"])
        assert sum(r["n"] for r in rows) == sizes[split]
        assert math.isclose(sum(r["share"] for r in rows), 1.0, abs_tol=1e-9)
        for a, b in zip(rows, rows[1:]):
            assert a["upper"] == b["lower"]
