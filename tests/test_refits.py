"""Backtests, interactions and additions against single fits on the same accounts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from scorewright.operators import metrics as M
from scorewright.plans import refits, stages


@pytest.fixture(scope="module")
def scored(spark, sf001):
    card, scored = stages.scores(spark, sf001)
    return card, scored.filter(F.col("split").isin("dev", "oot")).withColumn("q", F.year("vintage") * 4 + F.quarter("vintage") - 1).cache()


def gini(rows, fit) -> float:
    return M.auc_gini(rows.select("target", fit.linear_predictor().alias("eta")), [], "eta").first()["gini"]


def test_every_feature_off_the_card_is_ranked(spark, sf001, scored):
    card, _ = scored
    found = refits.candidate_additions(spark, sf001).collect()
    assert len(found) == 30 and not {r["feature"] for r in found} & set(card.names)
    assert sorted(r["gain_rank"] for r in found) == list(range(1, 31))
    ranked = sorted(found, key=lambda r: r["gain_rank"])
    gains = [r["gain"] for r in ranked if r["gain"] is not None]
    assert gains == sorted(gains, reverse=True) and all(r["gain"] is None for r in ranked[len(gains):])
    assert all(r["gain"] == 0 for r in ranked if r["coefficient"] is None and r["gain"] is not None)
