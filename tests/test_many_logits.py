"""Logits fitted side by side give what separate fits give. All rows are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from scorewright.operators.many_logits import Logit, fit_logits, predict_logits


@pytest.fixture(scope="module")
def rows(spark):
    chance = np.random.default_rng(4)
    a, b = chance.choice([-0.5, 0.1, 0.8], 4000), chance.choice([-1.0, 0.0, 0.4], 4000)
    bads = chance.random(4000) < 1 / (1 + np.exp(1 + a - 0.7 * b + 0.5 * a * b))
    data = [(i % 6, float(x), float(y), float(x - y), 2.0, float(bad), int(bad)) for i, (x, y, bad) in enumerate(zip(a, b, bads))]
    accounts = spark.createDataFrame(data, "period int, a double, b double, difference double, same double, tell double, target int")
    keys = [c for c in accounts.columns if c != "target"]
    return accounts, accounts.groupBy(*keys).agg(F.count("*").alias("n"), F.sum("target").alias("bads")).cache()


def test_predictions_are_the_fitted_probabilities(rows):
    _, counted = rows
    fit = fit_logits(counted, [Logit("m", (("a",),))])[0]
    found = predict_logits(counted, [fit], {"m": (2, 3)})
    assert {r["period"] for r in found.select("period").distinct().collect()} == {2, 3}
    expected = [1 / (1 + math.exp(-fit.intercept - fit.coefficients["a",] * x)) for x in (0.8, 0.1, -0.5)]
    assert sorted(r["pd"] for r in found.select("pd").distinct().collect()) == pytest.approx(expected)
    means = predict_logits(counted, [fit]).agg(F.sum(F.col("n") * F.col("pd")), F.sum("bads")).first()
    assert means[0] == pytest.approx(means[1], rel=1e-9)
