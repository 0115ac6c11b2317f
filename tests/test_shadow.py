"""Boosting goes on past trees that don't help, and the saved challenger shadows the card. Rows are made up for the tests."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from scorewright.operators import metrics as M


PARAMS = {"maxDepth": 1, "minInstancesPerNode": 5, "stepSize": 0.3, "subsamplingRate": 0.5}


def test_the_highest_k_with_ties(spark):
    chance = np.random.default_rng(1)
    rows = [(str(i), float(v)) for i, v in enumerate(chance.choice([0.1, 0.2, 0.2, 0.2, 0.7, 0.9], 300))]
    df = spark.createDataFrame(rows, "id string, pd double").repartition(7)
    ranked = [i for i, _ in sorted(rows, key=lambda r: (-r[1], r[0]))]
    for k in (0, 1, 40, 150, 299, 300, 900):
        found = {r["id"] for r in M.flag_highest(df, "pd", "id", k, "top").filter("top").collect()}
        assert found == set(ranked[:k])
