"""Rank statistics against brute force on small hand-made score tables."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from scorewright.operators import metrics as M
from scorewright.operators.cumulative import exact_percentiles


def brute_auc(rows):
    bads = [p for p, y in rows if y == 1]
    goods = [p for p, y in rows if y == 0]
    if not bads or not goods:
        return None
    wins = sum(1.0 if b > g else 0.5 if b == g else 0.0 for b, g in itertools.product(bads, goods))
    return wins / (len(bads) * len(goods))


def brute_ks(rows):
    bads = sum(y for _, y in rows)
    goods = len(rows) - bads
    best, at = -1.0, None
    for s in sorted({p for p, _ in rows}):
        cb = sum(1 for p, y in rows if y == 1 and p <= s) / bads
        cg = sum(1 for p, y in rows if y == 0 and p <= s) / goods
        if abs(cb - cg) > best + 1e-15:
            best, at = abs(cb - cg), s
    return best, at


def frame(spark, rows):
    return spark.createDataFrame([("a", float(p), int(p), y) for p, y in rows],
                                 "split string, pd double, model_score int, target int")


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_auc_matches_pairwise_count(spark, seed):
    rng = random.Random(seed)
    rows = [(rng.randint(0, 20), rng.randint(0, 1)) for _ in range(300)]
    got = M.auc_gini(frame(spark, rows), ["split"], "pd").first()
    assert got["auc"] == pytest.approx(brute_auc(rows))
    assert got["gini"] == pytest.approx(2 * brute_auc(rows) - 1)


def test_auc_of_all_ties_is_half_and_one_class_is_null(spark):
    assert M.auc_gini(frame(spark, [(5, 0), (5, 1), (5, 0)]), ["split"], "pd").first()["auc"] == 0.5
    assert M.auc_gini(frame(spark, [(5, 0), (6, 0)]), ["split"], "pd").first()["auc"] is None


@pytest.mark.parametrize("seed", [4, 5])
def test_ks_matches_brute_force_lowest_score_wins(spark, seed):
    rng = random.Random(seed)
    rows = [(rng.randint(500, 560), rng.randint(0, 1)) for _ in range(400)]
    got = M.ks_statistic(frame(spark, rows), ["split"], "model_score").first()
    ks, at = brute_ks(rows)
    assert got["ks"] == pytest.approx(ks)
    assert got["ks_score"] == at


def test_exact_percentiles_match_numpy(spark):
    rng = random.Random(9)
    values = [float(rng.randint(0, 50)) for _ in range(1001)] + [0.5, 99.0]
    df = spark.createDataFrame([("a", v) for v in values], "g string, v double")
    probs = [0.05, 0.1, 0.5, 0.9, 0.95]
    got = {r["prob"]: r["percentile"] for r in exact_percentiles(df, ["g"], "v", probs, buckets=8).collect()}
    for p in probs:
        assert got[p] == pytest.approx(float(np.percentile(values, p * 100)))


def test_band_edges_are_right_closed(spark):
    df = spark.createDataFrame([(523,), (530,), (531,)], "s int")
    from pyspark.sql import functions as F
    got = [r[0] for r in df.select(M.band_of(F.col("s"), [523.0, 530.0])).collect()]
    assert got == [0, 1, 2]
