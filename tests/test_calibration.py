"""The intercept shift against a brute-force root of the calibration equation."""

from __future__ import annotations

import math

import numpy as np

from scorewright.operators.calibration import fit_intercept_shift


def _brute_shift(pds: np.ndarray, rate: float) -> float:
    logit = np.log(pds / (1 - pds))
    lo, hi = -2.0, 2.0
    for _ in range(200):
        mid = (lo + hi) / 2
        if np.mean(1 / (1 + np.exp(-(logit + mid)))) - rate > 0:
            hi = mid
        else:
            lo = mid
    return (lo + hi) / 2


def test_shift_matches_brute_force_root(spark):
    rng = np.random.default_rng(7)
    # Made-up accounts: a few PD levels, each repeated many times, as a card produces.
    levels = np.array([0.03, 0.07, 0.11, 0.18, 0.26, 0.41])
    pds = rng.choice(levels, size=3000)
    targets = (rng.random(3000) < pds * 1.3).astype(int)
    df = spark.createDataFrame([(float(p), int(t)) for p, t in zip(pds, targets)], "pd double, target int")
    shift, hit, rate = fit_intercept_shift(df)
    assert not hit
    assert math.isclose(rate, targets.mean(), rel_tol=1e-12)
    assert abs(shift - _brute_shift(pds, targets.mean())) < 1e-9


def test_shift_stops_at_the_bracket(spark):
    # Every account defaults while the PDs are tiny: no root inside [-2, 2].
    df = spark.createDataFrame([(0.01, 1)] * 50 + [(0.02, 1)] * 30, "pd double, target int")
    shift, hit, rate = fit_intercept_shift(df)
    assert hit and shift == 2.0 and rate == 1.0
