"""Calibration shift and benchmark lift.

The intercept shift solves mean(sigmoid(logit(pd) + s)) = bad rate. The
accounts are first reduced to one weighted row per distinct log-odds (a card
reaches few distinct PDs), and each safeguarded Newton step is one aggregation
over that cached table, so the root is found in a handful of small passes
instead of a fixed run of bisections over every account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _shift_moments(df: DataFrame, shifts: dict) -> dict:
    """Per group, the weighted mean of the shifted PD and of its derivative p(1 - p);
    rows whose log-odds is NULL are left out, as a plain average would."""
    s = F.element_at(F.create_map(*[F.lit(x) for item in shifts.items() for x in item]), F.col("__group"))
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.col("__logit") + s)))
    w = F.col("__w")
    total = F.sum(F.when(p.isNotNull(), w))
    means = df.filter(F.col("__group").isin(*shifts)).groupBy("__group").agg(
        (F.sum(w * p) / total).alias("m"), (F.sum(w * p * (F.lit(1.0) - p)) / total).alias("d"))
    return {r["__group"]: (float(r["m"]), float(r["d"])) for r in means.collect()}


def fit_intercept_shifts(df: DataFrame, by: str, pd: str = "pd", target: str = "target", lo: float = -2.0,
                         hi: float = 2.0, tol: float = 1e-12, max_steps: int = 100) -> dict:
    """For each of a few groups, the root of f(s) = mean calibrated PD - bad rate in
    [lo, hi] (f rises with s). All groups share the passes.

    Returns (shift, bracket_hit, bad_rate) per group; the nearer bound is returned,
    with ``bracket_hit``, when no root lies inside. Groups without a label are left out.
    """
    prepared = df.groupBy(F.col(by).alias("__group"), F.log(F.col(pd) / (F.lit(1.0) - F.col(pd))).alias("__logit")).agg(
        F.count(F.lit(1)).cast("double").alias("__w"),
        F.count(F.col(target)).cast("double").alias("__labelled"),
        F.sum(F.col(target).cast("double")).alias("__b"),
    ).cache()
    rates = {r[0]: float(r[1]) for r in prepared.groupBy("__group").agg(F.try_divide(F.sum("__b"), F.sum("__labelled"))).collect()
             if r[1] is not None}
    found, brackets = {}, {}
    if rates:
        low, high = (_shift_moments(prepared, dict.fromkeys(rates, end)) for end in (lo, hi))
        for g, rate in rates.items():
            if low[g][0] > rate:
                found[g] = lo, True, rate
            elif high[g][0] < rate:
                found[g] = hi, True, rate
            else:
                brackets[g] = lo, hi, 0.0 if lo < 0.0 < hi else (lo + hi) / 2
    for _ in range(max_steps):
        if not brackets:
            break
        moments = _shift_moments(prepared, {g: s for g, (_, _, s) in brackets.items()})
        for g, (m, d) in moments.items():
            a, b, s = brackets[g]
            f = m - rates[g]
            a, b = (a, s) if f > 0 else (s, b)
            if abs(f) < tol or b - a < tol:
                found[g] = s, False, rates[g]
                del brackets[g]
                continue
            step = s - f / d if d > 0 else None
            brackets[g] = a, b, step if step is not None and a < step < b else (a + b) / 2
    prepared.unpersist()
    return found | {g: (s, False, rates[g]) for g, (_, _, s) in brackets.items()}


def fit_intercept_shift(df: DataFrame, pd: str = "pd", target: str = "target", lo: float = -2.0, hi: float = 2.0,
                        tol: float = 1e-12, max_steps: int = 100) -> tuple[float, bool, float]:
    """The shift of all rows together: (shift, bracket_hit, bad_rate)."""
    return fit_intercept_shifts(df.withColumn("__all", F.lit("all")), "__all", pd, target, lo, hi, tol, max_steps)["all"]


def calibrated(pd_col, shift: float):
    """PD after adding ``shift`` to its log-odds."""
    logit = F.log(pd_col / (F.lit(1.0) - pd_col))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-(logit + F.lit(shift))))
