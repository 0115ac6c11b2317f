"""Running totals and exact percentiles over ordered values, without a
single-task window.

Rank statistics (AUC, KS, ROC and KS curves, percentiles) need sums over all
values below a threshold. A window ordered over a whole split would pull the
split into one task. Instead the rows are first reduced to one row per
distinct value, the value range is cut into buckets at approximate quantiles
of the distinct values, bucket totals (a tiny table) are accumulated into
offsets, and running sums are taken only inside each bucket. Every step is
exact; the approximation only balances bucket sizes.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

DEFAULT_BUCKETS = 128


def _bucketed(counts: DataFrame, value: str, buckets: int) -> DataFrame:
    probs = [i / buckets for i in range(1, buckets)]
    edges = counts.select(F.col(value).cast("double").alias("__v")).approxQuantile("__v", probs, 1.0 / (4 * buckets))
    edges = sorted({e for e in edges if e is not None})
    splits = [float("-inf"), *edges, float("inf")]
    if len(splits) < 3:
        return counts.withColumn("__bucket", F.lit(0.0))
    with_v = counts.withColumn("__v", F.col(value).cast("double"))
    out = Bucketizer(splits=splits, inputCol="__v", outputCol="__bucket", handleInvalid="keep").transform(with_v)
    return out.drop("__v")


def running_totals(
    counts: DataFrame,
    by: list[str],
    value: str,
    measures: list[str],
    buckets: int = DEFAULT_BUCKETS,
    checkpointed: bool = False,
) -> DataFrame:
    """Add ``cum_<m>``: the sum of ``m`` over all rows of the group with value <= this one.

    ``counts`` must hold one row per group and distinct non-NULL value. Unless
    the caller has already done so (``checkpointed``), it is checkpointed first
    (it is small: one row per distinct value), so the quantile sketch and the
    running sums read it once instead of recomputing its lineage.
    """
    if not checkpointed:
        checkpoint_root(counts.sparkSession)
        counts = counts.checkpoint(eager=True)
    b = _bucketed(counts, value, buckets)
    keys = [*by, "__bucket"]
    totals = b.groupBy(*keys).agg(*[F.sum(m).alias(f"__bt_{m}") for m in measures])
    before = Window.partitionBy(*by).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, *[F.coalesce(F.sum(f"__bt_{m}").over(before), F.lit(0)).alias(f"__off_{m}") for m in measures]
    )
    inside = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    joined = b.join(offsets, keys, "inner")
    return joined.select(
        *[c for c in counts.columns],
        *[(F.col(f"__off_{m}") + F.sum(m).over(inside)).alias(f"cum_{m}") for m in measures],
    )


def class_counts(df: DataFrame, by: list[str], value: str, target: str = "target") -> DataFrame:
    """One row per group and distinct value with ``n``, ``bads`` and ``goods``."""
    return (
        df.filter(F.col(value).isNotNull() & F.col(target).isNotNull())
        .groupBy(*by, value)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.col(target).cast("long")).alias("bads"),
        )
        .withColumn("goods", F.col("n") - F.col("bads"))
    )


def exact_percentiles(df: DataFrame, by: list[str], value: str, probs: list[float],
                      buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Linear-interpolation percentiles of ``value`` per group, exactly.

    Returns one row per group and probability: ``by..., prob, percentile``.
    The ranks needed for each probability form a tiny table that is broadcast
    against the per-value running counts, so no group gathers in one task.
    """
    checkpoint_root(df.sparkSession)
    counts = df.filter(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("n")) \
        .checkpoint(eager=True)
    rt = running_totals(counts, by, value, ["n"], buckets, checkpointed=True)
    totals = counts.groupBy(*by).agg(F.sum("n").alias("__total"))
    wanted = totals.select(
        *by, "__total", F.explode(F.array(*[F.lit(float(x)) for x in probs])).alias("prob")
    ).select(
        *by,
        "prob",
        (F.col("prob") * (F.col("__total") - 1)).alias("__h"),
    ).select(
        *[F.col(k).alias(f"__w_{k}") for k in by], "prob", "__h", F.floor("__h").alias("__lo"), F.ceil("__h").alias("__hi")
    )
    # Ranks are 0-based; the value with running count c and count n spans ranks [c-n, c-1].
    cond = [rt[k].eqNullSafe(wanted[f"__w_{k}"]) for k in by]
    start = rt["cum_n"] - rt["n"]
    end = rt["cum_n"] - 1
    hit_lo = (wanted["__lo"] >= start) & (wanted["__lo"] <= end)
    hit_hi = (wanted["__hi"] >= start) & (wanted["__hi"] <= end)
    on = hit_lo | hit_hi
    for c in cond:
        on = on & c
    matched = rt.join(F.broadcast(wanted), on, "inner").select(
        *[wanted[f"__w_{k}"].alias(k) for k in by],
        wanted["prob"],
        wanted["__h"],
        wanted["__lo"],
        F.when(hit_lo, rt[value].cast("double")).alias("__vlo"),
        F.when(hit_hi, rt[value].cast("double")).alias("__vhi"),
    )
    agg = matched.groupBy(*by, "prob").agg(
        F.first("__h").alias("__h"), F.first("__lo").alias("__lo"),
        F.max("__vlo").alias("__vlo"), F.max("__vhi").alias("__vhi"),
    )
    return agg.select(
        *by,
        "prob",
        (F.col("__vlo") + (F.col("__h") - F.col("__lo")) * (F.col("__vhi") - F.col("__vlo"))).alias("percentile"),
    )

