"""Discrimination and calibration metrics on scored accounts.

Each metric reduces accounts to counts per group and distinct value first
(one partial + final aggregation), then works on that count table. Running
sums come from :mod:`.cumulative`, so no split is ever gathered into a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .cumulative import class_counts, exact_percentiles, running_totals

DECILES = [i / 10 for i in range(1, 10)]


def _with_cum(df: DataFrame, by: list[str], value: str) -> DataFrame:
    counts = class_counts(df, by, value)
    return running_totals(counts, by, value, ["bads", "goods"])


def _class_totals(cum: DataFrame, by: list[str]) -> DataFrame:
    return cum.groupBy(*by).agg(
        F.sum("n").alias("n"), F.sum("bads").alias("all_bads"), F.sum("goods").alias("all_goods")
    )


def auc_of_counts(counts: DataFrame, by: list[str], value: str) -> DataFrame:
    """ROC AUC and Gini per group from one row per group and value with ``n``, ``bads`` and ``goods``.

    AUC = sum over distinct values of bads * (goods below + goods tied / 2),
    over all bads * all goods. NULL when a group has one class only.
    """
    cum = running_totals(counts, by, value, ["bads", "goods"])
    part = cum.groupBy(*by).agg(
        F.sum("n").alias("n"),
        F.sum("bads").alias("all_bads"),
        F.sum("goods").alias("all_goods"),
        F.sum(F.col("bads") * (F.col("cum_goods") - F.col("goods") + F.col("goods") / F.lit(2.0))).alias("__u"),
    )
    auc = F.when(
        (F.col("all_bads") > 0) & (F.col("all_goods") > 0),
        F.col("__u") / (F.col("all_bads").cast("double") * F.col("all_goods")),
    )
    return part.select(*by, F.col("n").cast("bigint").alias("n"), auc.alias("auc")).withColumn(
        "gini", F.lit(2.0) * F.col("auc") - F.lit(1.0)
    )


def auc_gini(df: DataFrame, by: list[str], value: str = "pd") -> DataFrame:
    """ROC AUC and Gini of accounts per group, higher value meaning riskier; ties count half."""
    return auc_of_counts(class_counts(df, by, value), by, value)


def ks_curve(df: DataFrame, by: list[str], value: str = "model_score") -> DataFrame:
    """Per group and distinct value: cumulative bad and good shares and their gap."""
    cum = _with_cum(df, by, value)
    totals = _class_totals(cum, by)
    j = cum.join(totals.select(*by, "all_bads", "all_goods"), by)
    cb = F.when(F.col("all_bads") > 0, F.col("cum_bads") / F.col("all_bads").cast("double"))
    cg = F.when(F.col("all_goods") > 0, F.col("cum_goods") / F.col("all_goods").cast("double"))
    return j.select(
        *by,
        F.col(value),
        cb.alias("cum_bad_share"),
        cg.alias("cum_good_share"),
        (cb - cg).alias("gap"),
    )


def ks_statistic(df: DataFrame, by: list[str], value: str = "model_score") -> DataFrame:
    """Largest gap between cumulative bad and good shares, evaluated at distinct
    values only, and the lowest value attaining it. NULL with one class."""
    curve = ks_curve(df, by, value)
    best = curve.groupBy(*by).agg(F.max(F.struct(F.abs(F.col("gap")).alias("ks"), (-F.col(value)).alias("neg"))).alias("b"))
    return best.select(
        *by,
        F.col("b.ks").alias("ks"),
        F.when(F.col("b.ks").isNotNull(), -F.col("b.neg")).cast("int").alias("ks_score"),
    )


def roc_curve(df: DataFrame, by: list[str], value: str = "pd") -> DataFrame:
    """False and true positive rate at every distinct threshold (value >= t is flagged)."""
    cum = _with_cum(df, by, value)
    totals = _class_totals(cum, by).filter((F.col("all_bads") > 0) & (F.col("all_goods") > 0))
    j = cum.join(totals.select(*by, "all_bads", "all_goods"), by)
    at_or_above_b = F.col("all_bads") - (F.col("cum_bads") - F.col("bads"))
    at_or_above_g = F.col("all_goods") - (F.col("cum_goods") - F.col("goods"))
    return j.select(
        *by,
        F.col(value).cast("double").alias("threshold"),
        (at_or_above_g / F.col("all_goods").cast("double")).alias("fpr"),
        (at_or_above_b / F.col("all_bads").cast("double")).alias("tpr"),
    )


def performance_table(df: DataFrame, by: list[str], pd: str = "pd", score: str = "model_score") -> DataFrame:
    """Size, bad rate, AUC and Gini (on PD), KS and its score (on score), Brier, mean PD."""
    basic = df.filter(F.col("target").isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(F.col("target").cast("double")).alias("bad_rate"),
        F.avg((F.col(pd) - F.col("target")) ** 2).alias("brier"),
        F.avg(pd).alias("mean_pd"),
    )
    auc = auc_gini(df, by, pd).select(*by, "auc", "gini")
    ks = ks_statistic(df, by, score)
    return basic.join(auc, by, "left").join(ks, by, "left").select(
        *by, "n", "bad_rate", "auc", "gini", "ks", "ks_score", "brier", "mean_pd"
    )


def collect_edges(percentiles: DataFrame, by: list[str]) -> dict[tuple, list[float]]:
    """Bring per-group percentile edges (a few numbers per group) to the driver,
    sorted and de-duplicated."""
    rows = percentiles.collect()
    if len(rows) > 100_000:
        raise ValueError("too many edge rows to compile into band expressions")
    out: dict[tuple, set] = {}
    for r in rows:
        if r["percentile"] is not None:
            out.setdefault(tuple(r[k] for k in by), set()).add(float(r["percentile"]))
    return {k: sorted(v) for k, v in out.items()}


def band_of(value, edges: list[float], closed: str = "right", first: int = 0):
    """Band number of ``value`` given ascending inner edges (ends are infinite).

    ``closed='right'`` gives bands ``(lo, hi]``: the count of edges below the value.
    ``closed='left'`` gives bands ``[lo, hi)``: the count of edges at or below it.
    """
    expr = F.lit(first)
    for e in edges:
        hit = (value > F.lit(e)) if closed == "right" else (value >= F.lit(e))
        expr = expr + F.when(hit, 1).otherwise(0)
    return expr.cast("int")


def band_bounds(band, edges: list[float], first: int = 0):
    lowers = [float("-inf"), *edges]
    uppers = [*edges, float("inf")]
    lo = F.element_at(F.array(*[F.lit(x) for x in lowers]), band - first + 1)
    hi = F.element_at(F.array(*[F.lit(x) for x in uppers]), band - first + 1)
    return lo, hi


def score_band_edges(df: DataFrame, reference: str = "dev", score: str = "model_score",
                     approx_accuracy: int | None = None) -> list[float]:
    """Decile edges of the score on the reference split (exact by default)."""
    ref = df.filter(F.col("split") == reference)
    if approx_accuracy is None:
        pct = exact_percentiles(ref, [], score, DECILES)
        return collect_edges(pct, []).get((), [])
    row = ref.agg(F.percentile_approx(score, DECILES, approx_accuracy).alias("p")).collect()[0]
    return sorted({float(x) for x in (row["p"] or [])})


def score_bands(df: DataFrame, edges: list[float], by: str = "split", score: str = "model_score") -> DataFrame:
    """Counts, bads, rates, mean PD, score range and share per group and (lower, upper] band."""
    banded = df.select(by, "target", "pd", score, band_of(F.col(score), edges).alias("band"))
    agg = banded.groupBy(by, "band").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.sum(F.col("target").cast("long")).alias("bads"),
        F.avg(F.col("target").cast("double")).alias("bad_rate"),
        F.avg("pd").alias("mean_pd"),
        F.min(score).cast("int").alias("min_score"),
        F.max(score).cast("int").alias("max_score"),
    )
    total = F.sum("n").over(Window.partitionBy(by))
    return agg.select(
        by, "band", "n", "bads", "bad_rate", "mean_pd", "min_score", "max_score",
        (F.col("n") / total.cast("double")).alias("share"),
    )


def band_monotonicity(bands: DataFrame, by: str = "split") -> DataFrame:
    """Whether the bad rate never rises from one band to the next higher one."""
    w = Window.partitionBy(by).orderBy("band")
    prev = F.lag("bad_rate").over(w)
    rises = F.when(prev.isNotNull() & (F.col("bad_rate") > prev), 1).otherwise(0)
    with_rise = bands.filter(F.col("bad_rate").isNotNull()).select(by, "band", rises.alias("rise"))
    return with_rise.groupBy(by).agg(
        F.count(F.lit(1)).cast("int").alias("n_bands"),
        (F.sum("rise") == 0).alias("monotone"),
        F.sum("rise").cast("int").alias("violations"),
    )


def calibration_table(df: DataFrame, by: str = "split", pd: str = "pd") -> DataFrame:
    """Predicted and observed bad rate in each group's own PD deciles ((lower, upper] bins)."""
    labelled = df.filter(F.col("target").isNotNull())
    edges = collect_edges(exact_percentiles(labelled, [by], pd, DECILES), [by])
    bin_expr = None
    for (key,), e in edges.items():
        b = band_of(F.col(pd), e)
        bin_expr = F.when(F.col(by) == key, b) if bin_expr is None else bin_expr.when(F.col(by) == key, b)
    if bin_expr is None:
        bin_expr = F.lit(0)
    binned = labelled.select(by, "target", pd, bin_expr.cast("int").alias("bin"))
    return binned.groupBy(by, "bin").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(pd).alias("predicted"),
        F.avg(F.col("target").cast("double")).alias("observed"),
    )


def calibration_gap(df: DataFrame, table: DataFrame, by: str = "split", pd: str = "pd") -> DataFrame:
    """Observed minus predicted: mean of bin gaps, and difference of overall means."""
    dec = table.groupBy(by).agg(F.avg(F.col("observed") - F.col("predicted")).alias("decile_gap"))
    overall = df.filter(F.col("target").isNotNull()).groupBy(by).agg(
        (F.avg(F.col("target").cast("double")) - F.avg(pd)).alias("overall_gap")
    )
    return dec.join(overall, by, "full").select(by, "decile_gap", "overall_gap")


def _nth_key(df: DataFrame, key: str, n: int):
    """The n-th smallest key, from a range-partitioned sort and its partitions' sizes."""
    checkpoint_root(df.sparkSession)
    rows = df.select(key).sort(key).withColumn("__at", F.monotonically_increasing_id()).checkpoint()
    for part, size in sorted(rows.groupBy(F.shiftright("__at", 33).alias("part")).count().collect()):
        if n <= size:
            return rows.filter(F.col("__at") == (part << 33) + n - 1).first()[0]
        n -= size
    raise ValueError(f"too few keys in {key}")


def flag_highest(df: DataFrame, value: str, key: str, k: int, out: str) -> DataFrame:
    """Add ``out``: whether the row is among the k with the highest value, ties going to the smaller key.

    Running counts of the distinct values tell at which value the k-th row lies; only rows
    with exactly that value are then ordered by key. Nothing is sorted in one task. Keys
    are unique, and values are not NULL; ``df`` is read several times."""
    if k <= 0:
        return df.withColumn(out, F.lit(False))
    counts = df.groupBy((-F.col(value)).alias("__value")).agg(F.count(F.lit(1)).alias("n"))
    running = running_totals(counts, [], "__value", ["n"])
    edge = running.filter((F.col("cum_n") >= k) & (F.col("cum_n") - F.col("n") < k)).first()
    if edge is None:
        return df.withColumn(out, F.lit(True))
    limit, left = F.lit(-edge["__value"]), k - (edge["cum_n"] - edge["n"])
    tied = F.col(value) == limit
    last = _nth_key(df.filter(tied), key, left)
    return df.withColumn(out, (F.col(value) > limit) | (tied & (F.col(key) <= F.lit(last))))


def swap_set(df: DataFrame, first: str, second: str) -> DataFrame:
    """Accounts, bads and bad rate for each pair of two models' decisions, zero counts kept."""
    pairs = df.sparkSession.createDataFrame([(a, b) for a in (False, True) for b in (False, True)], f"{first} boolean, {second} boolean")
    counts = df.groupBy(first, second).agg(F.count(F.lit(1)).alias("accounts"), F.sum(F.col("target").cast("long")).alias("bads"),
                                           F.avg(F.col("target").cast("double")).alias("bad_rate"))
    return pairs.join(counts, [first, second], "left").select(
        first, second, F.coalesce("accounts", F.lit(0)).alias("accounts"), F.coalesce("bads", F.lit(0)).alias("bads"), "bad_rate")


MAX_CODES = 10_000


def dense_rank_of(df: DataFrame, value: str, out: str = "rank") -> DataFrame:
    """0-based dense rank of a low-cardinality code (e.g. a grade) in text order.

    The distinct codes are gathered (checked to be few) and compiled into a
    literal lookup, so ranking adds no join.
    """
    codes = [r[0] for r in df.select(value).filter(F.col(value).isNotNull()).distinct().limit(MAX_CODES + 1).collect()]
    if len(codes) > MAX_CODES:
        raise ValueError(f"{value} has more than {MAX_CODES} codes; rank it with a sort instead")
    ranks = {c: i for i, c in enumerate(sorted(codes))}
    lookup = F.create_map(*[x for c, i in ranks.items() for x in (F.lit(c), F.lit(i))]) if ranks else None
    rank = F.element_at(lookup, F.col(value)) if lookup is not None else F.lit(None)
    return df.filter(F.col(value).isNotNull()).withColumn(out, rank.cast("int"))


def benchmark_gini(df: DataFrame, by: str = "split", grade: str = "sub_grade") -> DataFrame:
    """AUC and Gini of the lender's sub-grade rank (riskier later in text order)."""
    ranked = dense_rank_of(df.filter(F.col("target").isNotNull()), grade, "grade_rank")
    return auc_gini(ranked, [by], "grade_rank")
