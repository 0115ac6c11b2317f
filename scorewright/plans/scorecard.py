"""Queries on the frozen points card: binning, WOE, points and scores."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import metrics as M
from ..operators import scoring as S
from ..operators import woe as W
from ..operators.cumulative import exact_percentiles
from ..session import job_dir
from ..sources.card import Card, load_card
from ..sources.reports import save_bundle
from . import loaders

SCORE_COLUMNS = ["id", "split", "target", "vintage", "pd", "model_score", "card_score"]


def _card_bins_missing(spark: SparkSession, card: Card) -> DataFrame:
    rows = [(ch.name, b.attribute) for ch in card.characteristics for b in ch.bins if b.is_missing]
    return spark.createDataFrame(rows, "characteristic string, attribute int")


def score_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every base-table account with PD, model score and card score."""
    return loaders.scored(spark, data_dir).select(*SCORE_COLUMNS)


def woe_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per account and card characteristic with the bin's WOE."""
    card = load_card(spark, data_dir)
    s = loaders.scored(spark, data_dir, card, keep=["id"])
    return S.long_by_characteristic(s, card, "woe_", "woe", ["id"])


def bin_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per account and card characteristic with the bin number (-1 if unseen)."""
    card = load_card(spark, data_dir)
    feats = loaders.features(spark, data_dir)
    binned = feats.select("id", *S.bin_columns(card))
    return S.long_by_characteristic(binned, card, "bin_", "attribute", ["id"])


def _binned_split(spark: SparkSession, data_dir: str, card: Card, split: str) -> DataFrame:
    feats = loaders.features(spark, data_dir).filter(F.col("split") == split)
    return feats.select("target", *S.bin_columns(card))


def woe_table(spark: SparkSession, data_dir: str, split: str = "dev", card: Card | None = None) -> DataFrame:
    """Observed counts, bad rate and WOE per card attribute on one labelled split."""
    card = card or load_card(spark, data_dir)
    binned = _binned_split(spark, data_dir, card, split)
    counts = W.bin_counts(binned, {ch.name: f"bin_{ch.name}" for ch in card.characteristics})
    return W.woe_table(counts).select(
        "characteristic", "attribute", "n", "bads", "goods", "share", "bad_rate", "woe"
    )


def _woe_full(spark: SparkSession, data_dir: str, card: Card, split: str = "dev") -> DataFrame:
    binned = _binned_split(spark, data_dir, card, split)
    counts = W.bin_counts(binned, {ch.name: f"bin_{ch.name}" for ch in card.characteristics})
    return W.woe_table(counts)


def _categorical(card: Card) -> list[str]:
    return [ch.name for ch in card.characteristics if ch.is_categorical]


def iv_summary(spark: SparkSession, data_dir: str, split: str = "dev") -> DataFrame:
    """Bin count, information value and Jensen-Shannon divergence per characteristic."""
    card = load_card(spark, data_dir)
    return W.iv_summary(_woe_full(spark, data_dir, card, split), _categorical(card))


def bin_quality(spark: SparkSession, data_dir: str, split: str = "dev") -> DataFrame:
    """Quality score of each characteristic's bins."""
    card = load_card(spark, data_dir)
    table = _woe_full(spark, data_dir, card, split).cache()
    summary = W.iv_summary(table, _categorical(card))
    return W.bin_quality(table, summary, _card_bins_missing(spark, card))


def iv_screen(spark: SparkSession, data_dir: str, min_iv: float = 0.02, max_iv: float = 0.50,
              force_keep: list[str] | None = None) -> DataFrame:
    """Characteristics kept or dropped by information value, with a leak flag."""
    return W.iv_screen(iv_summary(spark, data_dir), min_iv, max_iv, force_keep)


def points_table(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Raw and rounded points of every card attribute; the card is saved with its scaling as ``card``."""
    card = load_card(spark, data_dir)
    save_bundle(spark, card, os.path.join(job_dir(spark, "points", output_dir), "card"))
    return S.points_table(spark, card)


def points_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum and spread of points per characteristic."""
    card = load_card(spark, data_dir)
    return _points_spread(spark, card)


def _points_spread(spark: SparkSession, card: Card) -> DataFrame:
    pts = S.points_table(spark, card)
    pos = spark.createDataFrame([(c.name, c.position) for c in card.characteristics], "characteristic string, position int")
    return pts.groupBy("characteristic").agg(
        F.min("points").alias("min_points"), F.max("points").alias("max_points")
    ).join(pos, "characteristic").select(
        "characteristic", "position", "min_points", "max_points",
        (F.col("max_points") - F.col("min_points")).alias("spread"),
    )


def score_reconciliation(spark: SparkSession, data_dir: str, limit: float = 0.005) -> DataFrame:
    """Largest gap per split between the PD and the PD implied by the model score."""
    card = load_card(spark, data_dir)
    return _reconcile(loaders.scored(spark, data_dir, card), card, limit)


def _reconcile(scored: DataFrame, card: Card, limit: float) -> DataFrame:
    s = card.settings
    implied = F.lit(1.0) / (F.lit(1.0) + F.exp((F.col("model_score") - F.lit(s.offset)) / F.lit(s.factor)))
    return scored.groupBy("split").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.max(F.abs(implied - F.col("pd"))).alias("max_error"),
    ).withColumn("passed", F.col("max_error") <= F.lit(limit))


def _score_summary(scored: DataFrame) -> DataFrame:
    basic = scored.groupBy("split").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(F.col("target").cast("double")).alias("bad_rate"),
        F.min("model_score").cast("int").alias("min_score"),
        F.max("model_score").cast("int").alias("max_score"),
        F.avg("model_score").alias("mean_score"),
    )
    pct = exact_percentiles(scored, ["split"], "model_score", [0.05, 0.5, 0.95]).groupBy("split").agg(
        F.max(F.when(F.col("prob") == 0.05, F.col("percentile"))).alias("p05"),
        F.max(F.when(F.col("prob") == 0.5, F.col("percentile"))).alias("median"),
        F.max(F.when(F.col("prob") == 0.95, F.col("percentile"))).alias("p95"),
    )
    return basic.join(pct, "split", "left").select(
        "split", "n", "bad_rate", "min_score", "p05", "median", "p95", "max_score", "mean_score"
    )


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: accounts, bad rate and the distribution of model scores.

    The three scored columns are cached: the percentiles and the summary
    aggregate both read them."""
    return _score_summary(loaders.scored(spark, data_dir).select("split", "target", "model_score").cache())


def score_histogram(spark: SparkSession, data_dir: str, bins: int = 60) -> DataFrame:
    """Density of the model score over equal-width bins spanning all rows."""
    s = loaders.scored(spark, data_dir).select("split", "model_score").cache()
    lo, hi = s.agg(F.min("model_score"), F.max("model_score")).collect()[0]
    if lo is None:
        return s.select(
            "split", F.lit(0).alias("bin"), F.lit(None).cast("double").alias("lower"),
            F.lit(None).cast("double").alias("upper"), F.lit(0).cast("bigint").alias("n"),
            F.lit(None).cast("double").alias("density"),
        ).limit(0)
    width = (hi - lo) / bins
    if width > 0:
        b = F.least(F.floor((F.col("model_score") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    else:
        b = F.lit(0)
    counts = s.groupBy("split", b.alias("bin")).agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    total = F.sum("n").over(Window.partitionBy("split"))
    lower = F.lit(float(lo)) + F.col("bin") * F.lit(float(width))
    density = F.col("n") / (total * F.lit(float(width))) if width > 0 else F.lit(None).cast("double")
    return counts.select("split", "bin", lower.alias("lower"), (lower + F.lit(float(width))).alias("upper"), "n",
                         density.alias("density"))


def build_scorecard(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                    limit: float = 0.005) -> DataFrame:
    """Whole job: write the points table, save the card as a scoring model, score
    every split (written by split), check the scores against the PDs and write
    the score summary. Returns the written scores."""
    out = job_dir(spark, "scorecard", output_dir)
    card = load_card(spark, data_dir)
    S.points_table(spark, card).write.mode("overwrite").parquet(os.path.join(out, "points_table"))
    model_path = os.path.join(out, "card_model")
    S.CardScorer.of(card, with_shift=False).save(model_path)
    model = S.CardScorer.load(model_path)
    feats = loaders.features(spark, data_dir).select(
        *{*loaders.SCORED_KEEP, *[ch.name for ch in card.characteristics]}
    )
    scored = model.transform(feats).select(*SCORE_COLUMNS)
    scored.write.mode("overwrite").partitionBy("split").parquet(os.path.join(out, "scores"))
    written = spark.read.parquet(os.path.join(out, "scores")).select(*SCORE_COLUMNS)
    _reconcile(written, card, limit).write.mode("overwrite").parquet(os.path.join(out, "score_reconciliation"))
    _score_summary(written).write.mode("overwrite").parquet(os.path.join(out, "score_summary"))
    return written


def approx_score_bands(spark: SparkSession, data_dir: str, reference: str = "dev",
                       accuracy: int = 10_000) -> DataFrame:
    """Score bands on approximate reference deciles, exact counts for those edges."""
    scored = loaders.scored(spark, data_dir).select("split", "target", "pd", "model_score")
    edges = M.score_band_edges(scored, reference, approx_accuracy=accuracy)
    bands = M.score_bands(scored, edges)
    lo, hi = M.band_bounds(F.col("band"), edges)
    return bands.select("split", "band", lo.alias("lower"), hi.alias("upper"), "n", "bads", "bad_rate",
                        "mean_pd", "share")


# Reference SQL (DuckDB) stating what each query above returns.
_SCORED = "WITH " + loaders.SCORED_CTE

SCORE_LOANS_SQL = _SCORED + """
SELECT id, split, target, vintage, pd, model_score, card_score FROM scored"""

WOE_TRANSFORM_SQL = _SCORED + """
SELECT id, characteristic, woe FROM binned"""

BIN_INDEX_SQL = _SCORED + """
SELECT id, characteristic, CAST(attribute AS INTEGER) AS attribute FROM binned"""

_WOE_COUNTS = _SCORED + """,
counts AS (
  SELECT characteristic, CAST(attribute AS INTEGER) AS attribute, count(*) AS n, CAST(sum(f.target) AS BIGINT) AS bads
  FROM binned JOIN feats f USING (id) WHERE f.split = 'dev' GROUP BY characteristic, attribute
),
woe_rows AS (
  SELECT *, n - bads AS goods,
    n * 1.0 / sum(n) OVER (PARTITION BY characteristic) AS share,
    bads * 1.0 / n AS bad_rate,
    (n - bads) * 1.0 / sum(n - bads) OVER (PARTITION BY characteristic) AS g,
    bads * 1.0 / sum(bads) OVER (PARTITION BY characteristic) AS b
  FROM counts
)"""

WOE_TABLE_SQL = _WOE_COUNTS + """
SELECT characteristic, attribute, n, bads, CAST(goods AS BIGINT) AS goods, share, bad_rate,
  CASE WHEN goods > 0 AND bads > 0 THEN ln(g / b) END AS woe
FROM woe_rows"""

IV_SUMMARY_SQL = _WOE_COUNTS + """
SELECT characteristic, CASE WHEN characteristic = 'home_ownership' THEN 'categorical' ELSE 'numerical' END AS kind,
  CAST(count(*) AS INTEGER) AS n_bins,
  sum(CASE WHEN g > 0 AND b > 0 THEN (g - b) * ln(g / b) ELSE 0 END) AS iv,
  0.5 * sum(CASE WHEN g > 0 THEN g * ln(g / ((g + b) / 2)) ELSE 0 END
          + CASE WHEN b > 0 THEN b * ln(b / ((g + b) / 2)) ELSE 0 END) AS js
FROM woe_rows GROUP BY characteristic"""

IV_SCREEN_SQL = "WITH summary AS (" + IV_SUMMARY_SQL + """)
SELECT characteristic, iv, CASE WHEN coalesce(iv < 0.02, true) THEN 'dropped' ELSE 'kept' END AS status,
  coalesce(iv > 0.50, false) AS suspicious
FROM summary"""

_POINTS = """
WITH scaling AS (
  SELECT intercept, pdo / ln(2) AS factor, base_points - pdo / ln(2) * ln(base_odds) AS "offset",
    (SELECT count(*) FROM card_characteristics) AS n_chars
  FROM card_settings
),
pts AS (
  SELECT b.characteristic, b.attribute, b.lower, b.upper, b.categories, b.is_missing, b.woe,
    -(c.coefficient * b.woe + s.intercept / s.n_chars) * s.factor + s."offset" / s.n_chars AS points_raw, c.position
  FROM (SELECT DISTINCT ON (characteristic, attribute) * FROM card_bins) b JOIN card_characteristics c USING (characteristic) CROSS JOIN scaling s
)"""

POINTS_TABLE_SQL = _POINTS + """
SELECT characteristic, attribute, lower, upper, categories, is_missing, woe, points_raw,
  CAST(round_even(points_raw, 0) AS INTEGER) AS points
FROM pts"""

POINTS_SPREAD_SQL = _POINTS + """
SELECT characteristic, position, CAST(min(round_even(points_raw, 0)) AS INTEGER) AS min_points,
  CAST(max(round_even(points_raw, 0)) AS INTEGER) AS max_points,
  CAST(max(round_even(points_raw, 0)) - min(round_even(points_raw, 0)) AS INTEGER) AS spread
FROM pts GROUP BY characteristic, position"""

SCORE_RECONCILIATION_SQL = _SCORED + """
SELECT split, count(*) AS n,
  max(abs(1.0 / (1.0 + exp((model_score - s."offset") / s.factor)) - pd)) AS max_error,
  max(abs(1.0 / (1.0 + exp((model_score - s."offset") / s.factor)) - pd)) <= 0.005 AS passed
FROM scored CROSS JOIN scaling s GROUP BY split"""

SCORE_SUMMARY_SQL = _SCORED + """
SELECT split, count(*) AS n, avg(target) AS bad_rate, CAST(min(model_score) AS INTEGER) AS min_score,
  quantile_cont(model_score, 0.05) AS p05, quantile_cont(model_score, 0.5) AS median,
  quantile_cont(model_score, 0.95) AS p95, CAST(max(model_score) AS INTEGER) AS max_score,
  avg(model_score) AS mean_score
FROM scored GROUP BY split"""

SCORE_HISTOGRAM_SQL = _SCORED + """,
rng AS (SELECT min(model_score) AS lo, max(model_score) AS hi, (max(model_score) - min(model_score)) / 60.0 AS w
        FROM scored),
hist AS (
  SELECT split, CAST(CASE WHEN w > 0 THEN least(floor((model_score - lo) / w), 59) ELSE 0 END AS INTEGER) AS bin,
    count(*) AS n
  FROM scored CROSS JOIN rng GROUP BY split, bin
)
SELECT split, bin, lo + bin * w AS lower, lo + bin * w + w AS upper, n,
  CASE WHEN w > 0 THEN n / (sum(n) OVER (PARTITION BY split) * w) END AS density
FROM hist CROSS JOIN rng"""
