"""Evaluation queries on scored accounts and the evaluation job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import metrics as M
from ..session import job_dir
from ..sources.reports import write_table
from . import loaders

_EVAL_COLS = ["split", "target", "pd", "model_score", "card_score", "sub_grade"]


def _labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled accounts' scores, cached: the metrics make several passes."""
    return loaders.labelled(loaders.scored(spark, data_dir)).select(*_EVAL_COLS).cache()


def auc_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.auc_gini(_labelled_scores(spark, data_dir), ["split"], "pd")


def ks_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.ks_statistic(_labelled_scores(spark, data_dir), ["split"], "model_score")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.roc_curve(_labelled_scores(spark, data_dir), ["split"], "pd")


def ks_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.ks_curve(_labelled_scores(spark, data_dir), ["split"], "model_score").withColumnRenamed(
        "model_score", "score"
    )


def performance_table(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Performance of the card per labelled split, written as the report ``performance``."""
    out = job_dir(spark, "performance", output_dir)
    return spark.read.parquet(write_table(M.performance_table(_labelled_scores(spark, data_dir), ["split"]), out, "performance"))


def _bands(scored: DataFrame, reference: str) -> DataFrame:
    edges = M.score_band_edges(scored, reference)
    return M.score_bands(scored, edges)


def score_bands(spark: SparkSession, data_dir: str, reference: str = "dev") -> DataFrame:
    """Reference-split score deciles applied to every split."""
    scored = loaders.scored(spark, data_dir).select("split", "target", "pd", "model_score").cache()
    return _bands(scored, reference)


def band_monotonicity(spark: SparkSession, data_dir: str, reference: str = "dev") -> DataFrame:
    scored = loaders.scored(spark, data_dir).select("split", "target", "pd", "model_score").cache()
    bands = _bands(scored, reference).filter(F.col("split").isin("dev", "oot"))
    return M.band_monotonicity(bands)


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.calibration_table(_labelled_scores(spark, data_dir))


def calibration_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _labelled_scores(spark, data_dir).cache()
    return M.calibration_gap(scored, M.calibration_table(scored))


def benchmark_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.benchmark_gini(_labelled_scores(spark, data_dir))


def evaluate_scorecard(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Whole job: write performance, bands, monotonicity, calibration and
    benchmark reports; return the performance table."""
    out = job_dir(spark, "evaluation", output_dir)
    scored = loaders.scored(spark, data_dir).select(*_EVAL_COLS)
    scored.write.mode("overwrite").parquet(os.path.join(out, "scored"))
    scored = spark.read.parquet(os.path.join(out, "scored"))
    lab = scored.filter(F.col("split").isin("dev", "oot"))

    def write(df: DataFrame, name: str) -> None:
        df.write.mode("overwrite").parquet(os.path.join(out, name))

    perf = M.performance_table(lab, ["split"])
    write(perf, "performance_table")
    bands = _bands(scored, "dev")
    write(bands, "score_bands")
    write(M.band_monotonicity(bands.filter(F.col("split").isin("dev", "oot"))), "band_monotonicity")
    cal = M.calibration_table(lab)
    write(cal, "calibration_table")
    write(M.calibration_gap(lab, spark.read.parquet(os.path.join(out, "calibration_table"))), "calibration_gap")
    write(M.benchmark_gini(lab), "benchmark_gini")
    return spark.read.parquet(os.path.join(out, "performance_table"))


# Reference SQL (DuckDB) stating what each query above returns.
_LAB = "WITH " + loaders.SCORED_CTE + """,
lab AS (SELECT * FROM scored WHERE split IN ('dev', 'oot'))"""

_CUM_PD = _LAB + """,
pd_counts AS (
  SELECT split, pd, count(*) AS n, sum(target) AS bads, count(*) - sum(target) AS goods FROM lab GROUP BY split, pd
),
pd_cum AS (
  SELECT *, sum(goods) OVER (PARTITION BY split ORDER BY pd ROWS UNBOUNDED PRECEDING) AS cum_goods,
    sum(bads) OVER (PARTITION BY split ORDER BY pd ROWS UNBOUNDED PRECEDING) AS cum_bads,
    sum(goods) OVER (PARTITION BY split) AS all_goods, sum(bads) OVER (PARTITION BY split) AS all_bads
  FROM pd_counts
),
auc AS (
  SELECT split, sum(n) AS n, CASE WHEN max(all_bads) > 0 AND max(all_goods) > 0 THEN
    sum(bads * (cum_goods - goods + goods / 2.0)) / (max(all_bads) * max(all_goods)) END AS auc
  FROM pd_cum GROUP BY split
)"""

AUC_GINI_SQL = _CUM_PD + """
SELECT split, CAST(n AS BIGINT) AS n, auc, 2 * auc - 1 AS gini FROM auc"""

ROC_CURVE_SQL = _CUM_PD + """
SELECT split, pd AS threshold, (all_goods - (cum_goods - goods)) / all_goods AS fpr,
  (all_bads - (cum_bads - bads)) / all_bads AS tpr
FROM pd_cum WHERE all_goods > 0 AND all_bads > 0"""

_CUM_SCORE = _LAB + """,
sc_counts AS (
  SELECT split, model_score, sum(target) AS bads, count(*) - sum(target) AS goods FROM lab GROUP BY split, model_score
),
sc_cum AS (
  SELECT split, model_score,
    CASE WHEN sum(bads) OVER w_all > 0 THEN sum(bads) OVER w_run / sum(bads) OVER w_all END AS cb,
    CASE WHEN sum(goods) OVER w_all > 0 THEN sum(goods) OVER w_run / sum(goods) OVER w_all END AS cg
  FROM sc_counts
  WINDOW w_run AS (PARTITION BY split ORDER BY model_score ROWS UNBOUNDED PRECEDING), w_all AS (PARTITION BY split)
),
ks AS (
  SELECT split, max(abs(cb - cg)) AS ks FROM sc_cum GROUP BY split
),
ks_at AS (
  SELECT k.split, k.ks, CAST(min(c.model_score) FILTER (WHERE abs(c.cb - c.cg) = k.ks) AS INTEGER) AS ks_score
  FROM ks k JOIN sc_cum c USING (split) GROUP BY k.split, k.ks
)"""

KS_STATISTIC_SQL = _CUM_SCORE + """
SELECT split, ks, ks_score FROM ks_at"""

KS_CURVE_SQL = _CUM_SCORE + """
SELECT split, model_score AS score, cb AS cum_bad_share, cg AS cum_good_share, cb - cg AS gap FROM sc_cum"""

PERFORMANCE_TABLE_SQL = _CUM_SCORE.replace("WITH ", "WITH ", 1) + """,
""" + _CUM_PD.split("lab AS (SELECT * FROM scored WHERE split IN ('dev', 'oot')),", 1)[1] + """,
basic AS (
  SELECT split, count(*) AS n, avg(target) AS bad_rate, avg((pd - target) * (pd - target)) AS brier, avg(pd) AS mean_pd
  FROM lab GROUP BY split
)
SELECT b.split, b.n, b.bad_rate, a.auc, 2 * a.auc - 1 AS gini, k.ks, k.ks_score, b.brier, b.mean_pd
FROM basic b LEFT JOIN auc a USING (split) LEFT JOIN ks_at k USING (split)"""

_BANDS = "WITH " + loaders.SCORED_CTE + """,
edges AS (
  SELECT list_sort(list_distinct(quantile_cont(model_score, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]))) AS e
  FROM scored WHERE split = 'dev'
),
banded AS (
  SELECT s.*, CAST(len(list_filter(e, lambda x: x < s.model_score)) AS INTEGER) AS band FROM scored s CROSS JOIN edges
),
bands AS (
  SELECT split, band, count(*) AS n, CAST(sum(target) AS BIGINT) AS bads, avg(target) AS bad_rate, avg(pd) AS mean_pd,
    CAST(min(model_score) AS INTEGER) AS min_score, CAST(max(model_score) AS INTEGER) AS max_score
  FROM banded GROUP BY split, band
)"""

SCORE_BANDS_SQL = _BANDS + """
SELECT split, band, n, bads, bad_rate, mean_pd, min_score, max_score, n * 1.0 / sum(n) OVER (PARTITION BY split) AS share
FROM bands"""

BAND_MONOTONICITY_SQL = _BANDS + """,
rises AS (
  SELECT split, band, CASE WHEN lag(bad_rate) OVER (PARTITION BY split ORDER BY band) IS NOT NULL
    AND bad_rate > lag(bad_rate) OVER (PARTITION BY split ORDER BY band) THEN 1 ELSE 0 END AS rise
  FROM bands WHERE split IN ('dev', 'oot') AND bad_rate IS NOT NULL
)
SELECT split, CAST(count(*) AS INTEGER) AS n_bands, sum(rise) = 0 AS monotone, CAST(sum(rise) AS INTEGER) AS violations
FROM rises GROUP BY split"""

_CALIBRATION = _LAB + """,
cal_edges AS (
  SELECT split, list_sort(list_distinct(quantile_cont(pd, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]))) AS e
  FROM lab GROUP BY split
),
cal AS (
  SELECT l.split, CAST(len(list_filter(e, lambda x: x < l.pd)) AS INTEGER) AS bin, count(*) AS n, avg(l.pd) AS predicted,
    avg(l.target) AS observed
  FROM lab l JOIN cal_edges USING (split) GROUP BY l.split, bin
)"""

CALIBRATION_TABLE_SQL = _CALIBRATION + """
SELECT split, bin, n, predicted, observed FROM cal"""

CALIBRATION_GAP_SQL = _CALIBRATION + """
SELECT c.split, c.decile_gap, o.overall_gap
FROM (SELECT split, avg(observed - predicted) AS decile_gap FROM cal GROUP BY split) c
JOIN (SELECT split, avg(target) - avg(pd) AS overall_gap FROM lab GROUP BY split) o USING (split)"""

BENCHMARK_GINI_SQL = _LAB + """,
graded AS (
  SELECT l.split, l.target, r.grade_rank FROM lab l
  JOIN (SELECT sub_grade, dense_rank() OVER (ORDER BY sub_grade) - 1 AS grade_rank
        FROM (SELECT DISTINCT sub_grade FROM lab WHERE sub_grade IS NOT NULL)) r USING (sub_grade)
),
g_counts AS (
  SELECT split, grade_rank, count(*) AS n, sum(target) AS bads, count(*) - sum(target) AS goods
  FROM graded GROUP BY split, grade_rank
),
g_cum AS (
  SELECT *, sum(goods) OVER (PARTITION BY split ORDER BY grade_rank ROWS UNBOUNDED PRECEDING) AS cum_goods,
    sum(goods) OVER (PARTITION BY split) AS all_goods, sum(bads) OVER (PARTITION BY split) AS all_bads
  FROM g_counts
),
g_auc AS (
  SELECT split, sum(n) AS n, CASE WHEN max(all_bads) > 0 AND max(all_goods) > 0 THEN
    sum(bads * (cum_goods - goods + goods / 2.0)) / (max(all_bads) * max(all_goods)) END AS auc
  FROM g_cum GROUP BY split
)
SELECT split, CAST(n AS BIGINT) AS n, auc, 2 * auc - 1 AS gini FROM g_auc"""
