"""Selection, logistic champion, calibration and benchmark queries on the
card characteristics' WOE columns."""

from __future__ import annotations

import dataclasses
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import calibration as C
from ..operators import logit as L
from ..operators import metrics as M
from ..operators import selection as SEL
from ..operators import woe as W
from ..session import job_dir
from ..sources.card import Card, load_card
from ..sources.reports import save_bundle, write_table
from . import loaders
from .scorecard import _categorical, _woe_full


def _woe_rows(spark: SparkSession, data_dir: str, card: Card, split: str = "dev") -> DataFrame:
    """Labelled rows of one split with a ``woe_<name>`` column per characteristic."""
    s = loaders.scored(spark, data_dir, card, keep=["id", "split", "target"])
    return s.filter(F.col("split") == split).select("target", *[f"woe_{n}" for n in card.names])


def _woe_cols(card: Card, names: list[str] | None = None) -> dict[str, str]:
    return {n: f"woe_{n}" for n in (names or card.names)}


def spearman_matrix(spark: SparkSession, data_dir: str, split: str = "dev") -> DataFrame:
    card = load_card(spark, data_dir)
    return SEL.spearman_matrix(_woe_rows(spark, data_dir, card, split).cache(), _woe_cols(card))


def correlated_pairs(spark: SparkSession, data_dir: str, threshold: float = 0.70) -> DataFrame:
    return SEL.correlated_pairs(spearman_matrix(spark, data_dir), threshold)


def cluster_select(spark: SparkSession, data_dir: str, cut: float = 0.30) -> DataFrame:
    card = load_card(spark, data_dir)
    summary = W.iv_summary(_woe_full(spark, data_dir, card), _categorical(card))
    screen = W.iv_screen(summary).collect()
    kept = [r["characteristic"] for r in screen if r["status"] == "kept"]
    iv = {r["characteristic"]: r["iv"] for r in screen}
    rows = _woe_rows(spark, data_dir, card).cache()
    matrix = SEL.spearman_matrix(rows, _woe_cols(card, kept)).collect() if len(kept) > 1 else []
    return SEL.cluster_select(spark, kept, matrix, iv, cut)


def vif_table(spark: SparkSession, data_dir: str, features: list[str] | None = None) -> DataFrame:
    card = load_card(spark, data_dir)
    names, g = SEL.gram_matrix(_woe_rows(spark, data_dir, card), _woe_cols(card, features))
    vifs = SEL.vif_from_gram(names, g)
    return spark.createDataFrame([(n, float(v)) for n, v in vifs.items()], "feature string, vif double")


def vif_prune(spark: SparkSession, data_dir: str, limit: float = 5.0, features: list[str] | None = None) -> DataFrame:
    card = load_card(spark, data_dir)
    names, g = SEL.gram_matrix(_woe_rows(spark, data_dir, card), _woe_cols(card, features))
    rows = SEL.vif_prune(names, g, limit)
    return spark.createDataFrame(rows, "feature string, dropped_round int, final_vif double")


def univariate_direction(spark: SparkSession, data_dir: str, split: str = "dev") -> DataFrame:
    card = load_card(spark, data_dir)
    return SEL.univariate_direction(_woe_rows(spark, data_dir, card, split), _woe_cols(card))


def _fit(spark: SparkSession, data_dir: str):
    card = load_card(spark, data_dir)
    rows = _woe_rows(spark, data_dir, card).cache()
    cols = [f"woe_{n}" for n in card.names]
    return card, rows, L.fit_logit(rows, cols)


def _strip(fit: L.LogitFit) -> L.LogitFit:
    """Report terms under characteristic names rather than WOE column names."""
    ren = {f: f[4:] if f.startswith("woe_") else f for f in fit.features}
    return L.LogitFit(
        features=[ren[f] for f in fit.features],
        intercept=fit.intercept,
        coefficients={ren[f]: v for f, v in fit.coefficients.items()},
        std_errors={ren.get(k, k): v for k, v in fit.std_errors.items()},
        p_values={ren.get(k, k): v for k, v in fit.p_values.items()},
    )


def logit_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, fit = _fit(spark, data_dir)
    return L.fit_table(spark, _strip(fit))


def logit_fit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    _, rows, fit = _fit(spark, data_dir)
    return L.fit_stats(rows, fit)


def _directions(rows: DataFrame, card: Card) -> dict[str, int | None]:
    d = SEL.univariate_direction(rows, {f"woe_{n}": f"woe_{n}" for n in card.names}).collect()
    return {r["characteristic"]: r["direction"] for r in d}


def sign_check(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    card, rows, fit = _fit(spark, data_dir)
    dirs = _directions(rows, card)
    flags = L.sign_flags(fit, dirs, alpha)
    out = [(f[4:], fit.coefficients[f], dirs.get(f), flags[f][0], flags[f][1]) for f in fit.features]
    return spark.createDataFrame(
        out, "feature string, coefficient double, direction int, sign_flip boolean, insignificant boolean"
    )


def fit_logistic_champion(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                          alpha: float = 0.05) -> DataFrame:
    """Whole job: gated fit, coefficient table saved, PD per account written by split."""
    out = job_dir(spark, "champion", output_dir)
    card = load_card(spark, data_dir)
    rows = _woe_rows(spark, data_dir, card).cache()
    fit, flags = L.gated_fit(rows, [f"woe_{n}" for n in card.names], _directions(rows, card), alpha)
    terms = [(t, c, se, p, None if t == "intercept" else flags[t][0], None if t == "intercept" else flags[t][1])
             for t, c, se, p in fit.terms()]
    table = spark.createDataFrame(
        [(t[4:] if t.startswith("woe_") else t, *rest) for t, *rest in terms],
        "term string, coefficient double, std_error double, p_value double, sign_flip boolean, insignificant boolean",
    )
    table.write.parquet(os.path.join(out, "coefficients"))
    all_rows = loaders.scored(spark, data_dir, card, keep=["id", "split", "target"])
    eta = fit.linear_predictor()
    all_rows.select("id", "split", "target", (F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))).alias("pd")) \
        .write.partitionBy("split").parquet(os.path.join(out, "predictions"))
    return spark.read.parquet(os.path.join(out, "coefficients"))


def _oot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaders.scored(spark, data_dir, keep=["id", "split", "target", "sub_grade"]).filter(
        F.col("split") == "oot").select("target", "pd", "model_score")


def intercept_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    oot = _oot_scores(spark, data_dir).cache()
    return shift_row(spark, oot)


def shift_row(spark: SparkSession, oot: DataFrame) -> DataFrame:
    shift, hit, rate = C.fit_intercept_shift(oot)
    means = oot.agg(F.avg("pd").alias("b"), F.avg(C.calibrated(F.col("pd"), shift)).alias("a")).collect()[0]
    return spark.createDataFrame(
        [(float(shift), bool(hit), rate, float(means["b"]), float(means["a"]))],
        "shift double, bracket_hit boolean, bad_rate double, mean_pd_before double, mean_pd_after double",
    )


def recalibration(oot: DataFrame, shift: float) -> tuple[DataFrame, DataFrame]:
    """Calibration before and after a shift: the report, and the curves by decile of PD."""
    staged = oot.select(
        "target",
        F.explode(F.array(
            F.struct(F.lit("before").alias("stage"), F.col("pd").alias("p")),
            F.struct(F.lit("after").alias("stage"), C.calibrated(F.col("pd"), shift).alias("p")),
        )).alias("x"),
    ).select("target", F.col("x.stage").alias("stage"), F.col("x.p").alias("pd"))
    base = staged.groupBy("stage").agg(F.avg("pd").alias("mean_pd"), F.avg(F.col("target").cast("double")).alias("observed"))
    # A shift of the log-odds keeps the order of accounts, so both stages share one Gini.
    gini = M.auc_gini(oot, [], "pd").collect()[0]["gini"]
    report = base.select(
        "stage", "mean_pd", "observed", (F.col("observed") - F.col("mean_pd")).alias("gap"),
        F.lit(gini).cast("double").alias("gini"),
    )
    curves = M.calibration_table(staged.withColumnRenamed("stage", "split"))
    return report, curves.withColumnRenamed("split", "stage")


def recalibration_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Out-of-time calibration before and after the intercept shift; the curves by
    decile of PD are written as ``calibration_curves``."""
    oot = _oot_scores(spark, data_dir).cache()
    shift, _, _ = C.fit_intercept_shift(oot)
    report, curves = recalibration(oot, shift)
    write_table(curves, job_dir(spark, "recalibration", output_dir), "calibration_curves")
    return report


def lift_over_grade(s: DataFrame) -> DataFrame:
    """Out-of-time Gini of logits on the lender's grade, on the score and on both, from scored accounts."""
    spark = s.sparkSession
    lab = M.dense_rank_of(s.filter(F.col("split").isin("dev", "oot")), "sub_grade", "grade_rank") \
        .select("split", "target", F.col("grade_rank").cast("double").alias("grade_rank"),
                F.col("model_score").cast("double").alias("model_score")).cache()
    dev = lab.filter(F.col("split") == "dev")
    oot = lab.filter(F.col("split") == "oot")
    models = {"grade": ["grade_rank"], "score": ["model_score"], "grade_and_score": ["grade_rank", "model_score"]}
    rows = []
    ginis = {}
    for name, feats in models.items():
        fit = L.fit_logit(dev, feats)
        g = M.auc_gini(oot.select("target", fit.linear_predictor().alias("eta")), [], "eta").collect()[0]["gini"]
        ginis[name] = g
        rows.append((name, g, fit.coefficients.get("grade_rank"), fit.coefficients.get("model_score")))
    out = [(n, g, (g - ginis["grade"]) if g is not None and ginis["grade"] is not None else None, cg, cs)
           for n, g, cg, cs in rows]
    return spark.createDataFrame(
        out, "model string, oot_gini double, lift double, coef_grade double, coef_score double"
    )


def incremental_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return lift_over_grade(loaders.scored(spark, data_dir, keep=["id", "split", "target", "sub_grade"]))


def benchmark_and_calibrate(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Whole job: write the lift and recalibration reports, save the shift with
    the model, and return the shift row."""
    out = job_dir(spark, "calibration", output_dir)
    incremental_lift(spark, data_dir).write.parquet(os.path.join(out, "incremental_lift"))
    oot = _oot_scores(spark, data_dir).cache()
    row = shift_row(spark, oot)
    row.write.parquet(os.path.join(out, "intercept_shift"))
    shift = spark.read.parquet(os.path.join(out, "intercept_shift")).collect()[0]["shift"]
    report, curves = recalibration(oot, shift)
    report.write.parquet(os.path.join(out, "recalibration_report"))
    curves.write.parquet(os.path.join(out, "calibration_curves"))
    card = load_card(spark, data_dir)
    shifted = dataclasses.replace(card, settings=dataclasses.replace(card.settings, intercept_shift=float(shift)))
    save_bundle(spark, shifted, os.path.join(out, "model_bundle"))
    return spark.read.parquet(os.path.join(out, "intercept_shift"))
