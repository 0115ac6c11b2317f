"""Binning, selection and end-to-end card fitting from the raw extract."""

from __future__ import annotations

import os

from pyspark import keyword_only
from pyspark.ml import Estimator
from pyspark.ml.param.shared import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import binning as B
from ..operators import logit as L
from ..operators import selection as SEL
from ..operators import woe as W
from ..operators.population import hash_unit, stratified_split
from ..operators.scoring import CardScorer, points_table, score
from ..schema import CATEGORICAL_COLUMNS, CONSUMED_BY_DERIVATION, NUMERIC_CANDIDATES, NUMERIC_COLUMNS
from ..session import job_dir
from ..sources.card import Card, Characteristic, Settings
from . import loaders

# Each derived ratio and the raw field it refines.
RATIO_COMPARATORS = [
    ("loan_to_income", "loan_amnt"),
    ("dti_with_loan", "dti"),
    ("bc_limit_to_income", "total_bc_limit"),
    ("bal_to_bc_limit", "revol_bal"),
    ("acct_velocity", "open_acc"),
    ("inq_intensity", "inq_last_6mths"),
]


def _dev(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaders.features(spark, data_dir).filter(F.col("split") == "dev")


def _train(features: DataFrame, salt: int = 16) -> DataFrame:
    dev = features.filter(F.col("split") == "dev")
    return stratified_split(dev, 0.70, salt).filter(F.col("part") == "train").drop("part")


def prebin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-bins of every numeric field, raw and derived, on the dev rows."""
    fields = [*NUMERIC_CANDIDATES, *(c for c in NUMERIC_COLUMNS if c in CONSUMED_BY_DERIVATION)]
    return B.prebin_counts(_dev(spark, data_dir).select("target", *fields).cache(), fields)


def monotonic_binning(spark: SparkSession, data_dir: str) -> DataFrame:
    dev = _dev(spark, data_dir).select("target", *NUMERIC_CANDIDATES).cache()
    return B.monotonic_binning(B.prebin_counts(dev, NUMERIC_CANDIDATES))


def categorical_binning(spark: SparkSession, data_dir: str) -> DataFrame:
    dev = _dev(spark, data_dir).select("target", *CATEGORICAL_COLUMNS)
    return B.categorical_binning(B.category_counts(dev, CATEGORICAL_COLUMNS))


def fit_bins(train: DataFrame, numeric: list[str], categorical: list[str]) -> list:
    """Fitted bins of all candidates as rows (a few per feature)."""
    train = train.select("target", *numeric, *categorical).cache()
    rows = []
    if numeric:
        rows += B.monotonic_binning(B.prebin_counts(train, numeric)).collect()
    if categorical:
        rows += B.categorical_binning(B.category_counts(train, categorical)).collect()
    train.unpersist()
    return rows


def _iv_of(rows: list) -> dict[str, float]:
    out: dict[str, float] = {}
    for r in rows:
        out[r["feature"]] = out.get(r["feature"], 0.0) + float(r["iv"] or 0.0)
    return out


def _woe_columns(df: DataFrame, card: Card, keep: list[str]) -> DataFrame:
    return score(df, card, keep=keep).select(*keep, *[f"woe_{n}" for n in card.names])


def fit_woe_binning(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Whole job: derive features, split dev into train and test, fit optimal
    bins on train, write the bin table, IV report and WOE tables of every split;
    returns the IV report."""
    out = job_dir(spark, "woe_binning", output_dir)
    feats = loaders.features(spark, data_dir)
    rows = fit_bins(_train(feats), NUMERIC_CANDIDATES, CATEGORICAL_COLUMNS)
    bins = spark.createDataFrame(rows, B.BIN_SCHEMA)
    bins.write.parquet(os.path.join(out, "bins"))
    report = _iv_report(spark, rows)
    report.write.parquet(os.path.join(out, "iv_report"))
    card = B.bins_to_card(rows)
    # Dev rows become train or test by the same id hash as the fit; no join needed.
    part = F.when(hash_unit("id", 16) < F.lit(0.70), "train").otherwise("test")
    labelled = feats.withColumn("split", F.when(F.col("split") == "dev", part).otherwise(F.col("split")))
    _woe_columns(labelled, card, ["id", "split", "target"]).write.partitionBy("split").parquet(
        os.path.join(out, "woe")
    )
    return spark.read.parquet(os.path.join(out, "iv_report"))


def _iv_report(spark: SparkSession, rows: list) -> DataFrame:
    iv = _iv_of(rows)
    nb: dict[str, int] = {}
    for r in rows:
        nb[r["feature"]] = nb.get(r["feature"], 0) + 1
    data = [(f, "categorical" if f in CATEGORICAL_COLUMNS else "numerical", nb[f], iv[f]) for f in iv]
    df = spark.createDataFrame(data, "feature string, kind string, n_bins int, iv double")
    return W.iv_screen(df.withColumnRenamed("feature", "characteristic"), force_keep=[]).join(
        df.withColumnRenamed("feature", "characteristic").select("characteristic", "kind", "n_bins"), "characteristic"
    ).orderBy(F.col("iv").desc())


def select_from_bins(train: DataFrame, rows: list, min_iv: float = 0.02, cut: float = 0.30,
                     vif_limit: float = 5.0) -> list[tuple[str, float, str, int | None]]:
    """IV screen, correlation clusters and VIF pruning on train WOE columns.

    Returns (feature, iv, status, rank) where status is 'selected',
    'dropped_iv', 'dropped_cluster' or 'dropped_vif' and rank orders the
    selected features by IV."""
    iv = _iv_of(rows)
    kept = sorted([f for f, v in iv.items() if v >= min_iv])
    status = {f: "dropped_iv" for f in iv if f not in kept}
    card = B.bins_to_card(rows, order=kept)
    woe = _woe_columns(train, card, ["target"]).cache() if kept else None
    if len(kept) > 1:
        matrix = SEL.spearman_matrix(woe, {f: f"woe_{f}" for f in kept}).collect()
        spark = train.sparkSession
        clusters = SEL.cluster_select(spark, kept, matrix, iv, cut).collect()
        survivors = [r["characteristic"] for r in clusters if r["kept"]]
        for r in clusters:
            if not r["kept"]:
                status[r["characteristic"]] = "dropped_cluster"
    else:
        survivors = kept
    if len(survivors) > 1:
        names, g = SEL.gram_matrix(woe, {f: f"woe_{f}" for f in survivors})
        for f, rnd, _ in SEL.vif_prune(names, g, vif_limit):
            if rnd is not None:
                status[f] = "dropped_vif"
    selected = sorted([f for f in survivors if f not in status], key=lambda f: (-iv[f], f))
    for f in selected:
        status[f] = "selected"
    rank = {f: i + 1 for i, f in enumerate(selected)}
    return [(f, iv[f], status[f], rank.get(f)) for f in sorted(iv, key=lambda f: (-iv[f], f))]


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole selection on fitted bins: ordered feature list with drop reasons."""
    feats = loaders.features(spark, data_dir)
    train = _train(feats).cache()
    rows = fit_bins(train, NUMERIC_CANDIDATES, CATEGORICAL_COLUMNS)
    result = select_from_bins(train, rows)
    return spark.createDataFrame(result, "feature string, iv double, status string, rank int")


def ratio_iv_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """IV of each derived ratio next to the IV of the raw field it refines,
    both from optimal bins fitted on the dev rows."""
    cols = sorted({c for pair in RATIO_COMPARATORS for c in pair})
    dev = _dev(spark, data_dir).select("target", *cols).cache()
    iv = _iv_of(B.monotonic_binning(B.prebin_counts(dev, cols)).collect())
    rows = [(r, iv.get(r, 0.0), c, iv.get(c, 0.0), iv.get(r, 0.0) - iv.get(c, 0.0)) for r, c in RATIO_COMPARATORS]
    return spark.createDataFrame(rows, "ratio string, ratio_iv double, comparator string, comparator_iv double, "
                                       "uplift double")


class ScorecardEstimator(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """From base-table rows with derived features to a fitted points card.

    ``fit`` splits dev into train and test by id hash, fits optimal bins on
    train, selects features (IV, clusters, VIF), fits the gated logit on train
    WOE columns and scales it to points; the result is a :class:`CardScorer`.
    """

    basePoints = Param(Params._dummy(), "basePoints", "score at the base odds", typeConverter=TypeConverters.toInt)
    baseOdds = Param(Params._dummy(), "baseOdds", "good:bad odds at the base score", typeConverter=TypeConverters.toFloat)
    pdo = Param(Params._dummy(), "pdo", "points to double the odds", typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, basePoints: int = 600, baseOdds: float = 50.0, pdo: float = 20.0):
        super().__init__()
        self._setDefault(basePoints=600, baseOdds=50.0, pdo=20.0)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> CardScorer:
        train = _train(dataset).cache()
        rows = fit_bins(train, NUMERIC_CANDIDATES, CATEGORICAL_COLUMNS)
        chosen = [f for f, _, status, _ in select_from_bins(train, rows) if status == "selected"]
        if not chosen:
            raise ValueError("no feature survived selection")
        bins_card = B.bins_to_card(rows, order=chosen)
        woe = _woe_columns(train, bins_card, ["target"]).cache()
        cols = [f"woe_{f}" for f in chosen]
        dirs = {r["characteristic"]: r["direction"]
                for r in SEL.univariate_direction(woe, {c: c for c in cols}).collect()}
        fit, _ = L.gated_fit(woe, cols, dirs)
        final = [c[4:] for c in fit.features]
        settings = Settings(
            model_version="fitted", intercept=fit.intercept, base_points=self.getOrDefault(self.basePoints),
            base_odds=self.getOrDefault(self.baseOdds), pdo=self.getOrDefault(self.pdo), cutoff=0,
            intercept_shift=0.0, band_edges=(),
        )
        chars = tuple(
            Characteristic(name=f, position=i + 1, coefficient=fit.coefficients[f"woe_{f}"], reason_text=None,
                           bins=bins_card.characteristic(f).bins)
            for i, f in enumerate(final)
        )
        return CardScorer.of(Card(chars, settings), with_shift=False)


def fit_scorecard_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fit from raw loans to a points card; returns its points table."""
    model = ScorecardEstimator().fit(loaders.features(spark, data_dir))
    card = model.card
    pos = {ch.name: ch.position for ch in card.characteristics}
    table = points_table(spark, card)
    return table.withColumn("position", F.element_at(
        F.create_map(*[x for n, p in pos.items() for x in (F.lit(n), F.lit(p))]), F.col("characteristic")))

