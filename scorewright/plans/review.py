"""The scorecard's headline results, by stages that each read what the one before them wrote."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import drift as D
from ..operators import metrics as M
from ..operators import population as pop
from ..operators import reasons as R
from ..sources.stages import Stages
from . import loaders, stages
from .drift import characteristic_psi_of, score_psi_of
from .modelling import lift_over_grade, recalibration, shift_row

METRICS = "metric string, value double"


def write_reports(spark: SparkSession, data_dir: str, folder: str | None = None) -> dict[str, DataFrame]:
    """Write every report of the frozen card that isn't written yet, and read them all.

    The base table is written first, then the scores from it, then the reports from
    the scores. A report that the accounts can't give, for want of rows or of both
    outcomes, is left out and tried again next time."""
    base = stages.base_table(spark, data_dir, folder)
    card, scored = stages.scores(spark, data_dir, folder)
    store = Stages.of(spark, data_dir, stages.EXTRACT + stages.CARD, folder)
    labelled, oot = loaders.labelled(scored), scored.filter(F.col("split") == "oot")
    cutoff, reports = card.settings.cutoff, {}

    def report(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        reports[name] = store.table(name, build)
        return reports[name]

    report("split_profile", lambda: pop.split_profile(base))
    report("performance", lambda: M.performance_table(labelled, ["split"]))
    bands = report("score_bands", lambda: M.score_bands(scored, M.score_band_edges(scored, "dev")))
    report("band_monotonicity", lambda: M.band_monotonicity(bands.filter(F.col("split").isin("dev", "oot"))))
    calibration = report("calibration", lambda: M.calibration_table(labelled))
    report("calibration_gap", lambda: M.calibration_gap(labelled, calibration))

    outcomes = {(r["split"], r["target"]) for r in labelled.select("split", "target").distinct().collect()}
    if outcomes == {(s, y) for s in ("dev", "oot") for y in (0, 1)}:
        report("grade_benchmark", lambda: M.benchmark_gini(labelled))
        report("incremental_lift", lambda: lift_over_grade(scored))
    if any(split == "oot" for split, _ in outcomes):
        shift = report("intercept_shift", lambda: shift_row(spark, oot)).first()["shift"]
        report("recalibration", lambda: recalibration(oot, shift)[0])
        report("calibration_curves", lambda: recalibration(oot, shift)[1])
        report("cutoffs", lambda: R.cutoff_table(oot))
        typical = R.typical_points(oot, card, cutoff)
        report("reason_reference", lambda: R.reason_reference(spark, card, typical))
        declined = oot.filter(F.col("card_score") < cutoff)
        codes = report("reasons", lambda: R.reasons(declined, card, typical, "double"))
        report("reason_frequency", lambda: R.reason_frequency(codes, "mean"))
        report("reason_disclosures", lambda: R.reason_disclosures(codes, card, typical))

    periods = D.with_periods(scored)
    report("score_psi", lambda: score_psi_of(periods, cutoff))
    psi = report("characteristic_psi", lambda: characteristic_psi_of(periods, card))
    report("psi_breaches", lambda: D.psi_breaches(psi))
    return reports


def review_scorecard(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Whole job: thirteen headline results of the frozen card, one row each, rounded to six decimals.

    Stages lie in ``folder``, or in the session's shared folder. A job that was
    stopped, or one that runs again, starts from the stages already written for the
    same input files. A result that can't be computed is NULL."""
    reports = write_reports(spark, data_dir, folder)
    card, _ = stages.scores(spark, data_dir, folder)

    def value(report: str, column, where: str = "split = 'oot'"):
        """One number of a report; a Column aggregates the chosen rows."""
        if report not in reports:
            return None
        column = F.first(column) if isinstance(column, str) else column
        return reports[report].filter(where).agg(column.cast("double")).first()[0]

    values = {
        "oot_accounts": value("split_profile", "accounts"),
        "oot_gini": value("performance", "gini"),
        "oot_ks": value("performance", "ks"),
        "worst_band_bad_rate": value("score_bands", F.min_by("bad_rate", "band")),
        "best_band_bad_rate": value("score_bands", F.max_by("bad_rate", "band")),
        "bands_monotone": value("band_monotonicity", "monotone"),
        "gini_over_grade": value("incremental_lift", "lift", "model = 'grade_and_score'"),
        "gap_before": value("recalibration", "gap", "stage = 'before'"),
        "gap_after": value("recalibration", "gap", "stage = 'after'"),
        "characteristics": float(len(card.characteristics)),
        "attributes": float(sum(len(ch.bins) for ch in card.characteristics)),
        "max_score_psi": value("score_psi", F.max("psi"), "true"),
        "max_characteristic_psi": value("characteristic_psi", F.max("psi"), "true"),
    }
    return spark.createDataFrame([(k, None if v is None else round(v, 6)) for k, v in values.items()], METRICS)
