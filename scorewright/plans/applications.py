"""Application queries: validation, conforming, decisions, raw scoring, model info."""

from __future__ import annotations

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import applications as A
from ..operators import reasons as R
from ..operators.scoring import CardScorer
from ..session import job_dir, table_path
from ..sources.card import Card, load_card
from ..sources.extract import scan_extract
from ..streaming.decide import application_stream, start_decision_stream
from ..streaming.drift import (
    application_bin_counts,
    baseline_bin_counts,
    binned_applications,
    drift_from_counts,
    start_application_drift_stream,
)
from . import loaders
from .reasons import _policy


def _applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "loan_applications"))


def validate_applications(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Check every request; the invalid ones are also written, with their errors, to a reject table."""
    checked = A.validate(_applications(spark, data_dir))
    rejects = checked.filter(~F.col("valid")).select("request_id", "application_id", "received_at", "errors")
    rejects.write.parquet(os.path.join(job_dir(spark, "validate", output_dir), "rejects"))
    return checked.select("request_id", "application_id", "valid", "errors")


def conform_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = A.validate(_applications(spark, data_dir)).filter(F.col("valid"))
    return A.conform(valid).drop("bc_limit_to_income")


def decision_policy(spark: SparkSession, data_dir: str) -> tuple[Card, dict[str, float | None]]:
    """The frozen card and the typical points of declined out-of-time accounts."""
    card, _, _, typical = _policy(spark, data_dir)
    return card, typical


def decide_applications(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Whole batch job: reject invalid requests to a table, decide the rest and
    write the decisions; returns the decisions read back."""
    out = job_dir(spark, "decisions", output_dir)
    card, typical = decision_policy(spark, data_dir)
    apps = _applications(spark, data_dir).persist()
    decisions, rejects = A.decide_requests(apps, card, typical)
    rejects.write.parquet(os.path.join(out, "rejects"))
    decisions.write.parquet(os.path.join(out, "decisions"))
    apps.unpersist()
    return spark.read.parquet(os.path.join(out, "decisions"))


def decide_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Applications decided as a file stream (run to the end of the available
    input), with rejects split off; returns every decision written.

    A later run with the same ``output_dir`` takes up where the last one
    stopped; without it, each run starts anew in a folder of its own."""
    out = output_dir or job_dir(spark, "decision_stream")
    card, typical = decision_policy(spark, data_dir)
    path = table_path(data_dir, "loan_applications")
    schema = spark.read.parquet(path).schema
    query = start_decision_stream(
        spark, application_stream(spark, path, schema), card, typical,
        os.path.join(out, "sink"), os.path.join(out, "checkpoint"),
    )
    query.awaitTermination()
    return spark.read.parquet(os.path.join(out, "sink", "decisions")).drop("batch")


def scoring_pipeline(card: Card) -> Pipeline:
    """Raw loan fields to card score, PD and calibrated PD as one saveable pipeline."""
    return Pipeline(stages=[A.RawConformer(), CardScorer.of(card, with_shift=True)])


def score_raw(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every account of the extract (no population filter), scored through a
    pipeline model that is saved and loaded back before use."""
    card = load_card(spark, data_dir)
    extract = scan_extract(spark, table_path(data_dir, "loan_extract")).dropDuplicates(["id"])
    model = scoring_pipeline(card).fit(extract.limit(0))
    path = os.path.join(job_dir(spark, "scoring_model", output_dir), "model")
    model.save(path)
    loaded = PipelineModel.load(path)
    inputs = extract.select(
        "id", "issue_d", "earliest_cr_line", "emp_length", "revol_util", "home_ownership", "loan_amnt",
        "annual_inc", "dti", "fico_range_low", "fico_range_high", "inq_last_6mths", "open_acc", "revol_bal",
        "total_acc", "total_bc_limit", "avg_cur_bal", "percent_bc_gt_75", "mo_sin_rcnt_tl", "mo_sin_old_rev_tl_op",
    )
    return loaded.transform(inputs).select("id", "card_score", "pd", "calibrated_pd")


def model_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deployed card described per characteristic, with its scaling and policy."""
    card, typical = decision_policy(spark, data_dir)
    s = card.settings
    best, worst = R.max_points(card), R.min_points(card)
    rows = [
        (ch.name, ch.position, len(ch.bins), worst[ch.name], best[ch.name], typical[ch.name], ch.reason_text,
         s.factor, s.offset, s.cutoff, s.intercept_shift, s.model_version)
        for ch in card.characteristics
    ]
    return spark.createDataFrame(
        rows,
        "characteristic string, position int, n_attributes int, min_points int, max_points int, "
        "typical_points double, reason_text string, factor double, offset double, cutoff int, "
        "intercept_shift double, model_version string",
    )


def application_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of incoming applications' card characteristics per submission month
    against development accounts (batch form of the application drift stream)."""
    card = load_card(spark, data_dir)
    counts = application_bin_counts(binned_applications(_applications(spark, data_dir), card), card)
    base = baseline_bin_counts(loaders.features(spark, data_dir), card)
    return drift_from_counts(counts, base)


def application_drift_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The same drift table, with applications taken in as a file stream (run to
    the end of the available input).

    A later run with the same ``output_dir`` adds the files that came since;
    without it, each run starts anew in a folder of its own."""
    out = output_dir or job_dir(spark, "drift_stream")
    card = load_card(spark, data_dir)
    path = table_path(data_dir, "loan_applications")
    source = application_stream(spark, path, spark.read.parquet(path).schema)
    sink = os.path.join(out, "binned")
    start_application_drift_stream(source, card, sink, os.path.join(out, "checkpoint")).awaitTermination()
    counts = application_bin_counts(spark.read.parquet(sink), card)
    return drift_from_counts(counts, baseline_bin_counts(loaders.features(spark, data_dir), card))


# Reference SQL (DuckDB) stating what each query above returns.
def _fail_sql(name: str, lo: float | None, hi: float | None) -> str:
    conds = [f"{name} IS NULL", f"isnan({name})"]
    if name == "loan_amnt":
        conds.append("NOT (loan_amnt > 0)")
    if lo is not None:
        conds.append(f"{name} < {lo}")
    if hi is not None:
        conds.append(f"{name} > {hi}")
    return f"CASE WHEN {' OR '.join(conds)} THEN '{name}' END"


_CHECKS = ",\n    ".join(
    [_fail_sql(n, lo, hi) for n, lo, hi in A.RANGE_RULES]
    + ["CASE WHEN NOT coalesce(home_ownership IN ('MORTGAGE', 'RENT', 'OWN', 'OTHER', 'NONE', 'ANY'), false) "
       "THEN 'home_ownership' END"]
)

_CHECKED = f"""
WITH checked AS (
  SELECT *, list_filter([
    {_CHECKS}
  ], lambda x: x IS NOT NULL) AS errs
  FROM loan_applications
)"""

VALIDATE_APPLICATIONS_SQL = _CHECKED + """
SELECT request_id, application_id, len(errs) = 0 AS valid, errs AS errors FROM checked"""

CONFORM_APPLICATIONS_SQL = _CHECKED + f"""
SELECT request_id, coalesce({loaders._month_sql('issue_d')}, DATE '2015-06-01') AS issue_date,
  (fico_range_low + fico_range_high) / 2.0 AS fico, annual_inc, total_bc_limit, avg_cur_bal,
  dti + {loaders._safe_sql('loan_amnt / 36.0', 'annual_inc / 12.0')} * 100.0 AS dti_with_loan,
  {loaders._safe_sql('loan_amnt', 'annual_inc')} AS loan_to_income, home_ownership, percent_bc_gt_75,
  mo_sin_rcnt_tl, mo_sin_old_rev_tl_op, {loaders._safe_sql('inq_last_6mths', 'total_acc + 1')} AS inq_intensity
FROM checked WHERE len(errs) = 0"""
