"""Jobs that watch the card in use: performance per quarter, outcomes per attribute, decisions per month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import applications as A
from ..operators import outcomes as O
from ..operators.scoring import score
from ..session import job_dir, table_path
from ..sources.reports import write_table
from . import loaders, stages


def outcome_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card attribute and issue quarter, observed against predicted bad rate.

    Shows a changed link between characteristic and outcome, which a comparison of
    distributions can't see."""
    card, scored = stages.scores(spark, data_dir)
    return O.outcome_drift(stages.labelled_quarters(scored), card)


def monitor_performance(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Whole job: the card's ranking and calibration per issue quarter, written as
    ``quarterly_performance``, and ``outcome_drift`` beside it."""
    out = job_dir(spark, "performance_monitor", output_dir)
    card, scored = stages.scores(spark, data_dir)
    rows = stages.labelled_quarters(scored).select(
        "period", "target", "pd", "model_score", *[f"bin_{n}" for n in card.names]).cache()
    write_table(O.outcome_drift(rows, card), out, "outcome_drift")
    report = write_table(O.quarterly_performance(rows), out, "quarterly_performance")
    rows.unpersist()
    return spark.read.parquet(report)


def monitor_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole job: per month of submission, requests received, repeated, rejected, approved and
    declined, and how far the approval rate has moved from the development accounts'."""
    card, scored = stages.scores(spark, data_dir)
    cutoff = card.settings.cutoff
    approved = (F.col("card_score") >= cutoff).cast("double")
    dev_rate = scored.filter(F.col("split") == "dev").agg(F.avg(approved)).first()[0]
    checked = A.validate(spark.read.parquet(table_path(data_dir, "loan_applications")))
    scores = score(A.conform(checked.filter("valid")), card, keep=["request_id"], with_detail=False)
    return O.monthly_decisions(checked, scores, cutoff, dev_rate)


# Reference SQL (DuckDB) stating what outcome_drift returns.
_QUARTERS = "WITH " + loaders.SCORED_CTE + """,
lab AS (
  SELECT *, concat(year(vintage), 'Q', quarter(vintage)) AS period FROM scored WHERE split IN ('dev', 'oot')
)"""

OUTCOME_DRIFT_SQL = _QUARTERS + """,
cells AS (
  SELECT b.characteristic, CAST(b.attribute AS INTEGER) AS attribute, period, count(*) AS n, CAST(sum(target) AS BIGINT) AS bads,
    sum(pd) AS expected, sum(pd * (1 - pd)) AS variance
  FROM lab JOIN binned b USING (id) GROUP BY ALL
),
quarters AS (SELECT period, avg(target - pd) AS gap FROM lab GROUP BY period)
SELECT characteristic, attribute, period, n, bads, bads / n AS bad_rate, expected / n AS mean_pd, (bads - expected) / n AS gap,
  (bads - expected) / n - q.gap AS excess, (bads - expected) / sqrt(variance) AS z
FROM cells JOIN quarters q USING (period)"""
