"""Population queries and the base-table job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import parse_month
from ..operators import population as pop
from ..session import job_dir
from . import loaders


def scan_loan_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow-listed, typed account rows of the extract (repeats kept)."""
    return loaders.extract(spark, data_dir).select("id", "issue_d", "loan_status", "loan_amnt", "annual_inc")


def normalize_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed issue month, vintage and trimmed term of every account row."""
    ex = loaders.extract(spark, data_dir).select("id", "issue_d", "term")
    issue = parse_month(F.col("issue_d"))
    return ex.select(
        "id",
        "issue_d",
        issue.alias("issue_date"),
        issue.alias("vintage"),
        F.trim("term").alias("term"),
        issue.isNotNull().alias("issue_ok"),
    )


def population_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows passing the credit-policy and term rules."""
    ex = loaders.extract(spark, data_dir).select("id", "loan_status", "term")
    return pop.population_filter(ex).select("id", "loan_status", F.trim("term").alias("term"))


def label_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved rows of the filtered population with their 0/1 target."""
    ex = loaders.extract(spark, data_dir).select("id", "loan_status", "term")
    return pop.label_target(pop.population_filter(ex)).select("id", "loan_status", "target")


def vintage_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows assigned to the dev or oot window."""
    ex = loaders.extract(spark, data_dir).select("id", "issue_d", "loan_status", "term")
    labelled = pop.label_target(pop.population_filter(ex)).withColumn("vintage", parse_month(F.col("issue_d")))
    return pop.vintage_split(labelled).select("id", "vintage", "target", "split")


def monitoring_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the monitoring window, any status, unlabelled."""
    ex = loaders.extract(spark, data_dir).select("id", "issue_d", "loan_status", "term")
    rows = pop.population_filter(ex).withColumn("vintage", parse_month(F.col("issue_d")))
    return pop.monitoring_population(rows).select("id", "vintage", "split", "target")


def exclusion_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    return pop.exclusion_waterfall(loaders.extract(spark, data_dir))


def vintage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return pop.vintage_profile(loaders.base(spark, data_dir).select("vintage", "split", "target"))


def split_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return pop.split_profile(loaders.base(spark, data_dir).select("split", "target"))


def survivorship_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return pop.survivorship_check(loaders.base(spark, data_dir).select("split", "loan_status"))


def stratified_split(spark: SparkSession, data_dir: str, train_share: float = 0.70, salt: int = 16) -> DataFrame:
    """Dev accounts split into train and test by a salted id hash."""
    dev = loaders.base(spark, data_dir).filter(F.col("split") == "dev").select("id", "target")
    return pop.stratified_split(dev, train_share, salt).select("id", F.col("part").alias("split"))


def validation_split(spark: SparkSession, data_dir: str, val_share: float = 0.15, salt: int = 17) -> DataFrame:
    """Train accounts split into train_fit and val by a second salted hash."""
    dev = loaders.base(spark, data_dir).filter(F.col("split") == "dev").select("id", "target")
    train = pop.stratified_split(dev).filter(F.col("part") == "train").drop("part")
    return pop.validation_split(train, val_share, salt).select("id", F.col("part").alias("split"))


def derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derived features of every base-table account."""
    return loaders.features(spark, data_dir).select(
        "id", "fico", "credit_hist_months", "emp_length_num", "revol_util_num", "loan_to_income",
        "dti_with_loan", "bc_limit_to_income", "bal_to_bc_limit", "acct_velocity", "inq_intensity",
    )


def build_base_table(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Whole job: write the base table partitioned by split and the exclusion
    waterfall, then return the written table's key columns.

    Reading the written table back cuts the lineage, so later stages start from
    storage rather than recomputing the scan and de-duplication.
    """
    out = job_dir(spark, "base_table", output_dir)
    base = loaders.base(spark, data_dir)
    base.write.mode("overwrite").partitionBy("split").parquet(os.path.join(out, "base_table"))
    pop.exclusion_waterfall(loaders.extract(spark, data_dir)).write.mode("overwrite").parquet(
        os.path.join(out, "exclusion_waterfall")
    )
    written = spark.read.parquet(os.path.join(out, "base_table"))
    return written.select("id", "vintage", "split", "target", "term")


# Reference SQL (DuckDB) stating what each query above returns.
_ACC = "WITH " + loaders.ACCOUNTS_CTE
_POLICY_OK = ("NOT coalesce(starts_with(loan_status, 'Does not meet the credit policy'), false) "
              "AND coalesce(trim(term) = '36 months', false)")

SCAN_LOAN_EXTRACT_SQL = """
SELECT id, issue_d, loan_status, loan_amnt, annual_inc FROM loan_extract WHERE regexp_full_match(id, '[0-9]+')"""

NORMALIZE_LOANS_SQL = _ACC + """
SELECT id, issue_d, issue_date, issue_date AS vintage, trim(term) AS term, issue_date IS NOT NULL AS issue_ok
FROM accounts"""

POPULATION_FILTER_SQL = _ACC + f"""
SELECT id, loan_status, trim(term) AS term FROM accounts WHERE {_POLICY_OK}"""

LABEL_TARGET_SQL = _ACC + f"""
SELECT id, loan_status, CAST(CASE WHEN loan_status = 'Fully Paid' THEN 0 ELSE 1 END AS INTEGER) AS target
FROM accounts WHERE {_POLICY_OK} AND loan_status IN ('Charged Off', 'Default', 'Fully Paid')"""

VINTAGE_SPLIT_SQL = _ACC + f"""
SELECT id, issue_date AS vintage, CAST(CASE WHEN loan_status = 'Fully Paid' THEN 0 ELSE 1 END AS INTEGER) AS target,
  CASE WHEN issue_date BETWEEN DATE '2013-01-01' AND DATE '2014-12-01' THEN 'dev' ELSE 'oot' END AS split
FROM accounts WHERE {_POLICY_OK} AND loan_status IN ('Charged Off', 'Default', 'Fully Paid')
  AND issue_date BETWEEN DATE '2013-01-01' AND DATE '2015-12-01'"""

MONITORING_POPULATION_SQL = _ACC + f"""
SELECT id, issue_date AS vintage, 'monitor' AS split, CAST(NULL AS INTEGER) AS target
FROM accounts WHERE {_POLICY_OK} AND issue_date BETWEEN DATE '2016-01-01' AND DATE '2017-12-01'"""

EXCLUSION_WATERFALL_SQL = "WITH " + loaders.BASE_CTE.replace("\nbase AS (", "\nunused AS (") + """,
first_fail AS (
  SELECT DISTINCT id, CASE
    WHEN issue_date IS NULL THEN 1
    WHEN coalesce(starts_with(loan_status, 'Does not meet the credit policy'), false) THEN 2
    WHEN NOT coalesce(trim(term) = '36 months', false) THEN 3
    WHEN split IS NULL THEN 4 ELSE 5 END AS fail
  FROM windowed
),
counts AS (SELECT fail, count(*) AS n FROM first_fail GROUP BY fail),
rules AS (SELECT * FROM (VALUES (1, 'issue_date'), (2, 'credit_policy'), (3, 'term'), (4, 'window')) t(step, rule))
SELECT CAST(step AS INTEGER) AS step, rule, CAST(coalesce(c.n, 0) AS BIGINT) AS removed,
  CAST((SELECT coalesce(sum(n), 0) FROM counts WHERE fail > step) AS BIGINT) AS remaining
FROM rules LEFT JOIN counts c ON c.fail = rules.step"""

_BASE = "WITH " + loaders.BASE_CTE

BUILD_BASE_TABLE_SQL = _BASE + """
SELECT id, vintage, split, target, term FROM base"""

VINTAGE_PROFILE_SQL = _BASE + """
SELECT vintage, count(*) AS accounts, CAST(coalesce(sum(target), 0) AS BIGINT) AS bads, avg(target) AS bad_rate
FROM base WHERE split IN ('dev', 'oot') GROUP BY vintage"""

SPLIT_PROFILE_SQL = _BASE + """
SELECT split, count(*) AS accounts, CAST(coalesce(sum(target), 0) AS BIGINT) AS bads, avg(target) AS bad_rate
FROM base GROUP BY split"""

SURVIVORSHIP_CHECK_SQL = _BASE + """
SELECT split, count(*) AS accounts,
  count(*) FILTER (WHERE loan_status IN ('Charged Off', 'Default', 'Fully Paid')) AS resolved,
  avg(CASE WHEN loan_status IN ('Charged Off', 'Default') THEN 1.0 WHEN loan_status = 'Fully Paid' THEN 0.0 END)
    AS apparent_bad_rate
FROM base GROUP BY split"""

DERIVE_FEATURES_SQL = "WITH " + loaders.FEATURES_CTE + """
SELECT id, fico, credit_hist_months, emp_length_num, revol_util_num, loan_to_income, dti_with_loan,
  bc_limit_to_income, bal_to_bc_limit, acct_velocity, inq_intensity
FROM feats"""
