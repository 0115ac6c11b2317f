"""Shared first stages of every job: scan, base table, features and scores.

Each function returns a lazy DataFrame; callers add their own projection and
Catalyst prunes the scan to the columns they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.features import derived_feature_columns
from ..operators.population import DEFAULT_WINDOWS, Windows, base_table
from ..operators.scoring import score
from ..session import table_path
from ..sources.card import Card, load_card
from ..sources.extract import scan_extract


def extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account rows of the raw extract, allow-listed and typed, repeats kept."""
    return scan_extract(spark, table_path(data_dir, "loan_extract"))


def base(spark: SparkSession, data_dir: str, windows: Windows = DEFAULT_WINDOWS, whole_rows: bool = False) -> DataFrame:
    """The base table: one row per account of dev, oot and monitor.

    ``whole_rows`` removes only rows that are equal throughout (see ``base_table``)."""
    return base_table(extract(spark, data_dir), windows, whole_rows)


def with_features(df: DataFrame) -> DataFrame:
    """Append the derived features to rows that carry raw fields and ``issue_date``."""
    feats = derived_feature_columns("issue_date")
    return df.select("*", *[c.alias(n) for n, c in feats.items()])


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base table rows with all derived features."""
    return with_features(base(spark, data_dir))


SCORED_KEEP = ["id", "split", "target", "vintage", "sub_grade", "loan_status"]


def scored(spark: SparkSession, data_dir: str, card: Card | None = None, keep: list[str] | None = None,
           shift: float | None = None) -> DataFrame:
    """Every base-table account scored with the card (the frozen one by default)."""
    card = card or load_card(spark, data_dir)
    return score(features(spark, data_dir), card, keep=keep or SCORED_KEEP, shift=shift)


def labelled(df: DataFrame) -> DataFrame:
    return df.filter(F.col("split").isin("dev", "oot"))


# Reference SQL (DuckDB) for the same stages, used to check the jobs above.
# Tables are visible as views named after the tables. Each constant is a list
# of CTEs to be continued by a query's final SELECT.

_MONTHS = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"


def _month_sql(text: str, reference_year: str | None = None) -> str:
    """DuckDB expression for the first day of a ``Mon-YYYY`` / ``Mon-YY`` month."""
    t = f"trim({text})"
    mon = f"coalesce(list_position({_MONTHS}, lower(substr({t}, 1, 3))), 0)"
    yy = f"CAST(substr({t}, 5) AS INTEGER)"
    if reference_year is None:
        two = f"2000 + {yy}"
    else:
        two = f"CASE WHEN 2000 + {yy} > {reference_year} THEN 1900 + {yy} ELSE 2000 + {yy} END"
    return (
        f"CASE WHEN regexp_full_match({t}, '[A-Za-z]{{3}}-([0-9]{{2}}|[0-9]{{4}})') AND {mon} > 0 "
        f"THEN make_date(CASE WHEN length({t}) = 6 THEN {two} ELSE {yy} END, {mon}, 1) END"
    )


def _safe_sql(num: str, den: str) -> str:
    r = f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL ELSE ({num}) / ({den}) END)"
    return f"(CASE WHEN isfinite({r}) THEN {r} END)"


ACCOUNTS_CTE = f"""
accounts AS (
  SELECT *, {_month_sql('issue_d')} AS issue_date
  FROM loan_extract WHERE regexp_full_match(id, '[0-9]+')
)"""

BASE_CTE = ACCOUNTS_CTE + """,
labelled AS (
  SELECT *,
    CASE WHEN loan_status IN ('Charged Off', 'Default') THEN 1 WHEN loan_status = 'Fully Paid' THEN 0 END AS y
  FROM accounts
),
windowed AS (
  SELECT *,
    CASE WHEN y IS NOT NULL AND issue_date BETWEEN DATE '2013-01-01' AND DATE '2014-12-01' THEN 'dev'
         WHEN y IS NOT NULL AND issue_date BETWEEN DATE '2015-01-01' AND DATE '2015-12-01' THEN 'oot'
         WHEN issue_date BETWEEN DATE '2016-01-01' AND DATE '2017-12-01' THEN 'monitor' END AS split
  FROM labelled
),
base AS (
  SELECT DISTINCT ON (id) * EXCLUDE (term, y), trim(term) AS term, issue_date AS vintage,
    CAST(CASE WHEN split IN ('dev', 'oot') THEN y END AS INTEGER) AS target
  FROM windowed
  WHERE issue_date IS NOT NULL
    AND NOT coalesce(starts_with(loan_status, 'Does not meet the credit policy'), false)
    AND coalesce(trim(term) = '36 months', false)
    AND split IS NOT NULL
  ORDER BY id
)"""

FEATURES_CTE = BASE_CTE + f""",
feats0 AS (
  SELECT *,
    (fico_range_low + fico_range_high) / 2.0 AS fico,
    CAST(round_even(date_diff('day', {_month_sql('earliest_cr_line', 'year(issue_date)')}, issue_date) / 30.44, 0)
         AS INTEGER) AS credit_hist_months,
    CAST(CASE WHEN emp_length = '< 1 year' THEN 0 WHEN emp_length = '10+ years' THEN 10
         WHEN regexp_full_match(emp_length, '[0-9]+ years?') THEN CAST(regexp_extract(emp_length, '^([0-9]+)', 1) AS INTEGER)
         END AS INTEGER) AS emp_length_num,
    CASE WHEN isfinite(TRY_CAST(regexp_replace(revol_util, '%$', '') AS DOUBLE))
         THEN TRY_CAST(regexp_replace(revol_util, '%$', '') AS DOUBLE) END AS revol_util_num,
    {_safe_sql('loan_amnt', 'annual_inc')} AS loan_to_income,
    dti + {_safe_sql('loan_amnt / 36.0', 'annual_inc / 12.0')} * 100.0 AS dti_with_loan,
    {_safe_sql('total_bc_limit', 'annual_inc')} AS bc_limit_to_income,
    {_safe_sql('revol_bal', 'total_bc_limit')} AS bal_to_bc_limit,
    {_safe_sql('inq_last_6mths', 'total_acc + 1')} AS inq_intensity
  FROM base
),
feats AS (
  SELECT *, {_safe_sql('open_acc', 'credit_hist_months / 12.0')} AS acct_velocity FROM feats0
)"""

_CARD_NUMERIC = ["fico", "annual_inc", "total_bc_limit", "avg_cur_bal", "dti_with_loan", "loan_to_income",
                 "percent_bc_gt_75", "mo_sin_rcnt_tl", "mo_sin_old_rev_tl_op", "inq_intensity"]

SCORED_CTE = FEATURES_CTE + """,
acct_chars AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT id, '{c}' AS characteristic, CAST({c} AS DOUBLE) AS xn, CAST(NULL AS VARCHAR) AS xc FROM feats"
    for c in _CARD_NUMERIC
) + """
  UNION ALL
  SELECT id, 'home_ownership', CAST(NULL AS DOUBLE), home_ownership FROM feats
),
scaling AS (
  SELECT intercept, intercept_shift, cutoff, pdo / ln(2) AS factor,
    base_points - pdo / ln(2) * ln(base_odds) AS "offset",
    (SELECT count(*) FROM card_characteristics) AS n_chars
  FROM card_settings
),
binned AS (
  -- Overlapping bins resolve to the lowest matching attribute, as in the CASE the jobs compile.
  SELECT a.id, a.characteristic, coalesce(min(b.attribute), -1) AS attribute,
    coalesce(arg_min(b.woe, b.attribute), 0.0) AS woe
  FROM acct_chars a LEFT JOIN (SELECT DISTINCT ON (characteristic, attribute) * FROM card_bins) b
    ON b.characteristic = a.characteristic AND (
    (b.is_missing AND a.xn IS NULL AND a.xc IS NULL)
    OR (NOT b.is_missing AND b.categories IS NULL AND a.xn IS NOT NULL
        AND (b.lower IS NULL OR a.xn >= b.lower) AND (b.upper IS NULL OR a.xn < b.upper))
    OR (NOT b.is_missing AND b.categories IS NOT NULL AND list_contains(b.categories, a.xc)))
  GROUP BY a.id, a.characteristic
),
pointed AS (
  SELECT bn.*, c.position, c.coefficient,
    -(c.coefficient * bn.woe + s.intercept / s.n_chars) * s.factor + s."offset" / s.n_chars AS points_raw,
    CAST(round_even(-(c.coefficient * bn.woe + s.intercept / s.n_chars) * s.factor + s."offset" / s.n_chars, 0)
         AS INTEGER) AS points
  FROM binned bn JOIN card_characteristics c USING (characteristic) CROSS JOIN scaling s
),
scored AS (
  SELECT f.id, f.split, f.target, f.vintage, f.sub_grade, f.loan_status,
    round_even(1.0 / (1.0 + exp(-(s.intercept + p.lin))), 12) AS pd,
    CAST(round_even(p.raw, 0) AS INTEGER) AS model_score,
    CAST(p.card AS INTEGER) AS card_score
  FROM feats f JOIN (
    SELECT id, sum(coefficient * woe) AS lin, sum(points_raw) AS raw, sum(points) AS card FROM pointed GROUP BY id
  ) p USING (id) CROSS JOIN scaling s
)"""
