"""Declared schema of the raw loan extract and the roles of its columns.

The extract is exported as text-heavy rows; only the allow-listed columns below
may enter the pipeline. The list doubles as a leakage guard: post-issue payment
fields and free text never pass the scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Keys and text fields that are parsed later.
KEY_COLUMNS = ["id", "issue_d", "loan_status"]
TEXT_COLUMNS = ["term", "emp_length", "earliest_cr_line", "revol_util"]

# Categorical application codes.
CATEGORICAL_COLUMNS = [
    "home_ownership",
    "verification_status",
    "purpose",
    "addr_state",
    "initial_list_status",
    "application_type",
]

# Numeric application and bureau fields.
NUMERIC_COLUMNS = [
    "loan_amnt",
    "annual_inc",
    "dti",
    "delinq_2yrs",
    "fico_range_low",
    "fico_range_high",
    "inq_last_6mths",
    "mths_since_last_delinq",
    "mths_since_last_record",
    "open_acc",
    "pub_rec",
    "revol_bal",
    "total_acc",
    "acc_now_delinq",
    "tot_coll_amt",
    "tot_cur_bal",
    "mort_acc",
    "pub_rec_bankruptcies",
    "collections_12_mths_ex_med",
    "mo_sin_old_rev_tl_op",
    "mo_sin_rcnt_tl",
    "num_actv_bc_tl",
    "num_tl_90g_dpd_24m",
    "pct_tl_nvr_dlq",
    "percent_bc_gt_75",
    "total_bc_limit",
    "avg_cur_bal",
]

# The lender's own pricing: a benchmark, never a model input.
BENCHMARK_COLUMNS = ["grade", "sub_grade", "int_rate"]

ALLOWED_COLUMNS = (
    KEY_COLUMNS + TEXT_COLUMNS + CATEGORICAL_COLUMNS + NUMERIC_COLUMNS + BENCHMARK_COLUMNS
)

_DOUBLE = set(NUMERIC_COLUMNS) | {"int_rate"}

EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField(name, T.DoubleType() if name in _DOUBLE else T.StringType(), True)
        for name in ALLOWED_COLUMNS
    ]
)

# Derived features produced row by row from raw fields.
DERIVED_FEATURES = [
    "fico",
    "credit_hist_months",
    "emp_length_num",
    "revol_util_num",
    "loan_to_income",
    "dti_with_loan",
    "bc_limit_to_income",
    "bal_to_bc_limit",
    "acct_velocity",
    "inq_intensity",
]

# Raw inputs consumed by derivation and therefore not candidates themselves.
CONSUMED_BY_DERIVATION = ["fico_range_low", "fico_range_high", "earliest_cr_line", "emp_length", "revol_util"]

# Numeric candidate features for binning: raw numeric fields (except those a
# derived feature replaces) plus the derived features.
NUMERIC_CANDIDATES = [c for c in NUMERIC_COLUMNS if c not in CONSUMED_BY_DERIVATION] + DERIVED_FEATURES

# Statuses of resolved accounts.
BAD_STATUSES = ["Charged Off", "Default"]
GOOD_STATUSES = ["Fully Paid"]
OLD_POLICY_PREFIX = "Does not meet the credit policy"
