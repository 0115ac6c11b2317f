"""Feature derivation, against values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from scorewright.functions.features import derived_feature_columns

FIELDS = {
    "issue_date": "date", "earliest_cr_line": "string", "emp_length": "string", "revol_util": "string",
    "fico_range_low": "double", "fico_range_high": "double", "annual_inc": "double", "loan_amnt": "double", "dti": "double",
    "total_bc_limit": "double", "revol_bal": "double", "open_acc": "double", "total_acc": "double", "inq_last_6mths": "double",
}


def features(spark, *rows: dict) -> list[dict]:
    """Features of rows that hold only the named fields; all others are null."""
    table = spark.createDataFrame([tuple(r.get(f) for f in FIELDS) for r in rows], ", ".join(f"{k} {v}" for k, v in FIELDS.items()))
    return [r.asDict() for r in table.select(*[c.alias(n) for n, c in derived_feature_columns().items()]).collect()]


def test_a_row_without_fields_has_no_features(spark):
    assert set(features(spark, {})[0].values()) == {None}


def test_ratios_share_their_income(spark):
    (row,) = features(spark, {"annual_inc": 36_000.0, "loan_amnt": 5_400.0, "dti": 7.5, "total_bc_limit": 9_000.0, "revol_bal": 2_250.0})
    # The instalment is 150 a month out of an income of 3,000, so it adds five points.
    assert row["dti_with_loan"] == pytest.approx(12.5)
    assert (row["loan_to_income"], row["bc_limit_to_income"], row["bal_to_bc_limit"]) == pytest.approx((0.15, 0.25, 0.25))


@pytest.mark.parametrize("field, lost", [("annual_inc", {"loan_to_income", "dti_with_loan", "bc_limit_to_income"}), ("total_bc_limit", {"bal_to_bc_limit"})])
def test_a_zero_denominator_loses_only_its_ratios(spark, field, lost):
    full = {"annual_inc": 80.0, "loan_amnt": 1.0, "dti": 1.0, "total_bc_limit": 4.0, "revol_bal": 1.0}
    before, after = features(spark, full, {**full, field: 0.0})
    assert {name for name in before if before[name] is not None and after[name] is None} == lost


def test_history_is_in_rounded_months(spark):
    opened = ["Jan-2014", "Feb-14", "Mar-72", "unknown"]
    rows = features(spark, *[{"issue_date": dt.date(2014, 3, 1), "earliest_cr_line": x, "open_acc": 6.0} for x in opened])
    # 59, 28 and 15,340 days; a two-digit year after the issue year lies in the 1900s.
    assert [r["credit_hist_months"] for r in rows] == [2, 1, 504, None]
    assert rows[0]["acct_velocity"] == pytest.approx(36.0) and rows[3]["acct_velocity"] is None


def test_texts_become_numbers_or_null(spark):
    years = {"< 1 year": 0, "1 year": 1, "7 years": 7, "10+ years": 10, "7 year": None, "1 years": 1, "n/a": None, "": None}
    assert [r["emp_length_num"] for r in features(spark, *[{"emp_length": x} for x in years])] == list(years.values())
    shares = {"63.25%": 63.25, "8": 8.0, "131%": 131.0, "%": None, "high": None}
    assert [r["revol_util_num"] for r in features(spark, *[{"revol_util": x} for x in shares])] == list(shares.values())


def test_inquiries_count_one_account_more_than_held(spark):
    rows = features(spark, *[{"inq_last_6mths": 2.0, "total_acc": n} for n in (0.0, 1.0, 7.0)])
    assert [r["inq_intensity"] for r in rows] == [2.0, 1.0, 0.25]
