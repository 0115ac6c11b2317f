"""Row-wise feature derivation as Column expressions.

Every feature depends only on its own row and nothing is imputed: a missing
input or a zero denominator gives a missing feature. All expressions stay in
the JVM and fuse into one projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .dates import parse_month_before

_INF = float("inf")

# Days per month used to turn a credit history in days into months.
DAYS_PER_MONTH = 30.44


def finite(c: Column) -> Column:
    """The value when it is a finite number, else NULL (NaN and +-inf are missing)."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(_INF)), c)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``; NULL when an input is NULL or the result is not finite."""
    return finite(F.try_divide(numerator.cast("double"), denominator.cast("double")))


def fico(low: Column, high: Column) -> Column:
    """Midpoint of the FICO range."""
    return (low + high) / F.lit(2.0)


def credit_hist_months(earliest_cr_line: Column, issue_date: Column) -> Column:
    """Whole months from the first credit line to the issue date, half to even."""
    opened = parse_month_before(earliest_cr_line, issue_date)
    days = F.datediff(issue_date, opened)
    return F.bround(days / F.lit(DAYS_PER_MONTH), 0).cast("int")


def emp_length_num(emp_length: Column) -> Column:
    """Years employed: '< 1 year' is 0, 'N years' is N, '10+ years' is 10; else NULL."""
    years = F.regexp_extract(emp_length, r"^([0-9]+) years$", 1)
    return (
        F.when(emp_length == "< 1 year", F.lit(0))
        .when(emp_length == "1 year", F.lit(1))
        .when(emp_length == "10+ years", F.lit(10))
        .when(years != "", years.cast("int"))
        .cast("int")
    )


def percent_to_double(text: Column) -> Column:
    """``'34.5%'`` or ``'34.5'`` to 34.5; anything unparseable to NULL."""
    return finite(F.regexp_replace(text.cast("string"), "%$", "").try_cast("double"))


def loan_to_income(loan_amnt: Column, annual_inc: Column) -> Column:
    return safe_ratio(loan_amnt, annual_inc)


def dti_with_loan(dti: Column, loan_amnt: Column, annual_inc: Column) -> Column:
    """Debt-to-income after adding a 36-month instalment of the new loan, in percent."""
    return finite(dti + safe_ratio(loan_amnt / F.lit(36.0), annual_inc / F.lit(12.0)) * F.lit(100.0))


def bc_limit_to_income(total_bc_limit: Column, annual_inc: Column) -> Column:
    return safe_ratio(total_bc_limit, annual_inc)


def bal_to_bc_limit(revol_bal: Column, total_bc_limit: Column) -> Column:
    return safe_ratio(revol_bal, total_bc_limit)


def acct_velocity(open_acc: Column, history_months: Column) -> Column:
    """Open accounts per year of credit history."""
    return safe_ratio(open_acc, history_months / F.lit(12.0))


def inq_intensity(inq_last_6mths: Column, total_acc: Column) -> Column:
    """Recent inquiries per account held (plus one)."""
    return safe_ratio(inq_last_6mths, total_acc + F.lit(1.0))


def derived_feature_columns(issue_date: Column | str = "issue_date") -> dict[str, Column]:
    """All derived features as named Column expressions over the raw fields."""
    issue = F.col(issue_date) if isinstance(issue_date, str) else issue_date
    hist = credit_hist_months(F.col("earliest_cr_line"), issue)
    return {
        "fico": fico(F.col("fico_range_low"), F.col("fico_range_high")),
        "credit_hist_months": hist,
        "emp_length_num": emp_length_num(F.col("emp_length")),
        "revol_util_num": percent_to_double(F.col("revol_util")),
        "loan_to_income": loan_to_income(F.col("loan_amnt"), F.col("annual_inc")),
        "dti_with_loan": dti_with_loan(F.col("dti"), F.col("loan_amnt"), F.col("annual_inc")),
        "bc_limit_to_income": bc_limit_to_income(F.col("total_bc_limit"), F.col("annual_inc")),
        "bal_to_bc_limit": bal_to_bc_limit(F.col("revol_bal"), F.col("total_bc_limit")),
        "acct_velocity": acct_velocity(F.col("open_acc"), hist),
        "inq_intensity": inq_intensity(F.col("inq_last_6mths"), F.col("total_acc")),
    }
