"""Validation, conforming and decisions for incoming applications.

A decision depends only on its own request and the frozen card, so the whole
path is one narrow projection: the same code serves a batch table and a stream.
"""

from __future__ import annotations

import datetime as dt

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param.shared import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import features as FX
from ..functions.dates import parse_month
from ..sources.card import Card
from .reasons import max_points, reason_array
from .scoring import score

# Allowed home-ownership codes (exact text).
HOME_OWNERSHIP_CODES = ["MORTGAGE", "RENT", "OWN", "OTHER", "NONE", "ANY"]

# Required numeric fields with their inclusive lower and upper limits (None: open),
# in the order errors are reported; loan_amnt must be strictly positive.
RANGE_RULES = [
    ("fico_range_low", 300.0, 850.0),
    ("fico_range_high", 300.0, 850.0),
    ("loan_amnt", None, None),
    ("percent_bc_gt_75", 0.0, 100.0),
    ("annual_inc", 0.0, None),
    ("dti", 0.0, None),
    ("total_bc_limit", 0.0, None),
    ("avg_cur_bal", 0.0, None),
    ("mo_sin_rcnt_tl", 0.0, None),
    ("mo_sin_old_rev_tl_op", 0.0, None),
    ("inq_last_6mths", 0.0, None),
    ("total_acc", 0.0, None),
]

DEFAULT_AS_OF = dt.date(2015, 6, 1)


def _fails(name: str, lo: float | None, hi: float | None) -> Column:
    x = F.col(name)
    bad = x.isNull() | F.isnan(x)
    if name == "loan_amnt":
        return bad | ~(x > F.lit(0.0))
    if lo is not None:
        bad = bad | (x < F.lit(lo))
    if hi is not None:
        bad = bad | (x > F.lit(hi))
    return bad


def validation_errors() -> Column:
    """Names of failing fields in rule order (empty when the request is valid)."""
    checks = [F.when(_fails(n, lo, hi), F.lit(n)) for n, lo, hi in RANGE_RULES]
    home = F.col("home_ownership")
    checks.append(F.when(~F.coalesce(home.isin(*HOME_OWNERSHIP_CODES), F.lit(False)), F.lit("home_ownership")))
    return F.array_compact(F.array(*checks))


def validate(apps: DataFrame) -> DataFrame:
    """Append ``errors`` and ``valid`` to every request."""
    errs = validation_errors()
    return apps.withColumn("errors", errs).withColumn("valid", F.size("errors") == 0)


def conform(valid: DataFrame, as_of: dt.date = DEFAULT_AS_OF, carry: tuple[str, ...] = ()) -> DataFrame:
    """Model input: parsed (or defaulted) issue date and the card's derived
    features; ``carry`` names extra columns passed through unchanged."""
    issue = F.coalesce(parse_month(F.col("issue_d")), F.lit(as_of))
    return valid.select(
        "request_id",
        *carry,
        issue.alias("issue_date"),
        FX.fico(F.col("fico_range_low"), F.col("fico_range_high")).alias("fico"),
        "annual_inc", "total_bc_limit", "avg_cur_bal",
        FX.dti_with_loan(F.col("dti"), F.col("loan_amnt"), F.col("annual_inc")).alias("dti_with_loan"),
        FX.loan_to_income(F.col("loan_amnt"), F.col("annual_inc")).alias("loan_to_income"),
        FX.bc_limit_to_income(F.col("total_bc_limit"), F.col("annual_inc")).alias("bc_limit_to_income"),
        "home_ownership", "percent_bc_gt_75", "mo_sin_rcnt_tl", "mo_sin_old_rev_tl_op",
        FX.inq_intensity(F.col("inq_last_6mths"), F.col("total_acc")).alias("inq_intensity"),
    )


DECISION_SCHEMA = (
    "request_id bigint, application_id string, score int, band int, probability_of_default double, "
    "calibrated_probability_of_default double, decision string, cutoff int, "
    "reason_codes array<struct<rank:int,characteristic:string,reason:string,points_awarded:int,"
    "points_typical:double,points_available:int>>, points_breakdown map<string,int>, model_version string"
)


def decide(conformed: DataFrame, card: Card, typical: dict[str, float | None]) -> DataFrame:
    """The full decision record per request (``application_id`` must be carried)."""
    s = card.settings
    scored = score(conformed, card, keep=["request_id", "application_id"], shift=s.intercept_shift)
    best = max_points(card)
    text = F.create_map(*[x for ch in card.characteristics for x in (F.lit(ch.name), F.lit(ch.reason))])
    avail = F.create_map(*[x for ch in card.characteristics for x in (F.lit(ch.name), F.lit(best[ch.name]))])
    typ = F.create_map(*[x for ch in card.characteristics
                         for x in (F.lit(ch.name), F.lit(typical[ch.name]).cast("double"))])
    top = reason_array(card, typical, "double")
    ranked = F.transform(top, lambda r, i: F.struct(
        (i + 1).cast("int").alias("rank"),
        r["characteristic"].alias("characteristic"),
        F.element_at(text, r["characteristic"]).alias("reason"),
        r["points_awarded"].alias("points_awarded"),
        F.element_at(typ, r["characteristic"]).alias("points_typical"),
        F.element_at(avail, r["characteristic"]).cast("int").alias("points_available"),
    ))
    declined = F.col("card_score") < F.lit(s.cutoff)
    empty = F.array().cast(
        "array<struct<rank:int,characteristic:string,reason:string,points_awarded:int,"
        "points_typical:double,points_available:int>>"
    )
    band = F.lit(1)
    for e in s.band_edges:
        band = band + F.when(F.col("card_score") >= F.lit(e), 1).otherwise(0)
    breakdown = F.create_map(*[x for ch in card.characteristics
                               for x in (F.lit(ch.name), F.col(f"points_{ch.name}").cast("int"))])
    return scored.select(
        F.col("request_id").cast("bigint").alias("request_id"),
        "application_id",
        F.col("card_score").cast("int").alias("score"),
        band.cast("int").alias("band"),
        F.bround("pd", 6).alias("probability_of_default"),
        F.bround("calibrated_pd", 6).alias("calibrated_probability_of_default"),
        F.when(declined, "DECLINE").otherwise("APPROVE").alias("decision"),
        F.lit(s.cutoff).cast("int").alias("cutoff"),
        F.when(declined, ranked).otherwise(empty).alias("reason_codes"),
        breakdown.alias("points_breakdown"),
        F.lit(s.model_version).alias("model_version"),
    )


def decide_requests(apps: DataFrame, card: Card, typical: dict[str, float | None],
                    as_of: dt.date = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """Validate, conform and decide: returns (decisions, rejects)."""
    checked = validate(apps)
    rejects = checked.filter(~F.col("valid")).select("request_id", "application_id", "received_at", "errors")
    valid = checked.filter(F.col("valid"))
    conformed = conform(valid, as_of, carry=("application_id",))
    return decide(conformed, card, typical), rejects


class RawConformer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Raw extract fields to card inputs: issue date (defaulted when missing or
    unparseable) and the derived features. NaN in numeric fields becomes NULL."""

    asOf = Param(Params._dummy(), "asOf", "issue date used when none parses (ISO date)",
                 typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, asOf: str = DEFAULT_AS_OF.isoformat()):
        super().__init__()
        self._setDefault(asOf=DEFAULT_AS_OF.isoformat())
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        as_of = dt.date.fromisoformat(self.getOrDefault(self.asOf))
        issue = F.coalesce(parse_month(F.col("issue_d")), F.lit(as_of)).alias("issue_date")
        with_issue = dataset.select("*", issue)
        feats = FX.derived_feature_columns("issue_date")
        return with_issue.select("*", *[c.alias(n) for n, c in feats.items()])
