"""Refits of the card's logit: on moving windows, with interactions, and with features left off the card."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import binning as B
from ..operators import metrics as M
from ..operators.many_logits import Fitted, Logit, fit_logits, predict_logits
from ..operators.population import DEFAULT_WINDOWS, Windows
from ..operators.scoring import score
from ..schema import CATEGORICAL_COLUMNS, NUMERIC_CANDIDATES
from . import loaders, stages
from .binning import fit_bins

DEV, OOT = 0, 1


def _profiles(scored: DataFrame, period, names: list[str]) -> DataFrame:
    """Labelled accounts counted by period and WOE values, cached.

    However many accounts there are, a card's bins allow only so many profiles."""
    woe = [F.col(f"woe_{n}").alias(n) for n in names]
    rows = loaders.labelled(scored).select(period.cast("int").alias("period"), *woe, F.col("target").cast("long").alias("y"))
    return rows.groupBy("period", *names).agg(F.count("*").alias("n"), F.sum("y").alias("bads")).cache()


def _ginis(predicted: DataFrame, by: list[str]) -> DataFrame:
    counts = predicted.groupBy(*by, "pd").agg(F.sum("n").alias("n"), F.sum("bads").alias("bads"))
    return M.auc_of_counts(counts.withColumn("goods", F.col("n") - F.col("bads")), by, "pd").select(*by, "gini")


def _quarter(year: int, month: int) -> int:
    return 4 * year + (month - 1) // 3


def _quarter_name(key):
    return F.concat(F.floor(key / 4).cast("string"), F.lit("Q"), (key % 4 + 1).cast("string"))


def rolling_backtest(spark: SparkSession, data_dir: str, length: int = 4, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Whole job: refit the card's logit on every run of ``length`` issue quarters and
    judge it on each later quarter, to see how fast its performance decays.

    All windows are fitted in the same passes. A window whose fit has no unique finite
    maximum keeps its rows, with NULL for what the fit would give."""
    card, scored = stages.scores(spark, data_dir)
    rows = _profiles(scored, F.year("vintage") * 4 + F.quarter("vintage") - 1, card.names)
    first, last = (_quarter(d.year, d.month) for d in (windows.dev[0], windows.oot[1]))
    terms = tuple((n,) for n in card.names)
    models = [Logit(str(end), terms, end - length + 1, end) for end in range(first + length - 1, last)]
    fits = [f for f in fit_logits(rows, models) if f.finite and not f.dependent]

    later = {m.name: (m.last + 1, last) for m in models}
    predicted = predict_logits(rows, fits, later).cache()
    means = predicted.groupBy("model", "period").agg((F.sum(F.col("n") * F.col("pd")) / F.sum("n")).alias("mean_pd"))
    judged = means.join(_ginis(predicted, ["model", "period"]), ["model", "period"], "left")

    ends = F.explode(F.array(*[F.lit(m.last) for m in models])).alias("end")
    quarters = rows.groupBy("period").agg(F.sum("n").alias("n"), (F.sum("bads") / F.sum("n")).alias("bad_rate"))
    grid = quarters.select("*", ends).filter((F.col("period") > F.col("end")) & (F.col("period") <= last))
    found = grid.withColumn("model", F.col("end").cast("string")).join(judged, ["model", "period"], "left")
    return found.select(
        _quarter_name(F.col("end")).alias("fit_end"), _quarter_name(F.col("period")).alias("period"),
        (F.col("period") - F.col("end")).cast("int").alias("horizon"), "n", "bad_rate", "mean_pd", "gini",
        (F.col("bad_rate") - F.col("mean_pd")).alias("gap"),
    )


def _fitted_on_dev(rows: DataFrame, models: list[Logit]) -> tuple[dict[str, Fitted], dict[str, float]]:
    """Fits by name, and the out-of-time Gini of those that are finite."""
    fits = {f.name: f for f in fit_logits(rows, models)}
    predicted = predict_logits(rows, list(fits.values()), {name: (OOT, OOT) for name in fits})
    return fits, {r["model"]: r["gini"] for r in _ginis(predicted, ["model"]).collect()}


def _sample():
    """Development and out-of-time accounts as two periods."""
    return F.when(F.col("split") == "oot", OOT).otherwise(DEV)


def interaction_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every pair of card characteristics, whether the product of their WOE adds to the
    card's logit: a likelihood-ratio test on the development accounts, and the Gini on the
    out-of-time ones. All pairs are fitted in the same passes.

    A product that depends exactly on the other columns adds nothing: its coefficient is
    NULL and its p-value 1. Where a fit has no finite maximum, its results are NULL."""
    card, scored = stages.scores(spark, data_dir)
    rows = _profiles(scored, _sample(), card.names)
    terms, names = tuple((n,) for n in card.names), sorted(card.names)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    models = [Logit("card", terms, DEV, DEV), *[Logit(f"{a}*{b}", (*terms, (a, b)), DEV, DEV) for a, b in pairs]]
    fits, gini = _fitted_on_dev(rows, models)
    card_fit = fits["card"]
    base = card_fit.log_likelihood if card_fit.finite else None
    out = []
    for a, b in pairs:
        fit, name = fits[f"{a}*{b}"], f"{a}*{b}"
        if base is None or not fit.finite:
            result = None, None, None, None
        elif (a, b) not in fit.coefficients:
            result = None, base, 1.0, gini.get("card")
        else:
            likelihood = max(base, fit.log_likelihood)
            # Twice the gain follows a chi-square distribution with one degree of freedom.
            result = fit.coefficients[a, b], likelihood, math.erfc(math.sqrt(likelihood - base)), gini.get(name)
        coefficient, likelihood, p, own = result
        out.append((a, b, coefficient, base, likelihood, p, gini.get("card"), own))
    return spark.createDataFrame(out, "feature_a string, feature_b string, coefficient double, base_log_likelihood double, "
                                      "log_likelihood double, p_value double, base_gini double, gini double")


def candidate_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole job: try every feature left off the card as an addition to it, ranked by the
    out-of-time Gini that it adds.

    Candidates are binned on the development accounts and encoded together, and their logits
    are fitted in the same passes. One whose WOE doesn't vary, or depends exactly on the
    card's, adds nothing; one without a finite fit comes last."""
    base = loaders.labelled(stages.base_table(spark, data_dir))
    card, _ = stages.scores(spark, data_dir)
    numeric = [f for f in NUMERIC_CANDIDATES if f not in card.names]
    codes = [f for f in CATEGORICAL_COLUMNS if f not in card.names]
    features = loaders.with_features(base)
    bins = fit_bins(features.filter(F.col("split") == "dev"), numeric, codes)
    candidates = B.bins_to_card(bins)

    woe = lambda c: [F.col(f"woe_{n}").alias(n) for n in c.names]
    encoded = score(features, card, keep=["split", "target", *numeric, *codes])
    encoded = encoded.select("split", "target", *numeric, *codes, *woe(card))
    encoded = score(encoded, candidates, keep=["split", "target", *card.names]).select(
        _sample().alias("period"), F.lit(1).cast("long").alias("n"), F.col("target").cast("long").alias("bads"),
        *card.names, *woe(candidates)).cache()

    terms = tuple((n,) for n in card.names)
    models = [Logit("", terms, DEV, DEV), *[Logit(f, (*terms, (f,)), DEV, DEV) for f in candidates.names]]
    fits, gini = _fitted_on_dev(encoded, models)
    encoded.unpersist()
    rows, card_gini = [], gini.get("")
    for f in candidates.names:
        n_bins, fit = len(candidates.characteristic(f).bins), fits[f]
        if not fit.finite or card_gini is None:
            rows.append((f, n_bins, None, None, card_gini, None, None))
        elif (f,) not in fit.coefficients:
            rows.append((f, n_bins, None, None, card_gini, card_gini, 0.0))
        else:
            rows.append((f, n_bins, fit.coefficients[f,], fit.p_value((f,)), card_gini, gini[f], gini[f] - card_gini))
    rows.sort(key=lambda r: (r[6] is None, -(r[6] or 0.0), r[0]))
    return spark.createDataFrame([(*r, i + 1) for i, r in enumerate(rows)], "feature string, n_bins int, coefficient double, "
                                 "p_value double, card_gini double, gini double, gain double, gain_rank int")
