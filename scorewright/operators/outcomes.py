"""What became of scored accounts, next to what the card foresaw."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.card import Card
from . import calibration as C
from . import metrics as M


def quarterly_performance(scored: DataFrame, gap_limit: float = 0.02) -> DataFrame:
    """Ranking and calibration of labelled accounts per ``period``.

    ``shift`` is the change in log-odds that would close the period's gap, or the
    nearer bound of [-2, 2]. All periods are searched in the same passes, and each
    depends only on its own accounts."""
    table = M.performance_table(scored, ["period"])
    found = [(p, float(shift)) for p, (shift, _, _) in C.fit_intercept_shifts(scored, "period").items()]
    shifts = scored.sparkSession.createDataFrame(found, "period string, shift double")
    gap = F.col("bad_rate") - F.col("mean_pd")
    return table.join(F.broadcast(shifts), "period", "left").select(
        "period", "n", "bad_rate", "mean_pd", "gini", "ks", gap.alias("gap"), (F.abs(gap) > gap_limit).alias("recalibrate"), "shift")


def outcome_drift(scored: DataFrame, card: Card) -> DataFrame:
    """Observed against predicted bad rate per characteristic, attribute and ``period``.

    ``excess`` is the gap beyond that of the whole period, so that a move of all
    accounts isn't blamed on one attribute. ``z`` measures the bads against the
    spread that the PDs imply; beyond 2 or so, chance hardly explains them."""
    pairs = F.array(*[F.struct(F.lit(ch.name).alias("characteristic"), F.col(f"bin_{ch.name}").alias("attribute"))
                      for ch in card.characteristics])
    rows = scored.select("period", "pd", F.col("target").cast("long").alias("y"), F.explode(pairs).alias("b"))
    cells = rows.groupBy("b.characteristic", "b.attribute", "period").agg(
        F.count(F.lit(1)).alias("n"), F.sum("y").alias("bads"), F.sum("pd").alias("expected"),
        F.sum(F.col("pd") * (1 - F.col("pd"))).alias("variance"))
    # One row for each attribute and period is left, so these windows are small.
    whole = Window.partitionBy("characteristic", "period")
    gap = (F.col("bads") - F.col("expected")) / F.col("n")
    all_gap = (F.sum("bads").over(whole) - F.sum("expected").over(whole)) / F.sum("n").over(whole)
    return cells.select(
        "characteristic", F.col("attribute").cast("int").alias("attribute"), "period", "n", "bads",
        (F.col("bads") / F.col("n")).alias("bad_rate"), (F.col("expected") / F.col("n")).alias("mean_pd"), gap.alias("gap"),
        (gap - all_gap).alias("excess"),
        F.try_divide(F.col("bads") - F.col("expected"), F.sqrt("variance")).alias("z"),
    )


def monthly_decisions(checked: DataFrame, scores: DataFrame, cutoff: int, dev_rate: float | None,
                      move_limit: float = 0.05) -> DataFrame:
    """Requests and decisions per month of submission, in UTC.

    ``checked`` holds validated requests, and ``scores`` the card score of the valid
    ones by request_id. Requests that share application_id and submitted_at are one
    application; its first valid request stands for it, or its first if none is
    valid. So it doesn't matter in which order, or how late, they are read."""
    rows = checked.join(scores.select("request_id", "card_score"), "request_id", "left")
    # Requests without an application_id are applications of their own.
    alone = F.when(F.col("application_id").isNull(), F.col("request_id"))
    order = F.struct((~F.col("valid")).alias("invalid"), "received_at", "request_id", "card_score")
    applications = rows.groupBy("application_id", alone.alias("alone"), "submitted_at").agg(
        F.count(F.lit(1)).alias("requests"), F.min(order).alias("chosen"))
    score = F.col("chosen.card_score")
    count = lambda rule: F.count(F.when(rule, 1))
    submitted = F.to_utc_timestamp("submitted_at", F.current_timezone())
    months = applications.groupBy(F.date_format(submitted, "yyyy-MM").alias("period")).agg(
        F.sum("requests").alias("received"),
        F.sum(F.col("requests") - 1).alias("repeats"),
        count(F.col("chosen.invalid")).alias("invalid"),
        count(~F.col("chosen.invalid") & (score >= cutoff)).alias("approved"),
        count(~F.col("chosen.invalid") & (score < cutoff)).alias("declined"),
        F.avg(F.when(~F.col("chosen.invalid"), score)).alias("mean_score"),
    )
    rate = F.try_divide(F.col("approved"), F.col("approved") + F.col("declined"))
    move = rate - F.lit(dev_rate).cast("double")
    return months.select("period", "received", "repeats", "invalid", "approved", "declined", rate.alias("approval_rate"),
                         "mean_score", move.alias("approval_move"), (F.abs(move) > move_limit).alias("review_cutoff"))
