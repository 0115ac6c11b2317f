"""Population drift of incoming applications, batch or streaming.

Valid applications are binned with the frozen card and counted per
characteristic, submission month (event time, so late arrivals count in their
own month) and bin. A resubmitted payload (same non-NULL application id and
submission time) counts once. The stream keeps no state: every batch appends its
binned requests to a table, and repeats go when that table is counted, however
late they or the first copy arrive.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import drift as D
from ..operators.applications import conform, validate
from ..operators.scoring import bin_columns
from ..sources.card import Card


def _dedup_key():
    return F.coalesce(F.concat(F.lit("app:"), F.col("application_id")),
                      F.concat(F.lit("req:"), F.col("request_id").cast("string")))


def binned_applications(apps: DataFrame, card: Card) -> DataFrame:
    """Valid requests with what tells repeats apart, and their card bin numbers."""
    valid = validate(apps).filter(F.col("valid")).withColumn("payload", _dedup_key())
    conformed = conform(valid, carry=("payload", "submitted_at"))
    return conformed.select("request_id", "payload", "submitted_at", *bin_columns(card))


def application_bin_counts(binned: DataFrame, card: Card) -> DataFrame:
    """Counts per month, characteristic and bin; of repeats, the lowest request id counts."""
    bins = {ch.name: f"bin_{ch.name}" for ch in card.characteristics}
    first = binned.groupBy("payload", "submitted_at").agg(F.min(F.struct("request_id", *bins.values())).alias("first"))
    return D.long_bins(first.select(F.date_format("submitted_at", "yyyy-MM").alias("period"), "first.*"), bins, ["period"])


def baseline_bin_counts(features: DataFrame, card: Card, split: str = "dev") -> DataFrame:
    dev = features.filter(F.col("split") == split).select(F.lit("dev").alias("period"), *bin_columns(card))
    return D.long_bins(dev, {ch.name: f"bin_{ch.name}" for ch in card.characteristics}, ["period"])


def drift_from_counts(counts: DataFrame, baseline: DataFrame) -> DataFrame:
    """PSI, unseen rows and flag per characteristic and month against the baseline."""
    both = baseline.unionByName(counts.groupBy("period", "series", "bin").agg(F.sum("n").alias("n")))
    psi = D.psi_table(both, "series", "period", "bin", baseline="dev", renormalise=True)
    return psi.filter(F.col("period") != "dev").select(
        F.col("series").alias("characteristic"), "period", "n", "n_unseen", "psi", "flag"
    )


def start_application_drift_stream(source: DataFrame, card: Card, sink_dir: str, checkpoint_dir: str,
                                   available_now: bool = True):
    """Stream binned applications into ``sink_dir`` (one folder per batch id, so
    replays overwrite themselves); returns the query."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        binned_applications(batch, card).write.mode("overwrite").parquet(os.path.join(sink_dir, f"batch={batch_id}"))

    writer = source.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
