"""Decisions on applications as they arrive, with Structured Streaming.

Each micro-batch is validated, conformed and decided with the same projection
as the batch job. Decisions and rejects are written per batch id with
``foreachBatch``: a batch replayed after a failure overwrites its own folder,
and the checkpoint records which input files were taken, so a restart neither
loses nor repeats a request.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..operators.applications import decide_requests
from ..sources.card import Card


def start_decision_stream(spark: SparkSession, source: DataFrame, card: Card, typical: dict[str, float | None],
                          sink_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Start the decision stream; returns the running ``StreamingQuery``."""
    decisions_dir = os.path.join(sink_dir, "decisions")
    rejects_dir = os.path.join(sink_dir, "rejects")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Two sinks read the batch: keep it once instead of reading the source twice.
        batch.persist()
        try:
            decisions, rejects = decide_requests(batch, card, typical)
            decisions.write.mode("overwrite").parquet(os.path.join(decisions_dir, f"batch={batch_id}"))
            rejects.write.mode("overwrite").parquet(os.path.join(rejects_dir, f"batch={batch_id}"))
        finally:
            batch.unpersist()

    writer = source.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def application_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int = 1) -> DataFrame:
    """Applications read as a file stream from a folder of Parquet files, or
    from one Parquet file (its folder, filtered to that file's name)."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)
