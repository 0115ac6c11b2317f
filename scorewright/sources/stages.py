"""Tables and models that jobs leave for the jobs after them.

A stage is written once into a folder of its own and then entered in a record, so
a stage that was cut short is never taken for a finished one, and nothing has to
be deleted before a job starts again. A job asks for the stages it builds on and
writes only those that the record lacks.

Stages belong to the input files they were made from: the record names these by
path, length and time of change. New or changed inputs start anew.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import __version__
from ..session import checkpoint_root, table_path
from .reports import read_table

RECORD = "stage string, source string, path string, written_at double"


def source_of(spark: SparkSession, paths: list[str]) -> str:
    """A short name for the present state of the files below ``paths``.

    Only files are listed; nothing in them is read."""
    mark = F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)")
    states = []
    for path in paths:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
        states.append(str(files.agg(F.count("path"), F.sum(mark)).first()))
    return hashlib.sha256("\n".join([__version__, *states]).encode()).hexdigest()[:16]


class Stages:
    """The written stages of one set of input tables, below a shared folder."""

    def __init__(self, spark: SparkSession, folder: str, source: str):
        self.spark, self.folder, self.source = spark, folder, source
        self.known: dict[str, str] | None = None

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str, tables: list[str], folder: str | None = None) -> Stages:
        """Stages made from the named tables of ``data_dir``; by default they lie in the session's shared folder."""
        folder = folder or os.path.join(checkpoint_root(spark), "stages")
        return cls(spark, folder, source_of(spark, [table_path(data_dir, t) for t in tables]))

    def find(self, stage: str) -> str | None:
        """Where the stage was last written, or ``None``. The record is read when first needed."""
        if self.known is None:
            record = read_table(self.spark, self.folder, "record/*", schema=RECORD)
            rows = [] if record is None else record.filter(F.col("source") == self.source).orderBy("written_at").collect()
            self.known = {r["stage"]: r["path"] for r in rows}
        return self.known.get(stage)

    def add(self, stage: str, write: Callable[[str], object]) -> str:
        """Let ``write`` fill a new folder, and enter the stage in the record once that is done."""
        mark = uuid.uuid4().hex[:12]
        path = os.path.join(self.folder, self.source, f"{stage}-{mark}")
        write(path)
        row = self.spark.createDataFrame([(stage, self.source, path, time.time())], RECORD)
        row.coalesce(1).write.parquet(os.path.join(self.folder, "record", f"{stage}-{mark}"))
        if self.known is not None:
            self.known[stage] = path
        return path

    def table(self, stage: str, build: Callable[[], DataFrame], partition_by: str | None = None) -> DataFrame:
        """The stage's table, built and written first if the record lacks it."""
        path = self.find(stage)
        if path is None:
            df = build()
            writer = df.write.partitionBy(partition_by) if partition_by else df.write
            path = self.add(stage, writer.parquet)
        return self.spark.read.parquet(path)
