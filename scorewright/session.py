"""Session helpers: where whole jobs write their tables.

Jobs write stage tables and reports under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so that every executor sees them and lineage can be
cut by reading them back. Only when no such folder is configured, as in a
local session, a fresh local folder is created and registered.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, creating a local one if unset.

    On a cluster an unset folder is an error, since executors would not see a local one."""
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="scorewright-")
        spark.conf.set(_CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def job_dir(spark: SparkSession, job: str, output_dir: str | None = None) -> str:
    """A new folder for one run of a job: under ``output_dir`` if given, else shared."""
    base = output_dir if output_dir else os.path.join(checkpoint_root(spark), "jobs")
    return os.path.join(base, f"{job}-{uuid.uuid4().hex[:12]}")


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")
