"""Report and stage tables on shared storage, and the saved model bundle.

Jobs hand their results to later jobs through files: stage tables (Parquet,
optionally partitioned, e.g. by split) and report tables (Parquet or a CSV with
a header for people and spreadsheets). A report that a job has not produced yet
reads as ``None`` rather than failing, so optional inputs (for example an
intercept shift fitted by a later job) can be probed.

The model bundle is the card as one JSON document: bins, coefficients, scaling,
cutoff, band edges and the intercept shift. A bundle written before a shift was
fitted carries none; it loads with a shift of 0.
"""

from __future__ import annotations

import json
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from .card import Card

FORMATS = ("parquet", "csv")


def _check(fmt: str) -> None:
    if fmt not in FORMATS:
        raise ValueError(f"unsupported report format: {fmt}")


def write_table(df: DataFrame, folder: str, name: str, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` as ``folder/name`` and return the path; fails if it exists."""
    _check(fmt)
    path = os.path.join(folder, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.parquet(path)
    return path


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet",
               schema: StructType | str | None = None) -> DataFrame | None:
    """Read ``folder/name`` back, or ``None`` when no such table was written.

    A CSV report is read with the given schema (types are not inferred, so a
    report reads back exactly as declared); Parquet carries its own.
    """
    _check(fmt)
    path = os.path.join(folder, name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    try:
        if fmt == "csv":
            return reader.option("header", True).csv(path)
        return reader.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return None
        raise


def save_bundle(spark: SparkSession, card: Card, path: str) -> str:
    """Write the card (with its intercept shift) as a one-line JSON text table."""
    spark.createDataFrame([(card.to_json(),)], "card string").coalesce(1).write.mode("errorifexists").text(path)
    return path


def load_bundle(spark: SparkSession, path: str) -> Card:
    """Read a bundle written by :func:`save_bundle`; an absent shift is 0."""
    rows = spark.read.text(path).limit(2).collect()
    if len(rows) != 1:
        raise ValueError("a model bundle holds exactly one card")
    doc = json.loads(rows[0][0])
    doc["settings"].setdefault("intercept_shift", 0.0)
    return Card.from_json(json.dumps(doc))
