"""Scan of the raw loan extract.

The extract arrives as Parquet or as a (possibly gzip) CSV export with a header.
Either way only the allow-listed columns are read, with declared types, and the
two trailer lines a CSV export appends (``Total amount funded ...``) are dropped:
their id is not made of digits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import ALLOWED_COLUMNS, EXTRACT_SCHEMA


def account_rows(df: DataFrame) -> DataFrame:
    """Drop trailer lines: keep rows whose id consists of digits only."""
    return df.filter(F.col("id").rlike("^[0-9]+$"))


def read_extract_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Allow-listed columns of a Parquet extract, read with the declared schema."""
    return spark.read.schema(EXTRACT_SCHEMA).parquet(path)


def read_extract_csv(spark: SparkSession, path: str) -> DataFrame:
    """Allow-listed columns of a CSV export, cast to the declared types.

    A gzip file cannot be split, so convert such exports to Parquet once with
    :func:`convert_csv_to_parquet` before running jobs at scale.
    """
    raw = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    present = set(raw.columns)
    cols = []
    for field in EXTRACT_SCHEMA.fields:
        if field.name in present:
            c = F.col(field.name)
            if isinstance(field.dataType, T.DoubleType):
                c = F.trim(c).try_cast("double")
            cols.append(c.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def scan_extract(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Account rows of the extract (trailers dropped, repeats kept), 43 typed columns."""
    if fmt == "parquet":
        df = read_extract_parquet(spark, path)
    elif fmt == "csv":
        df = read_extract_csv(spark, path)
    else:
        raise ValueError(f"unsupported extract format: {fmt}")
    return account_rows(df).select(*ALLOWED_COLUMNS)


def convert_csv_to_parquet(spark: SparkSession, csv_path: str, parquet_path: str) -> str:
    """Write a CSV export once as Parquet with the declared schema."""
    scan_extract(spark, csv_path, fmt="csv").write.mode("errorifexists").parquet(parquet_path)
    return parquet_path
