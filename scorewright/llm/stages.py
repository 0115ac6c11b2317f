"""Written intermediate tables, which cut lineage and survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorewright.session import job_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write the rows to a new Parquet table in the shared checkpoint folder and read them back."""
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
