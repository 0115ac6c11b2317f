"""Gapless positions of rows in groups of any size, without one task per group."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def positions(df: DataFrame, by: str, key: str, rows: int, name: str = "position") -> DataFrame:
    """Number the rows of each ``by`` value from 0, in an order that only ``key`` decides.

    Rows are dealt to buckets by a hash of ``key`` and numbered inside them; the
    counts of the earlier buckets are added. ``by`` must not be null, and ``key``
    must be unique for reruns to agree. ``rows`` is the number of rows in all.
    """
    buckets = math.isqrt(rows) // 4 + 1
    df = df.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets)))
    before = Window.partitionBy(by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = df.groupBy(by, "_bucket").agg(F.count("*").alias("_n"))
    counts = counts.select(by, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(by, "_bucket").orderBy(key)) - 1
    return df.join(counts, [by, "_bucket"]).withColumn(name, F.col("_before") + inside).drop("_bucket", "_before")
