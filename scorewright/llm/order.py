"""Places of rows in one order over a whole table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.llm.stages import written

#: Spark numbers rows by partition and, in the lower bits, by place inside it.
_INSIDE = 33


def numbered(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add the column ``name``: each row's place in the given order, from 0 without gaps.

    Rows are dealt to partitions by ranges of the order and written, so the places
    stay the same however often they are read. Rows that the order doesn't tell
    apart get places beside each other, in any order.
    """
    rows = written(df.orderBy(*order).withColumn(name, F.monotonically_increasing_id()), "ordered")
    part = F.shiftright(name, _INSIDE)
    sizes = sorted(rows.groupBy(part.alias("part")).count().collect())  # one row for each partition
    if not sizes:
        return rows
    before, starts = 0, []
    for number, count in sizes:
        starts += [F.lit(number), F.lit(before - (number << _INSIDE))]
        before += count
    return rows.withColumn(name, F.col(name) + F.element_at(F.create_map(*starts), part))
