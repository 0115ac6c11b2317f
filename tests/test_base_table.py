"""Both ways of removing repeated account rows give the same base table."""

from __future__ import annotations

import pytest
from pyspark.sql.types import StructType

from folders import data_dir
from scorewright.operators.population import base_table
from scorewright.plans import loaders
from scorewright.schema import ALLOWED_COLUMNS, EXTRACT_SCHEMA


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_whole_row_and_by_id_removal_agree(spark, folder):
    extract = loaders.extract(spark, data_dir(folder))
    by_id = base_table(extract)
    whole = base_table(extract, whole_rows=True)
    assert by_id.schema == whole.schema
    n = by_id.count()
    assert whole.count() == n
    assert whole.select("id").distinct().count() == n
    assert set(map(tuple, by_id.collect())) == set(map(tuple, whole.collect()))


def test_copies_collapse_to_one_row(spark):
    # Made-up extract rows for the test: one account copied three times, one once,
    # and one outside every window.
    schema = extract_schema(spark)
    row = {c: None for c in schema.fieldNames()}
    a = dict(row, id="101", issue_d="Mar-2014", loan_status="Fully Paid", term=" 36 months")
    b = dict(row, id="102", issue_d="Jun-2016", loan_status="Current", term="36 months")
    c = dict(row, id="103", issue_d="Jan-2010", loan_status="Fully Paid", term="36 months")
    df = spark.createDataFrame([tuple(r[f] for f in schema.fieldNames()) for r in [a, a, a, b, c]], schema)
    for whole in (False, True):
        rows = {r["id"]: (r["split"], r["target"]) for r in base_table(df, whole_rows=whole).collect()}
        assert rows == {"101": ("dev", 0), "102": ("monitor", None)}


def test_text_columns_need_no_sorted_aggregate(spark, sf001, capsys):
    base_table(loaders.extract(spark, sf001)).explain()
    plan = capsys.readouterr().out
    assert "Window" in plan and "Aggregate" not in plan


def extract_schema(spark):
    return StructType([f for f in EXTRACT_SCHEMA.fields if f.name in ALLOWED_COLUMNS])
