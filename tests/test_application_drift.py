"""Drift of incoming applications: batch, stream and a count by hand."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from scorewright.operators.applications import validate
from scorewright.plans import applications as A
from scorewright.session import table_path


@pytest.fixture(scope="module")
def late_folder(spark, tiny, tmp_path_factory):
    """The tiny tables, with repeats added to the applications and room for files that arrive later."""
    data = tmp_path_factory.mktemp("drift")
    for table in Path(tiny).glob("*.parquet"):
        if table.name != "loan_applications.parquet":
            (data / table.name).symlink_to(table)
    requests = spark.read.parquet(table_path(tiny, "loan_applications"))
    # Made up for the test: resubmitted payloads, of which every other one is invalid and has the lower request id.
    again = requests.where("application_id is not null and request_id % 3 = 0")
    spoilt = F.col("request_id") % 2 == 0
    again = again.withColumn("loan_amnt", F.when(spoilt, F.lit(-1.0)).otherwise(F.col("loan_amnt")))
    again = again.withColumn("request_id", F.when(spoilt, -F.col("request_id")).otherwise(F.col("request_id") + 10**9))
    return str(data), requests.unionByName(again.select(requests.columns))


def test_late_files_count_in_their_own_month(spark, late_folder, tmp_path):
    data, requests = late_folder
    path, out = table_path(data, "loan_applications"), str(tmp_path / "out")
    middle = requests.select(F.percentile_approx(F.unix_timestamp("submitted_at"), 0.5)).first()[0]
    newer = F.unix_timestamp("submitted_at") > middle
    seen = []
    for part in (newer, ~newer):
        requests.where(part).coalesce(1).write.mode("append").parquet(path)
        found = A.application_drift_stream(spark, data, out)
        seen.append({(r["characteristic"], r["period"]): r for r in found.collect()})
    batch = {(r["characteristic"], r["period"]): r for r in A.application_drift(spark, data).collect()}
    assert len(seen[0]) < len(seen[1]) and seen[1].keys() == batch.keys()
    for key, row in batch.items():
        assert (seen[1][key]["n"], seen[1][key]["n_unseen"], seen[1][key]["flag"]) == (row["n"], row["n_unseen"], row["flag"])
        assert seen[1][key]["psi"] == pytest.approx(row["psi"], rel=1e-9)

    valid = validate(requests).where("valid").select("request_id", "application_id", "submitted_at").collect()
    payloads = {(r["application_id"] or r["request_id"], r["submitted_at"]) for r in valid}
    assert len(payloads) < len(valid)
    for name in {k[0] for k in batch}:
        assert sum(r["n"] for k, r in batch.items() if k[0] == name) == len(payloads)
    assert os.path.isdir(os.path.join(out, "binned"))
