"""Report and stage tables round-trip through storage; the model bundle keeps the card."""

from __future__ import annotations

import dataclasses
import json

from scorewright.sources.card import load_card
from scorewright.sources.reports import load_bundle, read_table, save_bundle, write_table

REPORT_SCHEMA = "split string, band int, n bigint, bad_rate double"


def test_csv_report_reads_back_with_declared_types(spark, tmp_path):
    rows = [("dev", 0, 10, 0.25), ("oot", 1, 3, None), ("dev", 2, 0, 1.0)]
    df = spark.createDataFrame(rows, REPORT_SCHEMA)
    write_table(df, str(tmp_path), "score_bands", fmt="csv")
    back = read_table(spark, str(tmp_path), "score_bands", fmt="csv", schema=REPORT_SCHEMA)
    assert sorted(back.collect(), key=lambda r: r["band"]) == sorted(df.collect(), key=lambda r: r["band"])
    assert back.schema == df.schema


def test_stage_table_partitioned_by_split(spark, tmp_path):
    df = spark.createDataFrame([("1", "dev", 0), ("2", "oot", 1), ("3", "monitor", None)],
                               "id string, split string, target int")
    write_table(df, str(tmp_path), "base_table", partition_by=["split"])
    back = read_table(spark, str(tmp_path), "base_table")
    assert {(r["id"], r["split"], r["target"]) for r in back.collect()} == {(r["id"], r["split"], r["target"])
                                                                              for r in df.collect()}
    assert back.filter("split = 'oot'").count() == 1


def test_absent_report_is_none(spark, tmp_path):
    assert read_table(spark, str(tmp_path), "never_written", fmt="csv", schema=REPORT_SCHEMA) is None
    assert read_table(spark, str(tmp_path), "never_written") is None


def test_bundle_round_trip_keeps_the_card(spark, tiny, tmp_path):
    card = load_card(spark, tiny)
    shifted = dataclasses.replace(card, settings=dataclasses.replace(card.settings, intercept_shift=0.125))
    path = save_bundle(spark, shifted, str(tmp_path / "bundle"))
    assert load_bundle(spark, path) == shifted


def test_bundle_without_shift_loads_with_zero(spark, tiny, tmp_path):
    doc = json.loads(load_card(spark, tiny).to_json())
    del doc["settings"]["intercept_shift"]
    path = str(tmp_path / "old_bundle")
    spark.createDataFrame([(json.dumps(doc),)], "card string").write.text(path)
    assert load_bundle(spark, path).settings.intercept_shift == 0.0


def test_calibration_job_saves_the_fitted_shift_in_the_bundle(spark, tiny, tmp_path):
    import glob
    import os

    from scorewright.plans.modelling import benchmark_and_calibrate

    shift = benchmark_and_calibrate(spark, tiny, output_dir=str(tmp_path)).collect()[0]["shift"]
    (path,) = glob.glob(os.path.join(str(tmp_path), "calibration-*", "model_bundle"))
    card = load_bundle(spark, path)
    assert card.settings.intercept_shift == shift
    assert card.characteristics == load_card(spark, tiny).characteristics
