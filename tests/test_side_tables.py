"""Tables that jobs write beside the rows they return."""

from __future__ import annotations

from scorewright.plans import evaluation, modelling, scorecard
from scorewright.sources.card import load_card
from scorewright.sources.reports import load_bundle


def test_the_performance_report_is_written(spark, tiny, tmp_path):
    returned = evaluation.performance_table(spark, tiny, str(tmp_path)).collect()
    (path,) = tmp_path.glob("*/performance")
    assert sorted(spark.read.parquet(str(path)).collect()) == sorted(returned) and returned


def test_the_card_is_saved_with_its_points(spark, tiny, tmp_path):
    scorecard.points_table(spark, tiny, str(tmp_path))
    (path,) = tmp_path.glob("*/card")
    assert load_bundle(spark, str(path)).to_json() == load_card(spark, tiny).to_json()


def test_calibration_curves_are_written_for_both_stages(spark, tiny, tmp_path):
    report = {r["stage"]: r for r in modelling.recalibration_report(spark, tiny, str(tmp_path)).collect()}
    (path,) = tmp_path.glob("*/calibration_curves")
    assert {r["stage"] for r in spark.read.parquet(str(path)).collect()} == set(report) == {"before", "after"}
