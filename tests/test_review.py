"""The scorecard review builds on written stages and can start from any of them."""

from __future__ import annotations

import os
import tempfile

import pytest

from scorewright.plans import evaluation, modelling, review
from scorewright.sources.stages import Stages


def test_a_second_run_reads_what_the_first_wrote(spark, sf001, monkeypatch):
    folder = tempfile.mkdtemp(prefix="review-")
    first = {r["metric"]: r["value"] for r in review.review_scorecard(spark, sf001, folder).collect()}
    assert len(first) == 13 and first["characteristics"] == 11

    performance = {r["split"]: r for r in evaluation.performance_table(spark, sf001).collect()}["oot"]
    lift = {r["model"]: r["lift"] for r in modelling.incremental_lift(spark, sf001).collect()}["grade_and_score"]
    gaps = {r["stage"]: r["gap"] for r in modelling.recalibration_report(spark, sf001).collect()}
    expected = [performance["n"], performance["gini"], performance["ks"], lift, gaps["before"], gaps["after"]]
    names = ["oot_accounts", "oot_gini", "oot_ks", "gini_over_grade", "gap_before", "gap_after"]
    assert [first[n] for n in names] == pytest.approx(expected, abs=1e-6)

    written = []
    add = Stages.add
    monkeypatch.setattr(Stages, "add", lambda self, stage, write: written.append(stage) or add(self, stage, write))
    assert {r["metric"]: r["value"] for r in review.review_scorecard(spark, sf001, folder).collect()} == first
    assert written == []


def test_a_stage_cut_short_is_written_again(spark):
    folder = tempfile.mkdtemp(prefix="stages-")
    stages = Stages(spark, folder, "one")

    def fail(path: str) -> None:
        os.makedirs(path)
        raise OSError("the job was stopped")

    with pytest.raises(OSError):
        stages.add("numbers", fail)
    assert stages.find("numbers") is None
    assert stages.table("numbers", lambda: spark.range(3)).count() == 3
    assert stages.table("numbers", lambda: spark.range(9)).count() == 3
    assert Stages(spark, folder, "other input").find("numbers") is None


def test_missing_outcomes_give_null(spark, tiny):
    values = {r["metric"]: r["value"] for r in review.review_scorecard(spark, tiny).collect()}
    assert len(values) == 13 and values["attributes"] == 63
