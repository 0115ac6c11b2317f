"""Validation and decisions over the application table, batch and stream."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from scorewright.operators.applications import HOME_OWNERSHIP_CODES, decide_requests, validate
from scorewright.plans import applications as A
from scorewright.session import table_path

#: Each required number with a value just inside and one just outside its range.
LIMITS = {
    "fico_range_low": (300.0, 299.5), "fico_range_high": (850.0, 850.5), "loan_amnt": (0.01, 0.0), "percent_bc_gt_75": (100.0, 100.1),
    **{name: (0.0, -0.01) for name in ("annual_inc", "dti", "total_bc_limit", "avg_cur_bal", "mo_sin_rcnt_tl", "mo_sin_old_rev_tl_op", "inq_last_6mths", "total_acc")},
}


@pytest.fixture(scope="module")
def requests(spark, sf001):
    return spark.read.parquet(table_path(sf001, "loan_applications"))


@pytest.fixture(scope="module")
def decisions(spark, sf001, requests):
    card, typical = A.decision_policy(spark, sf001)
    decided, rejects = decide_requests(requests, card, typical)
    return card, decided.toPandas(), rejects.toPandas()


def test_each_limit_belongs_to_its_range(requests):
    sound = validate(requests).where("valid").limit(1).drop("errors", "valid")
    for name, (inside, outside) in LIMITS.items():
        tried = [validate(sound.withColumn(name, F.lit(x).cast("double"))).first()["errors"] for x in (inside, outside, None)]
        assert tried == [[], [name], [name]]


def test_home_ownership_is_matched_exactly(requests):
    sound = validate(requests).where("valid").limit(1).drop("errors", "valid", "home_ownership")
    codes = [*HOME_OWNERSHIP_CODES, *[c.title() for c in HOME_OWNERSHIP_CODES], " OWN", ""]
    tried = validate(sound.withColumn("home_ownership", F.explode(F.array(*map(F.lit, codes))))).select("home_ownership", "valid").collect()
    assert {c for c, ok in tried if ok} == set(HOME_OWNERSHIP_CODES) and len(tried) == len(codes)


def test_every_request_is_decided_or_rejected(requests, decisions):
    _, decided, rejects = decisions
    assert len(decided) and len(rejects)
    assert sorted([*decided["request_id"], *rejects["request_id"]]) == sorted(r[0] for r in requests.select("request_id").collect())


def test_decisions_follow_from_their_scores(decisions):
    card, decided, _ = decisions
    for row in decided.itertuples():
        assert row.score == sum(row.points_breakdown.values())
        assert (row.decision == "DECLINE") == (row.score < card.settings.cutoff) == (len(row.reason_codes) > 0)
        assert row.band == 1 + sum(row.score >= edge for edge in card.settings.band_edges)


def test_probability_falls_with_the_score(decisions):
    card, decided, _ = decisions
    # Each characteristic's points are rounded by half a point at most.
    slack = len(card.characteristics)
    for score, least in decided.groupby("score")["probability_of_default"].min().items():
        assert (decided.loc[decided["score"] > score + slack, "probability_of_default"] <= least).all()


def test_rejects_are_written(spark, tiny, tmp_path):
    checked = A.validate_applications(spark, tiny, str(tmp_path))
    (written,) = tmp_path.glob("*/rejects")
    rejects = spark.read.parquet(str(written))
    assert {tuple(r) for r in rejects.select("request_id", F.concat_ws(",", "errors")).collect()} == {
        tuple(r) for r in checked.where("not valid").select("request_id", F.concat_ws(",", "errors")).collect()
    }


def test_the_stream_decides_like_the_batch(spark, tiny):
    rows = [df.select("request_id", "score", "decision").orderBy("request_id").collect() for df in (A.decide_applications(spark, tiny), A.decide_stream(spark, tiny))]
    assert rows[0] == rows[1] and rows[0]


def test_a_restarted_stream_decides_each_request_once(spark, tiny, tmp_path):
    data, out = tmp_path / "data", str(tmp_path / "out")
    data.mkdir()
    for table in Path(tiny).glob("*.parquet"):
        if table.name != "loan_applications.parquet":
            (data / table.name).symlink_to(table)
    requests = spark.read.parquet(table_path(tiny, "loan_applications"))
    decided = []
    for half in (0, 1):
        requests.where(F.abs(F.hash("request_id")) % 2 == half).coalesce(1).write.mode("append").parquet(table_path(str(data), "loan_applications"))
        decided.append(sorted(r[0] for r in A.decide_stream(spark, str(data), out).select("request_id").collect()))
    assert 0 < len(decided[0]) < len(decided[1])
    assert decided[1] == sorted(r[0] for r in A.decide_applications(spark, tiny).select("request_id").collect())
