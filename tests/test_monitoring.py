"""Watching the card in use. Requests and scores are made up for the tests."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from scorewright.operators.calibration import fit_intercept_shift
from scorewright.operators.outcomes import monthly_decisions, quarterly_performance
from scorewright.plans import monitoring, stages


def test_each_quarter_has_its_own_shift(spark, sf001):
    _, scored = stages.scores(spark, sf001)
    rows = stages.labelled_quarters(scored).cache()
    found = {r["period"]: r for r in monitoring.monitor_performance(spark, sf001).collect()}
    assert sum(r["n"] for r in found.values()) == rows.count()
    for period in ("2013Q1", "2015Q4"):
        alone = rows.filter(F.col("period") == period)
        assert found[period]["shift"] == pytest.approx(fit_intercept_shift(alone)[0], abs=1e-9)
        means = alone.agg(F.avg(1 / (1 + F.exp(-F.log(F.col("pd") / (1 - F.col("pd"))) - found[period]["shift"]))), F.avg("target")).first()
        assert means[0] == pytest.approx(means[1], abs=1e-9)


def test_a_quarter_with_one_outcome_takes_the_nearer_bound(spark):
    rows = [("2013Q1", 0, 0.2, 500), ("2013Q1", 0, 0.1, 520), ("2013Q2", 1, 0.2, 500), ("2013Q3", 0, 0.5, 500), ("2013Q3", 1, 0.5, 510)]
    found = {r["period"]: r for r in quarterly_performance(spark.createDataFrame(rows, "period string, target int, pd double, model_score int")).collect()}
    assert [found[f"2013Q{i}"]["shift"] for i in (1, 2)] == [-2.0, 2.0] and found["2013Q3"]["shift"] == pytest.approx(0, abs=1e-9)
    assert found["2013Q1"]["gini"] is None and found["2013Q1"]["ks"] is None and found["2013Q3"]["recalibrate"] is False


def test_excess_gaps_cancel_out(spark, sf001):
    sums = defaultdict(lambda: [0, 0.0])
    for r in monitoring.outcome_drift(spark, sf001).collect():
        sums[r["characteristic"], r["period"]][0] += r["n"]
        sums[r["characteristic"], r["period"]][1] += r["n"] * r["excess"]
    assert all(abs(excess) < 1e-8 for _, excess in sums.values())
    assert len({(period, n) for (_, period), (n, _) in sums.items()}) == len({period for _, period in sums})


def test_one_request_stands_for_each_application(spark):
    may, june = "2019-05-31 23:59:00", "2019-06-01 00:00:00"
    rows = [
        (1, "a", may, "2019-06-03 10:00:00", True, 600),   # the first valid request of "a" counts, though it came late
        (2, "a", may, "2019-06-01 10:00:00", False, None),
        (3, "a", may, "2019-06-04 10:00:00", True, 400),
        (4, "a", june, "2019-06-01 10:00:00", True, 500),  # submitted again later: another application
        (5, None, june, "2019-06-01 10:00:00", True, 480),
        (6, None, june, "2019-06-01 10:00:00", True, 480),
        (7, "b", june, "2019-06-01 10:00:00", False, None),
        (8, "b", june, "2019-06-02 10:00:00", False, None),
        (9, "c", "2019-07-01 00:00:00", "2019-07-01 00:00:00", False, None),
    ]
    df = spark.createDataFrame(rows, "request_id long, application_id string, submitted string, received string, valid boolean, card_score int")
    checked = df.select("request_id", "application_id", F.to_timestamp("submitted").alias("submitted_at"), F.to_timestamp("received").alias("received_at"), "valid")
    found = monthly_decisions(checked, df.filter("valid").select("request_id", "card_score"), 500, 0.9)
    rows = {r["period"]: tuple(r)[1:] for r in found.collect()}
    assert rows["2019-05"] == (3, 2, 0, 1, 0, 1.0, 600.0, pytest.approx(0.1), True)
    assert rows["2019-06"] == (5, 1, 1, 1, 2, pytest.approx(1 / 3), pytest.approx(1460 / 3), pytest.approx(1 / 3 - 0.9), True)
    assert rows["2019-07"] == (1, 0, 1, 0, 0, None, None, None, None)


def test_all_requests_are_accounted_for(spark, sf001):
    found = monitoring.monitor_decisions(spark, sf001).collect()
    assert all(r["received"] == r["repeats"] + r["invalid"] + r["approved"] + r["declined"] for r in found)
    assert sum(r["received"] for r in found) == spark.read.parquet(f"{sf001}/loan_applications.parquet").count()
