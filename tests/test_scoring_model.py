"""The saved scoring model reproduces direct card scoring; the model description
agrees with the points table."""

from __future__ import annotations

from pyspark.sql import functions as F

from scorewright.plans import applications, scorecard


def test_saved_raw_scoring_model_matches_direct_scoring(spark, tiny):
    raw = applications.score_raw(spark, tiny).select("id", F.col("card_score").alias("raw_score"),
                                                      F.col("pd").alias("raw_pd"))
    direct = scorecard.score_loans(spark, tiny).select("id", "card_score", "pd")
    joined = direct.join(raw, "id", "left").collect()
    assert joined
    for r in joined:
        assert r["raw_score"] == r["card_score"], r
        assert abs(r["raw_pd"] - r["pd"]) < 1e-9, r


def test_model_info_agrees_with_points_table(spark, tiny):
    points = scorecard.points_table(spark, tiny).groupBy("characteristic").agg(
        F.count(F.lit(1)).alias("n"), F.min("points").alias("lo"), F.max("points").alias("hi"))
    expected = {r["characteristic"]: (r["n"], r["lo"], r["hi"]) for r in points.collect()}
    info = {r["characteristic"]: (r["n_attributes"], r["min_points"], r["max_points"])
            for r in applications.model_info(spark, tiny).collect()}
    assert info == expected
