"""Quality scores, likeness scores and nearest neighbours."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorewright.llm.compression import document_quality
from scorewright.llm.cross_entropy import document_likeness, score_likeness
from scorewright.llm.nearest import nearest_rows


def test_held_out_quality(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).dropna(subset=["quality"]).select("doc_id", "quality")
    held = document_quality(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    good, bad = (held.loc[held["quality"] == x, "score"].to_numpy() for x in (1, 0))
    assert (good[:, None] > bad[None, :]).mean() > 0.99 and held["score"].between(0, 1).all()


def test_likeness_prefers_the_target(spark):
    # Made up: two vocabularies with the same sentence pattern.
    near, far = ("red fox runs " * 20, "cold sea waits " * 20)
    rows = [(1, near), (2, far), (3, None), (4, ""), *[(i, far) for i in range(5, 30)]]
    found = {r.doc_id: r.score for r in score_likeness(spark.createDataFrame(rows, "doc_id long, text string"), [near] * 3).collect()}
    assert found[1] < 0 < found[2] and found[3] == found[4] == 0


def test_likeness_knows_the_words_of_every_target_text(spark, tmp_path):
    # Made up: 4000 good texts, each of two with words of their own, and as many others.
    text = lambda kind, i: " ".join(f"{kind}{i // 2}x{j}" for j in range(6))
    rows = [(2 * i + k, text("ab"[k], i)) for i in range(4000) for k in (0, 1)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(i, 1 - i % 2, 0) for i, _ in rows], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    found = {r.doc_id: r.score for r in document_likeness(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows) and all((score < 0) == (i % 2 == 0) for i, score in found.items())


@pytest.mark.parametrize("count, high", [(700, 3), (9000, 200), (4, 9)])
def test_neighbours_equal_brute_force(spark, count, high):
    rows = np.random.default_rng(count).integers(-high, high, (count, 5))
    table = spark.createDataFrame([(i * 3, r) for i, r in enumerate(rows.tolist())], "vec_id long, vector array<long>")
    found = nearest_rows(table, table.where(F.col("vec_id") % 100 == 0), 10).collect()
    expected, ids = [], np.arange(count) * 3
    for q in np.flatnonzero(ids % 100 == 0):
        scores = rows @ rows[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:10]
        expected += [(ids[q], k + 1, ids[i], scores[i]) for k, i in enumerate(best)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_vectors_are_not_broadcast(spark, capsys):
    table = spark.range(300).select(F.col("id").alias("vec_id"), F.array("id", F.lit(1).cast("long")).alias("vector"))
    nearest_rows(table, table.where("vec_id % 100 = 0"), 3).explain()
    assert "Broadcast" not in capsys.readouterr().out
