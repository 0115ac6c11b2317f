"""The pipeline's stages on small invented documents with odd rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline
from scorewright.llm.identity import with_own_ids
from scorewright.llm.labelled import sample_texts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, size long, take string"


def prose(seed: int, n: int = 90) -> str:
    """Made up for the tests: words of random syllables."""
    chance = random.Random(seed)
    return " ".join("".join(chance.choice(["ri", "co", "to", "se", "ma", "wi", "ver", "ket"]) for _ in range(chance.randint(1, 4))) for _ in range(n))


def rows_of(*ids_and_texts):
    return [(i, t, None if k % 3 else "en", None if k % 4 else "web", len(t or ""), "own", -1, "own") for k, (i, t) in enumerate(ids_and_texts)]


def test_every_row_gets_an_id(spark):
    rows = rows_of((1, "a"), (1, "a"), (2, "b"), (2, "c"), (None, "d"), (None, "d"), (None, None), (3, None))
    found = [(r.doc_id, r.text) for r in with_own_ids(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted((t or "") for _, t in found) == ["", "", "a", "b", "c", "d"] and len({i for i, _ in found}) == 6
    assert (1, "a") in found and (3, None) in found and len({i for i, _ in found} & {2}) == 1


def test_stages_decide_by_their_rules(spark, tmp_path):
    shared = prose(1000, 40)
    clean = [(i, prose(i)) for i in range(40)]
    copies = [(100 + i, prose(i)) for i in range(5)] + [(None, prose(50)), (None, prose(50)), (7, prose(7))]
    passages = [(200 + i, f"{prose(300 + i, 60)} {shared} {prose(400 + i, 60)}") for i in range(4)]
    bad = [(500, None), (501, "few words"), (502, "again and " * 60), (503, " ".join(w + "$$$" for w in prose(9, 200).split()))]
    docs = spark.createDataFrame(rows_of(*clean, *copies, *passages, *bad), SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    kept = {}
    for name, stage in pipeline.STAGES[:-1]:
        docs = pipeline.written(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == [x.split()[0] for x in SCHEMA.split(", ")] and {r["row"] for r in docs.select("row").distinct().collect()} == {"own"}
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept["quality rules"].values()) == {t for _, t in clean + copies + passages}
    assert Counter(kept["near duplicates"].values()) == Counter({t for _, t in clean + copies + passages})
    assert sum(shared in t for t in kept["repeated passages"].values()) == 1
    assert all(kept["repeated passages"][i] == t for i, t in clean if i >= 5)

    packed = pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(kept["source mix"]) and all(r.offset + r.length <= 1024 for r in packed)


def test_empty_tables_pass_every_stage(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("long", [1, 9])
def test_long_texts_leave_room_for_others(spark, long):
    rows = [(i, "x" * 2000 if i < long else f"text {i}") for i in range(10)]
    labels = spark.createDataFrame([(i, 1) for i in range(10)], "doc_id long, label int")
    found = sample_texts(spark.createDataFrame(rows, "doc_id long, text string"), labels, 100, 1000)
    assert sorted(found["text"]) == [t for _, t in rows[long:]] and found["share"].sum() == 10
