"""The draw towards a target, against a plain count of every n-gram."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import xxhash

from scorewright.llm import importance
from scorewright.llm.importance import NGramTable, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BUCKETS = 10_000


def grams(text: str | None) -> list[str]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]


def bucket(gram: str) -> int:
    return zlib.crc32(gram.encode()) % BUCKETS


def expected(texts: dict[int, str | None], target: list[str | None], percent: int = 25) -> dict[int, tuple]:
    rows, wanted = (Counter(bucket(g) for t in part for g in grams(t)) for part in (texts.values(), target))
    all_rows, all_wanted = rows.total() + BUCKETS, wanted.total() + BUCKETS
    found = {}
    for i, text in texts.items():
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * all_rows / ((rows[b] + 1) * all_wanted))) for b in map(bucket, grams(text))]
        weight = sum(gains) // len(gains) if gains else 0
        chance = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        found[i] = len(gains), weight, weight + math.floor(-1000 * math.log(-math.log(chance)))
    able = sorted((-found[i][2], i) for i in texts if len(grams(texts[i])) >= 39)  # 20 words and 19 pairs
    ranks = {i: n + 1 for n, (_, i) in enumerate(able[: percent * len(able) // 100])}
    return {i: (*x, ranks.get(i)) for i, x in found.items()}


def test_draw_equals_a_plain_count(spark, docs, texts, monkeypatch):
    target = [None, "", *[t for t in texts.values() if t][5:12], "Été 2024, l'ÉTÉ"]
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    rows = {tuple(r)[0]: tuple(r)[1:] for r in resample(docs, wanted).collect()}
    assert rows == expected(texts, target)


def test_long_texts_in_parts_have_the_same_ngrams(monkeypatch, texts):
    monkeypatch.setattr(importance, "PART", 64)
    for text in [*filter(None, texts.values()), "x" * 300 + " y " + "é" * 200 + " zz y " * 40]:
        raw = np.frombuffer(text.encode(), np.uint8)
        found = Counter()
        for _, rows, table in importance._tables(raw, np.array([0, len(raw)])):
            first = table.owner[table.used]
            found.update({table.raw[table.starts[i] : table.ends[i]].decode(): n for i, n in zip(first, table.counts.tolist(), strict=True)})
            assert not rows.any()
        assert found == Counter(grams(text))


def test_table_tells_strings_apart_and_hashes_as_xxhash64():
    words = [b"a", b"ab", b"abcdefgh", b"abcdefghi", b"a", b"x" * 24, b"x" * 25, b"x" * 40, b"x" * 25, b"abcdefgh"]
    raw = np.frombuffer(b"".join(words), np.uint8)
    ends = np.cumsum([len(w) for w in words])
    table = NGramTable(raw, ends - [len(w) for w in words], ends)
    assert [words.index(w) for w in words] == [table.slots.tolist().index(s) for s in table.slots]
    assert table._hashes().tolist() == [xxhash.xxh64_intdigest(w + bytes(-len(w) % 8)) for w in words]


def test_odd_tables(spark):
    schema, words = "place string, doc_id long, text string, score string", " ".join(f"w{i}" for i in range(20))
    rows = [("own", 1, words, "x"), ("own", 1, words, "x"), (None, None, words, None), ("own", 2, words[:-4], None), ("own", 3, None, None)]
    found = resample(spark.createDataFrame(rows, schema), spark.createDataFrame([], "text string"), percent=100).collect()
    assert sorted((r.doc_id or 0, r.n_features, r.rank or 0) for r in found) == [(0, 39, 0), (1, 39, 1), (1, 39, 2), (2, 37, 0), (3, 0, 0)]
    assert resample(spark.createDataFrame([], schema), spark.createDataFrame([(words,)], "text string")).collect() == []
