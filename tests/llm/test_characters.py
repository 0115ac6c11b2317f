"""Perplexity tells characters of every alphabet apart."""

from __future__ import annotations

import random

import numpy as np

from scorewright.llm.perplexity import code_points, judge_texts


def test_code_points_are_whole_characters():
    text = "a\té日🙂\x7fz"
    assert code_points(np.frombuffer(text.encode(), np.uint8))[0].tolist() == [ord(c) for c in "a é日🙂 z"]


def test_scrambled_characters_are_unusual_in_any_alphabet(spark):
    # Made up: words of Chinese characters, without a meaning. In every 20th text, characters are swapped for others 32 or 64 code points on.
    chance = random.Random(6)
    words = ["".join(chr(0x4E00 + chance.randrange(2000)) for _ in range(chance.randint(1, 4))) for _ in range(80)]
    swap = lambda text: "".join(c if c == " " else chr(ord(c) + chance.choice([0, 32, 64])) for c in text)
    texts = [" ".join(chance.choice(words) for _ in range(150)) for _ in range(200)]
    rows = [(i, text if i % 20 else swap(text), "zh") for i, text in enumerate(texts)]
    found = {r.doc_id: r.kept for r in judge_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert found == {i: i % 20 > 0 for i in range(200)}
