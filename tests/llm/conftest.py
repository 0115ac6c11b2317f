"""Small invented documents with odd rows, and brute-force helpers."""

from __future__ import annotations

import random

import pytest

SCHEMA = "text string, doc_id long, lang string, source string, size long, bucket string"


def invented_texts(seed: int = 5) -> list[str | None]:
    """Made up for the tests: random words, exact and near copies, shared passages, empty and very long texts."""
    chance = random.Random(seed)
    word = lambda: "".join(chance.choice(["ka", "lo", "mi", "té", "ru", "Sa", "日"]) for _ in range(chance.randint(1, 4)))
    text = lambda n: " ".join(word() + chance.choice(["", "", "", ".", ",\n"]) for _ in range(n))
    passage, texts = text(40), [None, "", "  \n\t ", "one", "two words", "!" * 3000, "a <|endoftext|> b", text(9000)]
    for _ in range(25):
        first = text(chance.randint(30, 160))
        words = first.split(" ")
        words[chance.randrange(len(words))] = word()
        texts += [first, first, " ".join(words), text(20) + " " + passage + " " + text(5), text(60)]
    return texts


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    return {7 * i + 3: text for i, text in enumerate(invented_texts())}


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns in another order and extra ones whose names operators use inside."""
    rows = [(t, i, [None, "aa", "bb"][i % 3], [None, "x", "y", "z", "é"][i % 5], None, "own") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()
