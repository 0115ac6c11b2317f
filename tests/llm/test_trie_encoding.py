"""Encoding through a trie gives the tokenizers library's ids, and decoding gives the texts back."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

from scorewright.llm import trie_encoding
from scorewright.llm.segments import TOKENIZER
from scorewright.llm.trie_encoding import PrefixTrie, decode_ids, encode_texts, tokenizer_file

SCHEMA = "ids string, doc_id long, text string"


def library_ids(texts: list[str]) -> list[list[int]]:
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return [x.ids for x in library.encode_batch(texts, add_special_tokens=False)]


def test_texts_round_trip(spark, docs, texts):
    expected = dict(zip(texts, library_ids([t or "" for t in texts.values()]), strict=True))
    encoded = encode_texts(docs)
    found = {r.doc_id: (r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) for r in encoded.collect()}
    assert found == {i: (len(ids), ids) for i, ids in expected.items()}
    assert {r.doc_id: r.text for r in decode_ids(encoded).collect()} == {i: t or "" for i, t in texts.items()}


def test_repeated_rows_null_ids_and_an_empty_table(spark):
    rows = [("own", None, "the same"), ("own", None, "the same"), (None, 4, None)]
    found = encode_texts(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r.doc_id is None, r.n_tokens) for r in found.collect()) == [(False, 0), (True, 2), (True, 2)]
    assert decode_ids(encode_texts(spark.createDataFrame([], SCHEMA))).collect() == []


def test_odd_characters_long_words_and_a_trie_that_starts_anew(monkeypatch):
    monkeypatch.setattr(trie_encoding, "MOST_NODES", 300)
    monkeypatch.setattr(trie_encoding, "MOST_PAIRS", 50)
    chance, trie = random.Random(11), PrefixTrie(tokenizer_file())
    ranges = [(32, 127), (128, 0x2FF), (0x4E00, 0x4F00), (0x1F600, 0x1F640), (9, 33)]
    texts = ["".join(chr(chance.randrange(*chance.choice(ranges))) for _ in range(120)) for _ in range(60)]
    texts += ["-" * 2500, "ab" * 900, "don't  we'll\n\n\t1234567890", "x<|endoftext|><|endoftext|> y"]
    for i in range(0, len(texts), 8):
        found = [np.frombuffer(x, "<u4").tolist() for x in trie.texts([t.encode() for t in texts[i : i + 8]])]
        assert found == library_ids(texts[i : i + 8])
