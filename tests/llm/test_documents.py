"""Corpus operators against brute force on small invented documents."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from scorewright.llm.mixing import highest_quotients, mix_sources, mixed_texts
from scorewright.llm.near_duplicates import near_duplicate_groups
from scorewright.llm.packing import cut_lengths, pack_documents
from scorewright.llm.perplexity import judge_texts, kneser_ney
from scorewright.llm.sharding import balanced_shards
from scorewright.llm.substrings import LENGTH, remove_repeats
from scorewright.llm.token_counts import count_tokens

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def shingles(text: str | None, size: int) -> set:
    words = WORDS.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_near_duplicate_groups_are_all_linked_sets(docs, texts, size, percent):
    sets, group = {i: shingles(t, size) for i, t in texts.items()}, {i: i for i in texts}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = near_duplicate_groups(docs, size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(sets[i]), group[i], group[i] == i) for i in texts}


def test_large_families_are_compared_in_blocks(spark, monkeypatch):
    from scorewright.llm import near_duplicates

    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 6)
    # Made up: each text differs from the one before in two words, so that only neighbours are alike.
    rows = [(i, " ".join(f"w{j if j >= 2 * i else j + 1000}" for j in range(100))) for i in range(40)]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 1, 95)
    assert {r.component_id for r in found.collect()} == {0}


def test_repeats_are_removed_byte_by_byte(docs, texts):
    data, first, expected = {i: (t or "").encode() for i, t in texts.items()}, {}, {}
    for i in sorted(data):
        gone = bytearray(len(data[i]))
        for j in range(len(data[i]) - LENGTH + 1):
            if first.setdefault(data[i][j : j + LENGTH], i) < i:
                gone[j : j + LENGTH] = b"\1" * LENGTH
        kept = bytes(b for b, g in zip(data[i], gone) if not g)
        expected[i] = (len(gone), sum(gone), sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone)), hashlib.sha256(kept).hexdigest())
    found = remove_repeats(docs, with_text=True).collect()
    assert {r.doc_id: tuple(r)[1:5] for r in found} == expected
    assert all(r.text == (texts[r.doc_id] or "") for r in found if not r.n_removed)


def test_packing_places_every_token_once(docs, texts, tokenizer):
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for i, t in texts.items()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs).collect():
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes()) and r.doc_tokens == len(ids[r.doc_id])
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts, whole in [*((pieces[i], len(ids[i])) for i in ids), *((s, None) for s in sequences.values())]:
        end = 0
        for start, length in sorted(parts):
            assert start == end and length > 0
            end += length
        assert end == whole or whole is None and end <= 1024
    assert all(sum(cut_lengths(n)) == n for n in range(3000))


def test_token_counts_equal_the_tokenizer(docs, texts, tokenizer):
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs).collect()}
    assert found == {i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in texts.items()}


def test_rule_figures(docs, texts):
    def figures(text):
        words, lines = WORDS.findall(text), [x for x in text.split("\n") if WORDS.search(x)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts = Counter(windows)
        again = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again)

    found = judge_texts(docs).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found} == {i: figures(t or "") for i, t in texts.items()}
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) and not (r.kept and r.base_failed) for r in found)


def test_source_code_is_kept_and_symbol_junk_is_not(spark):
    # Made up: plain sentences, formulas with a few symbols, and words with symbols stuck to them.
    chance = random.Random(3)
    word = lambda: chance.choice(["ri", "co", "to", "se", "ma", "wi"]) + chance.choice(["ver", "unt", "tal", "ven", "ket", "dow"])
    end = {0: lambda: "", 1: lambda: chance.choice([*[""] * 15, " *", " <", " &"]), 2: lambda: "$$$"}
    rows = [(i, " ".join(word() + end[max(0, i % 10 - 7)]() for _ in range(200)), "en") for i in range(300)]
    found = {r.doc_id: r.kept for r in judge_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert found == {i: i % 10 < 9 for i in range(300)}


def test_junk_goes_and_tables_stay(spark):
    # Made up: sentences, some with a table below them; then words with symbols between them or stuck to them.
    chance = random.Random(3)
    word = lambda: "".join(chance.choice(["ri", "co", "to", "se", "ma", "wi", "ver", "unt", "tal", "ket"]) for _ in range(chance.randint(1, 4)))
    words = lambda n: " ".join(word() for _ in range(n))
    kinds = [lambda: words(200)] * 17 + [
        lambda: words(120) + "\n|---|---|\n" + "\n".join(f"| {words(4)} | {words(5)} |" for _ in range(6)),
        lambda: " | ".join(word() for _ in range(200)),
        lambda: " ".join(word() + chance.choice(["$$$", "###", "%%%", "&&&"]) for _ in range(200)),
    ]
    rows = [(i, kinds[i % 20](), "en") for i in range(400)]
    found = {r.doc_id: r.kept for r in judge_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert found == {i: i % 20 < 18 for i in range(400)}


def test_copies_do_not_narrow_the_bands(spark):
    # Made up: most rows are one text, which must not make all others look unusual.
    chance = random.Random(4)
    text = lambda: " ".join("".join(chance.choice(["ri", "co", "to", "se", "ma"]) for _ in range(chance.randint(1, 4))) for _ in range(60))
    rows = [(i, t, None) for i, t in enumerate([text()] * 300 + [text() for _ in range(60)])]
    assert all(r.kept for r in judge_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect())


def test_kneser_ney_probabilities_sum_to_one():
    chance = np.random.default_rng(1)
    grams = chance.choice(6**3, 90, replace=False)
    model = np.exp(kneser_ney(grams, chance.integers(1, 9, 90).astype(float), 6)).reshape(36, 6)
    assert np.allclose(model.sum(1), 1, atol=1e-5) and (model > 0).all()


def test_mix_meets_its_targets(docs, texts):
    mix = mix_sources(docs, block_words=1).collect()
    assert {r.doc_id: r["size"] for r in mix} == {i: len(WORDS.findall(t or "")) for i, t in texts.items()}
    assert all(r.taken <= 3 * r["size"] for r in mix) and mix == mix_sources(docs, block_words=1).collect()
    taken, targets = Counter(), {}
    for r in mix:
        taken[r.doc_id % 5] += r.taken
        targets[r.doc_id % 5] = r.target
    assert sum(targets.values()) == pytest.approx(sum(r["size"] for r in mix))
    assert all(abs(taken[s] - t) <= 2 for s, t in targets.items())
    assert sum(len(WORDS.findall(r.text)) for r in mixed_texts(docs, block_words=1).collect()) == sum(taken.values())


def test_seats_go_to_the_highest_quotients(spark):
    parties = spark.createDataFrame([(5300.0,), (2400.0,), (2310.0,), (0.0,)], "votes double")
    # By hand: 5300 / 1, 3, 5, 2400 / 1, 3 and 2310 / 1, 3 are the seven highest.
    assert [r.seats for r in highest_quotients(parties, 7).orderBy("votes").collect()] == [0, 2, 2, 3]


def test_shards_are_even_and_keep_equal_texts_together(docs, texts):
    found = {r.doc_id: r for r in balanced_shards(docs, 4).collect()}
    shards = defaultdict(list)
    for i, r in found.items():
        shards[r.shard].append(r.slot)
        assert (r["size"], r.text_crc32) == (len((texts[i] or "").encode()) + 1, zlib.crc32((texts[i] or "").encode()))
    assert all(sorted(s) == list(range(len(s))) for s in shards.values()) and max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    homes = defaultdict(set)
    for i, t in texts.items():
        homes[t or ""].add(found[i].shard)
    assert set(map(len, homes.values())) == {1}


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    for operator in (near_duplicate_groups, remove_repeats, pack_documents, count_tokens, judge_texts, mix_sources, mixed_texts, balanced_shards):
        assert operator(none).count() == 0
