"""Repairs of conversations, against a search that tries edits turn by turn. All chat turns are made up for the tests."""

from __future__ import annotations

import heapq
import itertools
import random

from scorewright.llm.dialogue_repair import cheapest_edits, repair_dialogues

SCHEMA = "text string, at string, conv_id long, role string, turn long, copies string"


def searched(turns: str) -> tuple[int, str]:
    """Cheapest edits by a search over (turns read, roles still allowed), cheapest path first."""
    heap, done = [(0, "", 0, "begin")], set()
    follow = {"begin": "su", "s": "u", "u": "a", "a": "u"}
    while heap:
        cost, audit, i, last = heapq.heappop(heap)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(turns) and last in ("begin", "a"):
            return cost, audit
        for role in follow[last]:
            if role != "s":
                heapq.heappush(heap, (cost + 5, audit + "I", i, role))
            if i < len(turns) and turns[i] != "x":
                cut_off = 5 * (turns[i].isupper() or turns[i] == "_")
                if turns[i].lower() == role:
                    heapq.heappush(heap, (cost + cut_off, audit + "K", i + 1, role))
                if role != "s":
                    heapq.heappush(heap, (cost + cut_off + 1, audit + "R", i + 1, role))
        if i < len(turns):
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, last))
    raise AssertionError


def test_cheapest_edits_equal_a_search():
    kinds = "suaSUA-_x"
    for n in range(5):
        for turns in itertools.product(kinds, repeat=n):
            assert cheapest_edits("".join(turns)) == searched("".join(turns)), turns
    chance = random.Random(2)
    for n in (7, 20, 65, 300):
        turns = "".join(chance.choice(kinds + "uauaua") for _ in range(n))
        assert cheapest_edits(turns) == searched(turns)


def mend(spark, rows):
    report, mended = repair_dialogues(spark.createDataFrame([(t, None, c, r, n, "own") for c, n, r, t in rows], SCHEMA))
    texts = {}
    for row in sorted(mended.collect(), key=lambda r: (r.conv_id or -1, r.position)):
        texts.setdefault(row.conv_id, []).append((row.role, row.text))
    return {r.conv_id: tuple(r)[1:] for r in report.collect()}, texts


def test_faults_edits_and_texts(spark):
    rows = [
        (1, 0, "user", "Why?"), (1, 1, "assistant", "So."),
        (2, 0, "system", "Be kind."), (2, 2, "user", "Hm."), (2, 3, "user", "And?"), (2, 5, "assistant", " \t"),
        (3, 0, "user", "One."), (3, 0, "user", "One."), (3, 1, "assistant", "no end"), (3, 4, "user", "One."),
        (4, None, None, None), (4, None, "assistant", "Hello!\n"),
        (None, 7, "tool", "Fact."), (None, 9, "assistant", "Yes."),
    ]
    report, texts = mend(spark, rows)
    #                gaps, blank, duplicate, truncated, illegal, cost, audit
    assert report[1] == (0, 0, 0, 0, 0, 0, "KK") and texts[1] == [("user", "Why?"), ("assistant", "So.")]
    assert report[2] == (2, 1, 0, 0, 1, 3, "KKRD") and texts[2] == [("system", "Be kind."), ("user", "Hm."), ("assistant", "And?")]
    assert report[3] == (2, 0, 2, 1, 1, 8, "DDDD") and 3 not in texts
    assert report[4] == (0, 1, 0, 0, 1, 4, "DD")
    assert report[None] == (1, 0, 0, 0, 1, 1, "RK") and texts[None] == [("user", "Fact."), ("assistant", "Yes.")]


def test_one_long_conversation_and_an_empty_table(spark):
    rows = [(5, i, ("user", "assistant")[i % 2], f"Line {i}.") for i in range(3000)] + [(5, 3000, "user", "Same.")] * 2000
    report, texts = mend(spark, rows)
    assert report[5] == (0, 0, 1999, 0, 1999, 4000, "K" * 3000 + "D" * 2000) and len(texts[5]) == 3000
    assert mend(spark, []) == ({}, {})
