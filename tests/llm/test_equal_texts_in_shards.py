"""Groups of equal texts stay in one shard, whether or not other documents are there to make room. The texts are made up."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from scorewright.llm.sharding import balanced_shards


def dealt(spark, sizes: list[int], shards: int) -> tuple[Counter, dict[str, set[int]]]:
    rows = [(i, g) for i, g in enumerate(f"text {g}" for g, n in enumerate(sizes) for _ in range(n))]
    found, texts = balanced_shards(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), shards).collect(), dict(rows)
    homes = defaultdict(set)
    for r in found:
        homes[texts[r.doc_id]].add(r.shard)
    return Counter(r.shard for r in found), homes


@pytest.mark.parametrize("others", [0, 100])
def test_pairs_stay_together(spark, others):
    counts, homes = dealt(spark, [2] * 800 + [1] * others, 16)
    assert max(counts.values()) - min(counts.values()) <= 1 and len(counts) == 16
    # Shards of an odd number of rows cannot hold pairs only.
    forced = 0 if others else sum(n % 2 for n in counts.values()) // 2
    assert sum(len(h) > 1 for h in homes.values()) <= forced


def test_a_large_group_fills_whole_shards(spark):
    counts, homes = dealt(spark, [700, *[3] * 150, *[1] * 450], 8)
    assert set(counts.values()) == {200}
    assert len(homes.pop("text 0")) <= 5 and all(len(h) == 1 for h in homes.values())
