"""Passage removal handles texts in slices that stay small however long they are."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import zstandard

from scorewright.llm.substrings import _cut, anchor_runs


def peak(run, *args) -> int:
    tracemalloc.start()
    run(*args)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return most


def test_anchors_take_little_memory_at_once():
    # Made up: random letters.
    data = np.random.default_rng(3).integers(97, 123, 1 << 20).astype(np.uint8)
    offsets = np.array([0, len(data)])
    anchor_runs(data[:100], np.array([0, 100]))
    assert peak(anchor_runs, data, offsets) < 16 * len(data)


def test_cutting_takes_memory_in_proportion_to_what_is_removed():
    # Made up: one long text without anything to remove.
    text = zstandard.compress(b"made up " * (1 << 17))
    texts = pa.table({"doc_id": pa.array([1]), "text": pa.array([text], pa.binary()), "bucket": pa.array([0], pa.int32())})
    none = pa.table({"bucket": pa.array([0], pa.int32()), "parcel": pa.array([None], pa.binary()), "copy": pa.array([None], pa.int64())})
    assert peak(_cut, texts, none, False) < 8 << 20
