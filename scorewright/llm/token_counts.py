"""Token counts of whole texts by a compiled finite-state transducer.

Texts are cut before spaces, where the transducer is back in its start state.
The state maps of the chunks are therefore constant, and composing them by a
prefix scan is a running sum of their counts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.llm.segments import Remembered, segment_starts, tokenizer_file
from scorewright.llm.transducer import TokenCounter
from scorewright.llm.words import flat_bytes, row_slices
from scorewright.session import table_path

_worker: dict[int, Remembered] = {}


def _counter(file: bytes) -> Remembered:
    """This worker's transducer and its counts of segments."""
    key = zlib.crc32(file)
    if key not in _worker:
        counter = TokenCounter(file)
        _worker[key] = Remembered(lambda parts: [counter.count(x) for x in parts])
    return _worker[key]


def _counts(batches: Iterator[pa.RecordBatch], file: bytes) -> Iterator[pa.RecordBatch]:
    counter = _counter(file)
    for batch in batches:
        data, offsets = flat_bytes(batch.column(1))
        for low, high in row_slices(offsets, 1 << 20):
            part, at = data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
            starts = segment_starts(part, at)
            scan = np.zeros(len(starts) + 1, np.int64)
            if len(starts):
                values, which = counter.of(part, starts)
                np.cumsum(np.array(values)[which], out=scan[1:])
            tokens = np.diff(scan[np.searchsorted(starts, at)])
            yield pa.RecordBatch.from_arrays([batch.column(0)[low:high], pa.array(np.diff(at)), pa.array(tokens)], names=["doc_id", "n_bytes", "n_tokens"])


def count_tokens(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """UTF-8 bytes and tokens of every text of ``docs`` (doc_id, text): doc_id, n_bytes, n_tokens.

    Null counts as empty. ``tokenizers`` is the folder of the tokenizer's file.
    """
    file = tokenizer_file(tokenizers)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    return docs.mapInArrow(lambda it: _counts(it, file), "doc_id long, n_bytes long, n_tokens long")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of all documents, and whether they exceed 512 tokens."""
    counts = count_tokens(spark.read.parquet(table_path(sf_dir, "documents")))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)
