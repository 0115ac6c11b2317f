"""Pack tokenised documents into training sequences of a fixed capacity.

Harmonic packing: a piece of a document belongs to the class of the largest k
for which k such pieces fit into one sequence, and k pieces of a class fill a
sequence. Classes don't depend on each other, so workers fill them side by
side. Documents are cut so that their pieces fall just under capacity / k, and
so little padding is left. Only the few pieces that don't fill the last
sequence of their class are packed together at the end.

Every document ends with one end token; null and empty texts are just that.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewright.llm.ranks import positions
from scorewright.llm.segments import Remembered, byte_pair_encoding, segment_starts, tokenizer_file
from scorewright.llm.stages import written
from scorewright.llm.words import flat_bytes, row_slices
from scorewright.session import table_path

CAPACITY, END = 1024, 0
_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
_worker: dict[int, Remembered] = {}


def cut_lengths(tokens: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths of a document's pieces: full sequences, then pieces that nearly divide the capacity."""
    lengths = [capacity] * (tokens // capacity)
    left = tokens % capacity
    while left:
        fit = capacity // left
        piece = left if left <= capacity // 16 or capacity - fit * left <= capacity // 64 else capacity // (fit + 1)
        lengths.append(piece)
        left -= piece
    return lengths


def _encoder(file: bytes) -> Remembered:
    """This worker's memory of encoded segments."""
    key = zlib.crc32(file)
    if key not in _worker:
        encoding = byte_pair_encoding(file)
        _worker[key] = Remembered(lambda parts: [array("I", encoding.encode(x.decode(), allowed_special="all")).tobytes() for x in parts])
    return _worker[key]


def _pieces(batches: Iterator[pa.RecordBatch], file: bytes, capacity: int) -> Iterator[pa.RecordBatch]:
    encoder, end = _encoder(file), np.array([END], "<u4").tobytes()
    for batch in batches:
        data, offsets = flat_bytes(batch.column(1))
        ids = batch.column(0).to_pylist()
        for low, high in row_slices(offsets, 1 << 20):
            part, at = data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
            starts = segment_starts(part, at)
            values, which = encoder.of(part, starts) if len(starts) else ([], np.zeros(0, int))
            which, bounds, rows = which.tolist(), np.searchsorted(starts, at).tolist(), []
            for i in range(high - low):
                tokens = memoryview(b"".join([values[j] for j in which[bounds[i] : bounds[i + 1]]]) + end)
                begin, total = 0, len(tokens) // 4
                for n in cut_lengths(total, capacity):
                    rows.append((ids[low + i], begin, n, zlib.crc32(tokens[4 * begin : 4 * (begin + n)]), total))
                    begin += n
            columns = [pa.array(x, pa.int64()) for x in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])


def _first_fit(left: pd.DataFrame, capacity: int, base: int) -> pd.DataFrame:
    """Put the longest pieces first, each into the first sequence with room."""
    left = left.sort_values(["length", "doc_id", "start", "ids_crc32"], ascending=[False, True, True, True])
    room, sequences, offsets = np.zeros(0, np.int64), [], []
    for length in left["length"]:
        fits = np.flatnonzero(room >= length)
        if not len(fits):
            room, fits = np.append(room, capacity), [len(room)]
        sequences.append(base + int(fits[0]))
        offsets.append(capacity - int(room[fits[0]]))
        room[fits[0]] -= length
    return left.assign(sequence_id=sequences, offset=offsets)


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, tokenizers: str | None = None) -> DataFrame:
    """Place every token of ``docs`` (doc_id, text) in a sequence of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, start (the document's tokens before it),
    length, ids_crc32 (of its ids as little-endian 32-bit numbers), doc_tokens,
    sequence_id and offset in the sequence. ``tokenizers`` is the folder of the
    tokenizer's file.
    """
    file = tokenizer_file(tokenizers)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    pieces = written(docs.mapInArrow(lambda it: _pieces(it, file, capacity), _PIECES), "pieces")
    fit = F.floor(F.lit(capacity) / F.col("length")).cast("int")
    pieces = pieces.withColumn("fit", fit).withColumn("piece", F.struct("doc_id", "start", "length", "ids_crc32"))
    counts = dict(pieces.groupBy("fit").count().collect())  # one row for each class
    base, first, full = 0, {}, {}
    for k in sorted(counts):
        first[k], full[k] = base, counts[k] // k * k
        base += counts[k] // k
    if not counts:
        return pieces.selectExpr(*_PIECES.replace(" long", "").split(", "), "start as sequence_id", "start as offset")
    look_up = lambda table: F.element_at(F.create_map(*[F.lit(x) for item in table.items() for x in item]), F.col("fit")).cast("long")

    placed = written(positions(pieces, "fit", "piece", sum(counts.values())).drop("piece"), "classes")
    columns = [x.split()[0] for x in _PIECES.split(", ")]
    whole = placed.where(F.col("position") < look_up(full)).withColumn("sequence_id", look_up(first) + F.floor(F.col("position") / F.col("fit")))
    before = Window.partitionBy("sequence_id").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    whole = whole.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
    # Fewer than k pieces are left of each class k, a few thousand at most.
    left = placed.where(F.col("position") >= look_up(full)).select(columns)
    left = left.groupBy(F.lit(0).alias("rest")).applyInPandas(lambda x: _first_fit(x, capacity, base), f"{_PIECES}, sequence_id long, offset long")
    return whole.select(*columns, "sequence_id", "offset").unionByName(left)


def document_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(spark.read.parquet(table_path(sf_dir, "documents")))
