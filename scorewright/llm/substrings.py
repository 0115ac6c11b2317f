"""Remove long byte strings that also start in an earlier document.

Every window of ``LENGTH`` bytes holds an anchor: its least hashed 16-byte
string. Equal windows have equal anchors at the same place, so only text around
anchors that occur in several documents needs to be compared.

The comparison builds a suffix order column by column, for many pieces of text
at once: pieces are laid side by side on their anchors, and each round puts one
more symbol in front of every piece and updates the order by a stable sort on
that symbol, as in inserting it into a Burrows-Wheeler transform. Neighbours in
the order with a common prefix of ``LENGTH`` show equal windows. Pieces are
short, so the number of rounds doesn't depend on the length of documents.

Documents are first compared inside buckets of bounded size; only the first
occurrence of a window in its bucket is compared with other buckets. A passage
that most documents share is therefore sent once for each bucket.

Null texts count as empty. doc_id must be unique; exact copies are found by
their digests and compared no further.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.llm.stages import written
from scorewright.llm.words import flat_bytes, mix, powers
from scorewright.session import table_path

LENGTH, ANCHOR = 50, 16
#: Windows that can share an anchor, and the width of a piece around it.
SHARED = LENGTH - ANCHOR + 1
WIDTH = SHARED - 1 + LENGTH
BUCKET_BYTES, FLUSH = 4 << 20, 64 << 20
#: Bytes and pieces handled at once. Their arrays fit a core's cache, as tasks side by side share the way to memory.
SEGMENT, PIECES = 1 << 15, 1 << 13
_PLACE = np.uint64((1 << 24) - 1)
_BITS = np.uint64(1) << np.arange(SHARED, dtype=np.uint64)

_PARCEL = "bucket int, parcel binary"


def _pack(*arrays: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(pickle.dumps(arrays))


def _unpack(parcels: pa.ChunkedArray) -> list[np.ndarray]:
    """The arrays of all parcels, joined."""
    reader = zstandard.ZstdDecompressor()
    return [np.concatenate(x) for x in zip(*(pickle.loads(reader.decompress(p.as_buffer())) for p in parcels), strict=True)]


def _parcels(buckets: np.ndarray, *arrays: np.ndarray) -> tuple[list[int], list[bytes]]:
    """One parcel of the arrays' rows for each bucket."""
    order = np.argsort(buckets, kind="stable")
    found, first = np.unique(buckets[order], return_index=True)
    return found.tolist(), [_pack(*(x[rows] for x in arrays)) for rows in np.split(order, first[1:]) if len(rows)]


def anchor_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: the anchor's 40-bit hash and position, the run's first window and its count."""
    up, down = powers(SEGMENT + WIDTH)
    found = []
    for low in range(0, max(len(data) - LENGTH + 1, 0), SEGMENT):
        part = data[low : low + SEGMENT + LENGTH - 1]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[: len(part)])))
        hashes = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * down[: len(part) - ANCHOR + 1])
        # Hash and position in one number: the least is the leftmost among equals.
        least = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while span < SHARED:
            step = min(span, SHARED - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        whole = np.ones(len(least) + 1, bool)
        ends = offsets[np.searchsorted(offsets, low, "right") : np.searchsorted(offsets, low + len(part), "right")] - low
        change = np.bincount(np.clip(ends - LENGTH + 1, 0, len(least)), minlength=len(least) + 1) - np.bincount(np.minimum(ends, len(least)), minlength=len(least) + 1)
        whole = np.cumsum(change)[:-1] <= 0
        new = np.ones(len(least), bool)
        new[1:] = (least[1:] != least[:-1]) | (whole[1:] != whole[:-1])
        starts = np.flatnonzero(new)
        counts = np.diff(np.append(starts, len(least)))
        starts, counts = starts[whole[starts]], counts[whole[starts]]
        found.append((least[starts] >> np.uint64(24), (least[starts] & _PLACE).astype(np.int64) + low, starts + low, counts))
    if not found:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def earlier_windows(pieces: np.ndarray, windows: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which windows of the pieces also occur in a piece of a smaller document.

    ``pieces`` holds a row of ``WIDTH`` bytes for each piece; bit c of
    ``windows`` says that the window from column c on takes part.
    """
    columns, order = np.ascontiguousarray(pieces.T), np.arange(len(pieces))
    found = np.zeros(len(pieces), np.uint64)
    for column in range(WIDTH - 1, -1, -1):
        order = order[np.argsort(columns[column][order], kind="stable")]
        if column < SHARED:
            rows = order[(windows[order] & _BITS[column]) != 0]
            if len(rows) > 1:
                held = pieces[rows, column : column + LENGTH]
                heads = np.flatnonzero(np.concatenate(([True], (held[1:] != held[:-1]).any(1))))
                least = np.repeat(np.minimum.reduceat(docs[rows], heads), np.diff(np.append(heads, len(rows))))
                found[rows[docs[rows] > least]] |= _BITS[column]
    return found


def found_earlier(values: np.ndarray, pieces: np.ndarray, windows: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """``earlier_windows``, a few anchors at a time; ``values`` are the pieces' anchors."""
    found, order = np.zeros(len(pieces), np.uint64), np.argsort(values)
    values = values[order]
    ends = np.append(np.flatnonzero(values[1:] != values[:-1]) + 1, len(values))
    low = 0
    while low < len(values):
        high = int(ends[np.searchsorted(ends, min(low + PIECES, len(values)))])
        rows = order[low:high]
        found[rows] = earlier_windows(pieces[rows], windows[rows], docs[rows])
        low = high
    return found


def _ranges(found: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, begin and end of the bytes that runs of found windows cover."""
    some = np.flatnonzero(found)
    rows, columns = np.nonzero((found[some, None] & _BITS[None, :]) != 0)
    rows = some[rows]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (columns[1:] != columns[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(rows)) - 1
    begin = places[rows] - (SHARED - 1) + columns
    return rows[first], begin[first], begin[last[: len(first)]] + LENGTH


def _anchors(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Parcels of (anchor, document, document's bucket) for each bucket of anchors."""
    held, size = [], 0

    def flush() -> pa.RecordBatch:
        values, docs, homes = (np.concatenate(x) for x in zip(*held, strict=True))
        keys, parcels = _parcels((values % np.uint64(buckets)).astype(np.int32), values, docs, homes)
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.int32()), pa.array(parcels, pa.binary())], names=["bucket", "parcel"])

    for batch in batches:
        data, offsets = flat_bytes(batch.column(1))
        ids, homes = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 2))
        values, _, starts, _ = anchor_runs(data, offsets)
        owner = np.searchsorted(offsets, starts, "right") - 1
        held.append((values, ids[owner], homes[owner]))
        size += len(data)
        if size > FLUSH:
            yield flush()
            held, size = [], 0
    if held:
        yield flush()


def _shared_anchors(table: pa.Table) -> pa.Table:
    """Anchors that occur in several documents, for each bucket of documents that has them."""
    values, docs, homes = _unpack(table.column("parcel"))
    order = np.argsort(values)
    values, docs, homes = values[order], docs[order], homes[order]
    heads = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.zeros(0, int)
    keys, parcels = [], []
    if len(heads):
        several = np.minimum.reduceat(docs, heads) != np.maximum.reduceat(docs, heads)
        several = np.repeat(several, np.diff(np.append(heads, len(values))))
        keys, parcels = _parcels(homes[several], values[several])
    return pa.table({"bucket": pa.array(keys, pa.int32()), "parcel": pa.array(parcels, pa.binary())})


def _pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        texts = [compressor.compress(t.as_buffer() if t.is_valid else b"") for t in batch.column(1).cast(pa.large_binary())]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary()), batch.column(2)], names=["doc_id", "text", "bucket"])


def _open_texts(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids in order, and their texts as bytes and offsets."""
    table, reader = table.sort_by("doc_id"), zstandard.ZstdDecompressor()
    texts = [reader.decompress(t.as_buffer()) for t in table.column("text")]
    return table.column("doc_id").to_numpy(), np.frombuffer(b"".join(texts), np.uint8), np.concatenate(([0], np.cumsum(list(map(len, texts)), dtype=np.int64)))


def cut_pieces(data: np.ndarray, places: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The text around each place, as a row of ``WIDTH`` bytes that are zero outside columns ``first`` to ``last``."""
    padded = np.concatenate((np.zeros(SHARED - 1, np.uint8), data, np.zeros(WIDTH, np.uint8)))
    pieces = np.lib.stride_tricks.sliding_window_view(padded, WIDTH)[places]
    columns, first, last = np.arange(WIDTH, dtype=np.uint8), first.astype(np.uint8)[:, None], last.astype(np.uint8)[:, None]
    return np.multiply(pieces, (columns >= first) & (columns < last), out=pieces)


def _compare_bucket(texts: pa.Table, marks: pa.Table, buckets: int) -> pa.Table:
    """Compare a bucket's documents; ranges found (kind 0), and first occurrences for other buckets (kind 1)."""
    out = {"kind": [], "bucket": [], "parcel": []}
    copies, parcels = marks.column("copy").drop_null(), marks.column("parcel").drop_null()
    if len(texts) and len(parcels):
        home = texts.column("bucket")[0].as_py()
        ids, data, offsets = _open_texts(texts.filter(pa.compute.invert(pa.compute.is_in(texts.column("doc_id"), copies.combine_chunks()))))
        values, places, starts, counts = anchor_runs(data, offsets)
        shared = np.sort(_unpack(parcels)[0])
        kept = shared[np.minimum(np.searchsorted(shared, values), len(shared) - 1)] == values
        values, places, starts, counts = values[kept], places[kept], starts[kept], counts[kept]
        owner = np.searchsorted(offsets, starts, "right") - 1
        first = starts - places + SHARED - 1
        pieces = cut_pieces(data, places, first, first + counts + LENGTH - 1)
        windows = ((np.uint64(1) << counts.astype(np.uint64)) - np.uint64(1)) << first.astype(np.uint64)
        docs, places = ids[owner], places - offsets[owner]
        found = found_earlier(values, pieces, windows, docs)
        rows, begin, end = _ranges(found, places)
        if len(rows):
            out["kind"], out["bucket"], out["parcel"] = [0], [home], [_pack(docs[rows], begin, end)]
        left = windows & ~found
        sent = np.flatnonzero(left)
        homes = np.full(len(sent), home, np.int32)
        keys, parcels = _parcels((values[sent] % np.uint64(buckets)).astype(np.int32), values[sent], pieces[sent], left[sent], docs[sent], places[sent], homes)
        out = {"kind": out["kind"] + [1] * len(keys), "bucket": out["bucket"] + keys, "parcel": out["parcel"] + parcels}
    return pa.table({"kind": pa.array(out["kind"], pa.int32()), "bucket": pa.array(out["bucket"], pa.int32()), "parcel": pa.array(out["parcel"], pa.binary())})


def _compare_buckets(table: pa.Table) -> pa.Table:
    """Compare the first occurrences that buckets sent; ranges found, for each bucket of documents."""
    values, pieces, windows, docs, places, homes = _unpack(table.column("parcel"))
    rows, begin, end = _ranges(found_earlier(values, pieces, windows, docs), places)
    keys, parcels = _parcels(homes[rows], docs[rows], begin, end) if len(rows) else ([], [])
    return pa.table({"bucket": pa.array(keys, pa.int32()), "parcel": pa.array(parcels, pa.binary())})


def merge_ranges(rows: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of the same row that overlap or touch, as one; rows lie one after another."""
    order = np.argsort(begin)
    rows, begin, end = rows[order], begin[order], np.maximum.accumulate(end[order])
    new = np.ones(len(rows), bool)
    new[1:] = (begin[1:] > end[:-1]) | (rows[1:] != rows[:-1])
    return rows[new], begin[new], end[np.append(new[1:], True)[: len(new)]]


def _without(data: np.ndarray, offsets: np.ndarray, rows: np.ndarray, begin: np.ndarray, end: np.ndarray) -> Iterator[bytes]:
    """The bytes of each text outside its ranges."""
    whole, first = memoryview(data), np.searchsorted(rows, np.arange(len(offsets))).tolist()
    begin, end, offsets = begin.tolist(), end.tolist(), offsets.tolist()
    for i, (low, high) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
        own = range(first[i], first[i + 1])
        edges = zip([low, *(end[j] for j in own)], [*(begin[j] for j in own), high], strict=True)
        yield b"".join([whole[a:b] for a, b in edges])


def _cut(texts: pa.Table, marks: pa.Table, with_text: bool) -> pa.Table:
    """What is left of a bucket's documents without the ranges found."""
    ids, data, offsets = _open_texts(texts)
    rows, begin, end = (np.zeros(0, np.int64) for _ in range(3))
    if len(parcels := marks.column("parcel").drop_null()):
        docs, begin, end = _unpack(parcels)
        rows = np.searchsorted(ids, docs)
        begin, end = offsets[rows] + begin, offsets[rows] + end
    if len(copies := marks.column("copy").drop_null()):
        whole = np.searchsorted(ids, copies.to_numpy())
        rows, begin, end = (np.concatenate(x) for x in ((rows, whole), (begin, offsets[whole]), (end, offsets[whole + 1])))
    rows, begin, end = merge_ranges(rows, begin, end)
    removed = np.zeros(len(ids), np.int64)
    np.add.at(removed, rows, end - begin)
    columns = {
        "doc_id": pa.array(ids, pa.int64()), "n_bytes": pa.array(np.diff(offsets)), "n_removed": pa.array(removed),
        "n_spans": pa.array(np.bincount(rows, minlength=len(ids))),
        "kept_sha256": pa.array([hashlib.sha256(kept).hexdigest() for kept in _without(data, offsets, rows, begin, end)], pa.string()),
    }
    if with_text:
        # A character goes only if all its bytes do.
        inner = np.append((data & 0xC0) == 0x80, False)
        for _ in range(3):
            begin, end = begin + inner[begin], end - inner[end]
        some = begin < end
        columns["text"] = pa.array([kept.decode() for kept in _without(data, offsets, rows[some], begin[some], end[some])], pa.string())
    return pa.table(columns)


def remove_repeats(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """Remove every byte covered by a 50-byte string that also starts in a document with a smaller doc_id.

    ``docs`` needs doc_id (unique) and text. Returns doc_id, n_bytes, n_removed,
    n_spans (runs of removed bytes) and kept_sha256 of the remaining bytes; with
    ``with_text`` also the remaining text, in whole characters.
    """
    text = F.coalesce("text", F.lit(""))
    digests = docs.select(F.col("doc_id").cast("long"), F.octet_length(text).alias("size"), F.xxhash64(text).alias("a"), F.xxhash64(text, F.lit(1)).alias("b"))
    digests = written(digests, "digests")
    buckets = int((digests.agg(F.sum("size")).first()[0] or 0) // BUCKET_BYTES) + 1
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).cast("int").alias("bucket")
    first = written(digests.groupBy("a", "b", "size").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where(f"n > 1 and size >= {LENGTH}"), "first_copies")
    copies = digests.join(first, ["a", "b", "size"]).where("doc_id > first")
    copies = written(copies.select(bucket, F.lit(None).cast("binary").alias("parcel"), F.col("doc_id").alias("copy")), "copies")

    texts = docs.select(F.col("doc_id").cast("long"), text.alias("text")).select("doc_id", "text", bucket)
    anchors = texts.mapInArrow(lambda it: _anchors(it, buckets), _PARCEL).groupBy("bucket").applyInArrow(_shared_anchors, _PARCEL)
    with_copies = lambda df: df.select("bucket", "parcel", F.lit(None).cast("long").alias("copy")).union(copies).groupBy("bucket")
    packed = lambda: texts.mapInArrow(_pack_texts, "doc_id long, text binary, bucket int").groupBy("bucket")
    compared = packed().cogroup(with_copies(anchors)).applyInArrow(lambda t, m: _compare_bucket(t, m, buckets), f"kind int, {_PARCEL}")
    compared = written(compared, "compared")
    sent = compared.where("kind = 1").select("bucket", "parcel").groupBy("bucket").applyInArrow(_compare_buckets, _PARCEL)
    found = compared.where("kind = 0").select("bucket", "parcel").union(sent)
    columns = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", text string" * with_text
    return packed().cogroup(with_copies(found)).applyInArrow(lambda t, m: _cut(t, m, with_text), columns)


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repeated passages of all documents."""
    return remove_repeats(spark.read.parquet(table_path(sf_dir, "documents")))
