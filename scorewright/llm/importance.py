"""Draw documents by how much likelier a target would have them than the corpus does.

Texts are bags of word n-grams, dealt to a fixed number of buckets. A bucket's
gain is the log of its share in the target over its share in the corpus, and a
document's weight is the mean gain of its n-grams. Random noise that depends only
on a seed and the doc_id is added to each weight; the highest sums are then a
sample without replacement in proportion to the likelihood ratio.

Each batch puts its n-grams into an open-addressed table. Its slots hold bucket
and count, and every occurrence knows its slot, so crc32 is taken and gains are
looked up once for each distinct n-gram.

A null text has no n-grams and weight 0. A row without doc_id gets no score and is
not drawn. Repeated rows each take part.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.llm.order import numbered
from scorewright.llm.stages import written
from scorewright.llm.words import flat_bytes, row_slices
from scorewright.session import table_path

BUCKETS = 10_000
#: N-grams are runs of one word up to this many.
LONGEST = 2
#: Bytes of text whose n-grams share one table; longer texts are taken in parts.
PART = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Bytes of words, after lower-casing: digits, letters and all of non-ASCII characters.
_WORDY = np.zeros(256, bool)
_WORDY[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
#: The constants of the xxhash64 format.
_P1, _P2, _P3, _P4, _P5 = (
    np.uint64(x) for x in (11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261)
)
#: What stays of a lane of eight bytes when a string ends inside it.
_HEAD = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
#: Longer strings are hashed and compared one by one.
_SHORT = 24


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return x << np.uint64(bits) | x >> np.uint64(64 - bits)


class NGramTable:
    """Distinct strings of one batch; ``slots`` holds each occurrence's place in the table.

    ``raw`` holds the bytes, in which string i is [starts[i], ends[i]). No string holds a zero byte.
    """

    def __init__(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.raw, self.starts, self.ends = raw.tobytes() + bytes(8), starts, ends
        self.lengths = ends - starts
        self.lanes = np.ndarray(len(raw) + 1, "<u8", self.raw, strides=(1,))
        size = 1 << max(4, 2 * len(starts) - 1).bit_length()
        self.owner = np.full(size, -1, np.int64)
        self.slots = np.zeros(len(starts), np.int64)
        self._fill(self._hashes(), size - 1)
        self.used = np.flatnonzero(self.owner >= 0)
        self.counts = np.bincount(self.slots, minlength=size)[self.used] if len(starts) else np.zeros(0, np.int64)

    def _lane(self, which: np.ndarray, k: int) -> np.ndarray:
        """The k-th eight bytes of strings, with zeros behind their end."""
        return self.lanes[self.starts[which] + 8 * k] & _HEAD[np.minimum(self.lengths[which] - 8 * k, 8)]

    def _hashes(self) -> np.ndarray:
        """xxhash64 of each string, filled up with zeros to whole lanes."""
        lanes = -(-self.lengths // 8)
        out = _P5 + (lanes * 8).astype(np.uint64)
        for k in range(_SHORT // 8):
            at = np.flatnonzero((lanes > k) & (self.lengths <= _SHORT))
            mixed = out[at] ^ _turn(self._lane(at, k) * _P2, 31) * _P1
            out[at] = _turn(mixed, 27) * _P1 + _P4
        out = (out ^ out >> np.uint64(33)) * _P2
        out = (out ^ out >> np.uint64(29)) * _P3
        out ^= out >> np.uint64(32)
        for i in np.flatnonzero(self.lengths > _SHORT).tolist():
            text = self.raw[self.starts[i] : self.ends[i]]
            out[i] = xxhash.xxh64_intdigest(text + bytes(-len(text) % 8))
        return out

    def _equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether strings a and b have the same bytes."""
        same = self.lengths[a] == self.lengths[b]
        for k in range(_SHORT // 8):
            at = np.flatnonzero(same & (self.lengths[a] > 8 * k) & (self.lengths[a] <= _SHORT))
            same[at] = self._lane(a[at], k) == self._lane(b[at], k)
        for i in np.flatnonzero(same & (self.lengths[a] > _SHORT)).tolist():
            x, y = a[i], b[i]
            same[i] = self.raw[self.starts[x] : self.ends[x]] == self.raw[self.starts[y] : self.ends[y]]
        return same

    def _fill(self, hashes: np.ndarray, mask: int) -> None:
        """Give each string the first slot from its hash on that is free or holds an equal string."""
        left, at = np.arange(len(hashes)), (hashes & np.uint64(mask)).astype(np.int64)
        while len(left):
            free = self.owner[at] < 0
            self.owner[at[free]] = left[free]
            there = self.owner[at]
            found = hashes[there] == hashes[left]
            found[found] = self._equal(there[found], left[found])
            self.slots[left[found]] = at[found]
            left, at = left[~found], at[~found] + 1 & mask

    def buckets(self, buckets: int) -> np.ndarray:
        """The bucket of each used slot: crc32 of its string."""
        first = self.owner[self.used]
        spans = zip(self.starts[first].tolist(), self.ends[first].tolist(), strict=True)
        return np.array([zlib.crc32(self.raw[a:b]) % buckets for a, b in spans], np.int64)


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased words with one space between them, and each word's start, end and row."""
    data = _LOWER[data]
    word = _WORDY[data]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    starts = np.flatnonzero(word & (border[:-1] | ~np.concatenate(([False], word[:-1]))))
    ends = np.flatnonzero(word & (border[1:] | ~np.concatenate((word[1:], [False]))))
    kept = word.copy()
    kept[starts[starts > 0] - 1] = True
    place = np.cumsum(kept) - 1
    return np.where(word, data, 32).astype(np.uint8)[kept], place[starts], place[ends] + 1, np.searchsorted(offsets, starts, "right") - 1


def _parts(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, int]]:
    """Rows low to high with their bytes and offsets, in parts of about ``PART`` bytes.

    A longer text comes in several parts. Each repeats the last words of the part
    before it, so that no n-gram is lost; the last value is the number of these words.
    """
    for low, high in row_slices(offsets, PART):
        at, end, repeated, size = int(offsets[low]), int(offsets[high]), 0, PART
        while end - at > size:
            part = _WORDY[_LOWER[data[at : at + size]]]
            starts = np.flatnonzero(part & ~np.concatenate(([False], part[:-1])))
            if len(starts) < 2 * LONGEST:
                size *= 2
                continue
            # The last word may go on behind the part, so the part ends before it.
            yield low, high, data[at : at + starts[-1]], np.array([0, starts[-1]]), repeated
            at, repeated, size = at + int(starts[-LONGEST]), LONGEST - 1, PART
        if at == offsets[low]:
            yield low, high, data[at:end], offsets[low : high + 1] - at, 0
        else:
            yield low, high, data[at:end], np.array([0, end - at]), repeated


def _tables(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray, NGramTable]]:
    """For each part: its first row, the row of every n-gram counted from there, and their table."""
    for low, _, part, at, repeated in _parts(data, offsets):
        raw, starts, ends, rows = _words(part, at)
        first, last = [], []
        for n in range(LONGEST):
            i = np.arange(max(0, repeated - n), max(0, len(starts) - n))
            i = i[rows[i] == rows[i + n]]
            first.append(i)
            last.append(i + n)
        first, last = np.concatenate(first), np.concatenate(last)
        yield low, rows[first], NGramTable(raw, starts[first], ends[last])


def _counted(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros(buckets, np.int64)
    for batch in batches:
        for _, _, table in _tables(*flat_bytes(batch.column(0))):
            np.add.at(total, table.buckets(buckets), table.counts)
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["bucket", "n"])


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """N-grams of all texts in each bucket; every task sends one row a bucket at most."""
    counted = docs.select("text").mapInArrow(lambda it: _counted(it, buckets), "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for bucket, n in counted.groupBy("bucket").sum("n").collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of each bucket's share in the target over that in the corpus, rounded down."""
    rows, wanted = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    pairs = zip(corpus.tolist(), target.tolist(), strict=True)
    return np.array([math.floor(1000 * math.log((t + 1) * rows / ((s + 1) * wanted))) for s, t in pairs], np.int64)


def _weighed(batches: Iterator[pa.RecordBatch], gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = flat_bytes(batch.column(1))
        sums, counts, words = (np.zeros(batch.num_rows, np.int64) for _ in range(3))
        for low, rows, table in _tables(data, offsets):
            by_slot = np.zeros(len(table.owner), np.int64)
            by_slot[table.used] = gains[table.buckets(len(gains))]
            most = int(rows.max(initial=-1)) + 1
            counts[low : low + most] += np.bincount(rows, minlength=most)
            # These sums are whole numbers far below 2**53, so doubles hold them exactly.
            sums[low : low + most] += np.bincount(rows, by_slot[table.slots], most).astype(np.int64)
        # A text of w words has w - n + 1 runs of n words, for each n up to w.
        runs = np.cumsum([0, *range(1, LONGEST + 1)])
        short = np.searchsorted(runs, counts)
        words = np.where(counts >= runs[-1], (counts + runs[-2]) // LONGEST, short)
        columns = [batch.column(0), pa.array(counts), pa.array(sums // np.maximum(counts, 1)), pa.array(words)]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_features", "weight", "n_words"])


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7, buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` words towards the texts of ``target``.

    Returns for every row of ``docs`` (doc_id, text): doc_id, n_features, weight,
    score, and rank among those drawn, from 1; null for the others. The draw
    depends only on the texts, the ids and the seed.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    weighed = docs.mapInArrow(lambda it: _weighed(it, gains), "doc_id long, n_features long, weight long, n_words long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / F.lit(float(1 << 32))
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))
    weighed = weighed.withColumn("score", score)
    enough = F.coalesce((F.col("n_words") >= least_words) & F.col("score").isNotNull(), F.lit(False))
    # Written first, as sorting by ranges reads its input twice.
    weighed = written(weighed.withColumn("enough", enough), "weights")
    ranked = numbered(weighed, [F.desc("enough"), F.desc("score"), F.asc("doc_id")], "place")
    drawn = ranked.where("enough").count() * percent // 100
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank"))


def document_draw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quarter of all documents, drawn towards the benchmark's texts."""
    documents, benchmark = (spark.read.parquet(table_path(sf_dir, name)) for name in ("documents", "benchmark"))
    return resample(documents, benchmark)
