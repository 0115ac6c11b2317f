"""Score texts by the difference between two language models' cross-entropy.

The target model is counted over all target texts, the background model over the
whole corpus. Both know every word and word pair that they have met. Texts are
read in chunks; each chunk sends its distinct words and pairs to ranges of their
hashes, where the counts of all chunks are added up, and gets the sums back. So
the models grow with the corpus, but no task holds more than a range of them.

A text is scored by models that are counted without it. It scores the mean loss
per word under the target model minus that under the background model: the
lower, the more it is like the target texts and unlike the rest.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.llm.stages import written
from scorewright.llm.words import flat_bytes, mix, split_words, word_bounds
from scorewright.session import table_path

CHUNK_BYTES, RANGE_BYTES = 8 << 20, 4 << 20
#: How many words' worth of evidence the single-word model is in a pair's probability.
PRIOR = 100.0
#: The background's share in the target's single-word model.
SHARED = 0.1
#: What a text counts for: only the background, both models, or only the target. Texts of the last kind aren't scored.
REST, BOTH, TARGET = 0, 1, 2

LOSSES = ("target_loss", "background_loss", "score")

_PARCEL = "chunk int, part int, parcel binary"


def _pack(keys: np.ndarray | None, *counts: np.ndarray) -> bytes:
    """Compressed rising keys and counts; a count takes no more bytes than the largest needs."""
    if keys is not None:  # steps between neighbours, all first bytes before all second ones, as high bytes are mostly 0
        keys = np.ascontiguousarray(np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T)
    counts = [x.astype(np.min_scalar_type(int(x.max()))) for x in counts]
    return zstandard.ZstdCompressor(level=1).compress(pickle.dumps((keys, *counts)))


def _unpack(parcel: pa.Scalar) -> tuple:
    keys, *counts = pickle.loads(zstandard.ZstdDecompressor().decompress(parcel.as_buffer()))
    return np.cumsum(np.ascontiguousarray(keys.T).view(np.uint64).ravel()) if keys is not None else None, *counts


@dataclass
class Chunk:
    """Texts as places in the ordered keys of all their distinct words (even keys) and pairs (odd keys)."""

    ids: pa.ChunkedArray
    roles: np.ndarray
    keys: np.ndarray
    #: For each word, the place of its key, and of the pair that it ends (-1 for a text's first word).
    words: np.ndarray
    pairs: np.ndarray
    #: The first word of each text; one more entry ends the last text.
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Table, good: pa.ChunkedArray) -> Chunk:
        data, offsets = flat_bytes(texts.column("text"))
        hashes, starts, _ = split_words(data, offsets, fold_case=True)
        bounds = word_bounds(starts, offsets)
        words, at = np.unique(hashes, return_inverse=True)
        later = np.ones(len(at), bool)
        later[bounds[:-1][bounds[:-1] < len(at)]] = False
        codes, which = np.unique(at[:-1][later[1:]] * len(words) + at[1:][later[1:]], return_inverse=True)
        left, right = np.divmod(codes, max(len(words), 1))
        keys = np.concatenate((words >> np.uint64(8) & ~np.uint64(1), mix(mix(words[left]) + words[right]) >> np.uint64(8) | np.uint64(1)))
        order = np.argsort(keys)
        place = np.empty(len(keys), np.int64)
        place[order] = np.arange(len(keys))
        pairs = np.full(len(at), -1, np.int64)
        pairs[later] = place[len(words) :][which]
        roles = texts.column("role").to_numpy().copy()
        roles[pc.is_in(texts.column("doc_id"), good.drop_null().combine_chunks()).to_numpy() & (roles == REST)] = BOTH
        return cls(texts.column("doc_id"), roles, keys[order], place[at], pairs, bounds)


def _ask(texts: pa.Table, marks: pa.Table, ranges: int) -> pa.Table:
    """For each range of hashes, the chunk's keys there, and how often its target texts and its corpus texts have them."""
    if not len(texts):
        return pa.table({"chunk": pa.array([], pa.int32()), "part": pa.array([], pa.int32()), "parcel": pa.array([], pa.binary())})
    chunk, counts = Chunk.of(texts, marks.column("good")), []
    roles = np.repeat(chunk.roles, np.diff(chunk.bounds))
    for held in (roles != REST, roles != TARGET):
        counts.append(np.bincount(np.concatenate((chunk.words[held], chunk.pairs[held & (chunk.pairs >= 0)])), minlength=len(chunk.keys)))
    cuts = np.searchsorted((chunk.keys >> np.uint64(24)) * np.uint64(ranges) >> np.uint64(32), np.arange(ranges + 1))
    asked = np.flatnonzero(np.diff(cuts))
    parcels = [_pack(chunk.keys[a:b], *(n[a:b] for n in counts)) for a, b in zip(cuts[asked], cuts[asked + 1], strict=True)]
    home = texts.column("chunk")[0].as_py()
    return pa.table({"chunk": pa.array([home] * len(asked), pa.int32()), "part": pa.array(asked, pa.int32()), "parcel": pa.array(parcels, pa.binary())})


def _add_up(table: pa.Table) -> pa.Table:
    """The sums of a range's counts, for each chunk in the order of its keys; the first row also has the range's numbers of words."""
    keys, *counts = zip(*map(_unpack, table.column("parcel")), strict=True)
    known, at = np.unique(np.concatenate(keys), return_inverse=True)
    sums = [np.bincount(at, np.concatenate(n), len(known)).astype(np.int64) for n in counts]
    parcels = [_pack(None, *(n[places] for n in sums)) for places in np.split(at, np.cumsum(list(map(len, keys)))[:-1])]
    single = known & np.uint64(1) == 0
    totals = {"distinct": single.sum(), "target": sums[0][single].sum(), "background": sums[1][single].sum()}
    totals = {name: pa.array([int(n)] + [0] * (len(table) - 1)) for name, n in totals.items()}
    return pa.table({"chunk": table.column("chunk"), "part": table.column("part"), "parcel": pa.array(parcels, pa.binary())} | totals)


def _score(texts: pa.Table, marks: pa.Table, vocabulary: int, *sizes: int) -> pa.Table:
    """Score a chunk's texts by the sums of all ranges."""
    if not len(texts):
        return pa.table({name: pa.array([], kind) for name, kind in (("doc_id", pa.int64()), ("n_words", pa.int64()), *((x, pa.float64()) for x in LOSSES))})
    chunk = Chunk.of(texts, marks.column("good"))
    parcels = marks.filter(pc.is_valid(marks.column("part"))).sort_by("part").column("parcel")
    sums = [np.concatenate(n).astype(np.int64) for n in list(zip(*map(_unpack, parcels), strict=True))[1:]] or [np.zeros(0, np.int64)] * 2
    lengths = np.diff(chunk.bounds)
    text = np.repeat(np.arange(len(texts)), lengths)

    def own(places: np.ndarray) -> np.ndarray:
        """How often each word's text has the entry itself."""
        _, which, n = np.unique(text * (len(chunk.keys) + 1) + places + 1, return_inverse=True, return_counts=True)
        return n[which]

    own_words, own_pairs = own(chunk.words), own(chunk.pairs)
    losses, background = [], None
    for counts, size, role in ((sums[1], sizes[1], TARGET), (sums[0], sizes[0], REST)):
        counted = (chunk.roles != role)[text]
        alone = counts[chunk.words] - own_words * counted
        rest = size - lengths[text] * counted
        if background is None:
            single = background = (alone + 0.5) / (rest + 0.5 * (vocabulary + 1))
        else:
            single = np.where(rest > 0, (1 - SHARED) * alone / np.maximum(rest, 1) + SHARED * background, background)
        before = np.concatenate((alone[:1], alone[:-1]))
        chance = np.where(chunk.pairs < 0, single, (counts[chunk.pairs] - own_pairs * counted + PRIOR * single) / (before + PRIOR))
        losses.insert(0, -np.diff(np.concatenate(([0.0], np.cumsum(np.log(chance))))[chunk.bounds]) / np.maximum(lengths, 1))
    columns = dict(zip(LOSSES, (*losses, losses[0] - losses[1]), strict=True))
    return pa.table({"doc_id": chunk.ids, "n_words": lengths} | columns).filter(pa.array(chunk.roles != TARGET))


def _likeness(texts: DataFrame, good: DataFrame) -> DataFrame:
    """Scores of the texts in a table of (doc_id, text, role); those with an id in ``good`` are target texts too."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks, ranges = size // CHUNK_BYTES + 1, size // RANGE_BYTES + 1
    chunk = lambda key: F.pmod(F.xxhash64(key), F.lit(chunks)).cast("int").alias("chunk")
    texts = texts.select("doc_id", "text", "role", chunk(F.coalesce("doc_id", F.xxhash64("text")))).groupBy("chunk")
    good = good.select(chunk("doc_id"), F.lit(None).cast("int").alias("part"), F.lit(None).cast("binary").alias("parcel"), F.col("doc_id").alias("good"))
    asked = texts.cogroup(good.groupBy("chunk")).applyInArrow(lambda t, m: _ask(t, m, ranges), _PARCEL)
    sums = asked.groupBy("part").applyInArrow(_add_up, f"{_PARCEL}, distinct long, target long, background long")
    sums = written(sums, "word_sums")
    totals = [n or 0 for n in sums.agg(F.sum("distinct"), F.sum("target"), F.sum("background")).first()]
    marks = sums.select("chunk", "part", "parcel", F.lit(None).cast("long").alias("good")).union(good)
    columns = "doc_id long, n_words long, " + ", ".join(f"{x} double" for x in LOSSES)
    return texts.cogroup(marks.groupBy("chunk")).applyInArrow(lambda t, m: _score(t, m, *totals), columns)


def score_likeness(docs: DataFrame, target: list[str]) -> DataFrame:
    """Compare every text of ``docs`` (doc_id, text) with a list of target texts.

    Returns doc_id, n_words, target_loss and background_loss (nats a word) and
    score, their difference. Texts without words, null ones too, score 0.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.lit(REST).alias("role"))
    wanted = docs.sparkSession.createDataFrame([(None, text, TARGET) for text in target], "doc_id long, text string, role int")
    return _likeness(texts.union(wanted), texts.select("doc_id").limit(0))


def document_likeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How like all documents are to those labelled good and not toxic, which are the target."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    good = spark.read.parquet(table_path(sf_dir, "labels")).where("quality = 1 and toxic = 0 and doc_id is not null")
    return _likeness(docs.select(F.col("doc_id").cast("long"), "text", F.lit(REST).alias("role")), good.select(F.col("doc_id").cast("long")).distinct())
