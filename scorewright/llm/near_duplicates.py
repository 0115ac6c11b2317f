"""Groups of near-duplicate documents by SetSketch registers and exact confirmation.

A document is the set of its word shingles. Each set gets SetSketch registers:
exponentially spaced, truncated minima of hashed elements, which merge by
maximum and agree more often the more alike two sets are. Bands of registers
bring likely partners into one bucket. A bucket of two is tested by the joint
likelihood of both sketches; buckets then form coarse families, and inside the
families whole sets are compared exactly. Families of any size are cut into
blocks of bounded size, and only links that join groups leave a block, so no
task sees an unbounded group and no list of all pairs is made.

Null and empty texts have no shingles and stay alone. Repeated texts belong to
one class that is compared once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.llm.graph import components
from scorewright.llm.stages import written
from scorewright.llm.words import flat_bytes, mix, row_slices, shingle_hashes, sort_distinct, split_words, word_bounds
from scorewright.session import table_path

#: Base and rate of the registers' exponential spacing, and the highest register value.
SPACING, RATE, TOP = 1.001, 20.0, 2**15 - 2
BLOCK_ROWS, BLOCK_BYTES = 160, 2_000_000
#: How much less likely than its best explanation a wanted similarity may be (natural log).
DOUBT = 20.0

_SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, registers binary, buckets array<long>"


def banding(threshold: float) -> tuple[int, int]:
    """Bands and rows: a pair exactly at the threshold misses every band with a probability of about 1e-5."""
    rows = 6 if threshold >= 0.84 else 5
    return math.ceil(math.log(1e-5) / math.log1p(-(threshold**rows))), rows


def sketch_registers(values: np.ndarray, first: np.ndarray, count: int) -> np.ndarray:
    """SetSketch registers (one row per set) of non-empty sets of 64-bit hashes laid end to end."""
    factors = np.random.default_rng(7).integers(0, 2**63, count, np.uint64) * np.uint64(2) + np.uint64(1)
    least = np.empty((count, len(first) - 1), np.uint64)
    for i, factor in enumerate(factors):
        np.minimum.reduceat(values * factor, first[:-1], out=least[i])
    # The least hash, as a fraction of the range, gives the least exponential point of the set.
    points = -np.log1p(-(least.T.astype(np.float64) + 0.5) / 2.0**64) / RATE
    return np.clip(np.floor(1 - np.log(np.maximum(points, 1e-300)) / math.log(SPACING)), 0, TOP).astype(np.int16)


def plausible(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, threshold: float) -> np.ndarray:
    """Whether the joint likelihood of two sketches allows a similarity of at least the threshold.

    Counts of registers that are greater, less and equal are scored over a grid
    of similarities, given both set sizes.
    """
    greater, less = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    u = (n_a / (n_a + n_b))[:, None]
    grid = np.linspace(0, 1, 101)[None, :] * np.minimum(u / (1 - u), (1 - u) / u)
    chance = lambda x: -np.log1p(-np.clip(x, 0, 1) * (SPACING - 1) / SPACING) / math.log(SPACING)
    p, q = chance(u - (1 - u) * grid), chance(1 - u - u * grid)
    equal = a.shape[1] - greater - less
    fit = sum(n * np.log(np.maximum(x, 1e-9)) for n, x in ((greater, p), (less, q), (equal, 1 - p - q)))
    wanted = np.where(grid >= threshold - 1e-9, fit, -np.inf).max(1)
    return wanted >= fit.max(1) - DOUBT


def _sketches(batches: Iterator[pa.RecordBatch], shingle: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = flat_bytes(batch.column(1))
        for low, high in row_slices(offsets, 1 << 19):
            part, at = data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
            words, starts, _ = split_words(part, at, fold_case=True)
            values, first = sort_distinct(*shingle_hashes(words, word_bounds(starts, at), shingle))
            sizes = np.diff(first)
            full = np.flatnonzero(sizes)
            registers, sums = np.zeros((high - low, bands * rows), np.int16), np.zeros((2, high - low), np.uint64)
            keys = np.zeros((high - low, bands), np.uint64)
            if len(full):
                begins = np.append(first[:-1][full], len(values))
                registers[full] = sketch_registers(values, begins, bands * rows)
                sums[:, full] = np.add.reduceat(mix(values), begins[:-1]), np.add.reduceat(mix(values ^ np.uint64(0x5BD1E995)), begins[:-1])
                keys += np.arange(bands, dtype=np.uint64)
                for i in range(rows):
                    keys = mix(keys * np.uint64(31) + registers[:, i::rows].astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0)[low:high],
                    pa.array(sizes.astype(np.int64)),
                    pa.array(sums[0].view(np.int64)),
                    pa.array(sums[1].view(np.int64)),
                    pa.array([r.tobytes() for r in registers], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.arange(high - low + 1, dtype=np.int32) * bands), pa.array(keys.view(np.int64).ravel())),
                ],
                names=["doc_id", "n_shingles", "set_a", "set_b", "registers", "buckets"],
            )


def _likely_pairs(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.int16).reshape(len(batch), -1) for i in (2, 3))
            n_a, n_b = (batch.column(i).to_numpy(zero_copy_only=False) for i in (4, 5))
            yield batch.select([0, 1]).filter(pa.array(plausible(a, b, n_a, n_b, threshold)))


def joining_links(ids: np.ndarray, texts: pa.Array | pa.ChunkedArray, shingle: int, percent: int) -> list[tuple[int, int]]:
    """Links between texts whose shingle sets overlap enough: just those that join each connected group."""
    data, offsets = flat_bytes(texts)
    words, starts, _ = split_words(data, offsets, fold_case=True)
    values, first = sort_distinct(*shingle_hashes(words, word_bounds(starts, offsets), shingle))
    sizes, owner = np.diff(first), np.repeat(np.arange(len(ids)), np.diff(first))
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.concatenate(([True], values[1:] != values[:-1])) if len(values) else np.zeros(0, bool)
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1 if len(values) else new
    column, owner = np.unique(column[shared], return_inverse=True)[1], owner[shared]
    common = np.zeros((len(ids), len(ids)), np.int64)
    for low in range(0, int(column.max()) + 1 if len(column) else 0, 8192):
        a, b = np.searchsorted(column, [low, low + 8192])
        held = np.zeros((len(ids), 8192), np.float32)
        held[owner[a:b], column[a:b] - low] = 1
        common += (held @ held.T).astype(np.int64)
    alike = (100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)) & (common > 0)
    left, out = np.ones(len(ids), bool), []
    for root in range(len(ids)):
        if left[root]:
            left[root], queue = False, [root]
            while queue:
                here = queue.pop()
                found = np.flatnonzero(alike[here] & left)
                left[found] = False
                queue += found.tolist()
                out += [(int(ids[here]), int(ids[x])) for x in found]
    return out


def _links(rows: DataFrame, keys: list[str], shingle: int, percent: int) -> DataFrame:
    def block(table: pa.Table) -> pa.Table:
        found = joining_links(table.column("rep").to_numpy(), table.column("text"), shingle, percent)
        return pa.table({"a": pa.array([x[0] for x in found], pa.int64()), "b": pa.array([x[1] for x in found], pa.int64())})

    # Dealt by all keys: a partitioning by family alone would also satisfy the grouping, and put a family in one task.
    return rows.select(*keys, "rep", "text").repartition(*keys).groupBy(*keys).applyInArrow(block, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked, directly or over others, by sets at least ``percent`` alike.

    ``docs`` needs doc_id (unique, not null) and text; other columns are ignored.
    Returns doc_id, n_shingles, component_id (the smallest doc_id of the group)
    and kept (whether this is that document).
    """
    bands, rows = banding(percent / 100)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text"))
    sketches = written(docs.mapInArrow(lambda it: _sketches(it, shingle, bands, rows), _SKETCH), "sketches")
    known = sketches.where("n_shingles > 0")
    classes = written(known.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies")), "classes")

    single = known.join(classes.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi")
    entries = single.select(F.col("doc_id").alias("rep"), F.explode("buckets").alias("bucket"))
    buckets = written(
        entries.groupBy("bucket").agg(F.min("rep").alias("a"), F.max("rep").alias("b"), F.count("*").alias("n")).where("n > 1"), "buckets"
    )
    of = lambda side: known.select(F.col("doc_id").alias(side), F.col("registers").alias(f"r_{side}"), F.col("n_shingles").alias(f"n_{side}"))
    pairs = buckets.where("n = 2").select("a", "b").distinct().join(of("a"), "a").join(of("b"), "b")
    pairs = pairs.select("a", "b", "r_a", "r_b", "n_a", "n_b").mapInArrow(lambda it: _likely_pairs(it, percent / 100), "a long, b long")
    crowds = entries.join(buckets.where("n > 2").select("bucket", "a"), "bucket").select("a", F.col("rep").alias("b"))
    coarse = components(pairs.union(crowds))

    coarse = coarse.union(coarse.select(F.col("component").alias("id"), "component").distinct())
    members = coarse.select(F.col("id").alias("rep"), F.col("component").alias("family")).join(classes.select("rep", "copies"), "rep")
    texts = docs.withColumnRenamed("doc_id", "rep")
    members = written(members.join(texts, "rep").withColumn("bytes", F.octet_length("text").cast("long")), "members")
    families = written(
        members.groupBy("family").agg(
            F.count("*").alias("size"),
            F.greatest(F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("bytes") / BLOCK_BYTES)).cast("int").alias("blocks"),
            F.max(F.struct("copies", -F.col("rep"))).alias("pivot"),
        ),
        "families",
    )
    # The most frequent text of a family joins every block of it, as most near copies are made from that one.
    placed = members.join(families, "family").withColumn(
        "block",
        F.explode(
            F.when(F.col("rep") == -F.col("pivot.col2"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
                F.array(F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int"))
            )
        ),
    )
    links = _links(placed, ["family", "block"], shingle, percent).checkpoint()
    links = links.union(_stragglers(members, families, links, shingle, percent))
    final = written(components(links), "groups")

    merged = classes.join(final.select(F.col("id").alias("rep"), "component"), "rep", "left")
    merged = written(merged.select("set_a", "set_b", F.coalesce("component", "rep").alias("component")), "merged")
    found = sketches.select("doc_id", "n_shingles", "set_a", "set_b").join(merged, ["set_a", "set_b"], "left")
    group = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", group.alias("component_id"), (group == F.col("doc_id")).alias("kept"))


def _stragglers(members: DataFrame, families: DataFrame, links: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links that the blocks of large families missed: members outside the largest group against every member."""
    large = members.join(families.where("blocks > 1").select("family", "blocks"), "family")
    group = components(links).select(F.col("id").alias("rep"), F.col("component").alias("part"))
    large = written(large.join(group, "rep", "left").withColumn("part", F.coalesce("part", "rep")), "large_families")
    parts = large.groupBy("family", "part").agg(F.count("*").alias("n"))
    main = parts.groupBy("family").agg(F.max(F.struct("n", "part")).alias("main"), F.sum("n").alias("size"))
    main = main.select("family", F.col("main.part").alias("main"), F.ceil(2 * (F.col("size") - F.col("main.n")) / BLOCK_ROWS).cast("int").alias("chunks"))
    large = large.join(written(main.where("chunks > 0"), "main_groups"), "family").withColumn("blocks", 2 * F.col("blocks"))
    spread = lambda n, salt: F.pmod(F.xxhash64("rep", F.lit(salt)), F.col(n)).cast("int")
    every = large.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).withColumn("block", spread("blocks", 1))
    outside = large.where("part <> main").withColumn("chunk", spread("chunks", 2))
    outside = outside.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where(F.col("block") != spread("blocks", 1))
    # A straggler meets its own block's members where its own chunk is laid beside that block.
    return _links(every.unionByName(outside), ["family", "chunk", "block"], shingle, percent)


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: shingles of three words, sets at least 85 % alike."""
    return near_duplicate_groups(spark.read.parquet(table_path(sf_dir, "documents")), shingle=3, percent=85)
