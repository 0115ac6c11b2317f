"""Exact nearest neighbours by inner product with a k-d tree for each shard.

Vectors are dealt to shards of bounded size. Each shard is split at medians into
a tree whose nodes keep tight bounding boxes. A box bounds the inner product of
a query with everything in it, so the tree is searched best box first and left
as soon as no box can hold a better row. Queries travel in blocks; the k-th
score that a block finds in its first shard limits the search in all others.

Vectors that are null or hold a null, NaN or infinite component take no part;
a missing component at the end counts as 0.
"""

from __future__ import annotations

import heapq
import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewright.llm.stages import written
from scorewright.session import table_path

SHARD_ROWS, QUERY_ROWS, LEAF_ROWS = 4096, 512, 64
_FOUND = "query_id long, vec_id long, score long"


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    rows = column.to_pylist()
    out = np.zeros((len(rows), max(map(len, rows), default=0)), np.int64)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


class Tree:
    """Rows ordered by leaves, and the boxes, children and row ranges of all nodes."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.nodes, order = [], []

        def build(at: np.ndarray) -> int:
            node, held = len(self.nodes), rows[at]
            low, high = held.min(0), held.max(0)
            self.nodes.append((low, high, None, None, len(order), len(order) + len(at)))
            axis = int(np.argmax(high - low)) if rows.shape[1] else 0
            if len(at) <= LEAF_ROWS or not rows.shape[1] or high[axis] == low[axis]:
                order.extend(at.tolist())
            else:
                half = np.argpartition(held[:, axis], len(at) // 2)
                children = build(at[half[: len(at) // 2]]), build(at[half[len(at) // 2 :]])
                self.nodes[node] = (low, high, *children, *self.nodes[node][4:])
            return node

        build(np.arange(len(ids)))
        self.ids, self.rows = ids[order], rows[order]
        self.low, self.high = np.array([n[0] for n in self.nodes]), np.array([n[1] for n in self.nodes])
        self.nodes = [n[2:] for n in self.nodes]

    def search(self, own: int, query: np.ndarray, k: int, limit: int | None, bounds: np.ndarray) -> list[tuple[int, int]]:
        """The k best (score, -id) that reach the limit; equal scores prefer smaller ids."""
        best: list[tuple[int, int]] = []
        queue = [(-int(bounds[0]), 0)]
        while queue:
            bound, node = heapq.heappop(queue)
            if limit is not None and -bound < limit:
                break
            left, right, begin, end = self.nodes[node]
            if left is not None:
                heapq.heappush(queue, (-int(bounds[left]), left))
                heapq.heappush(queue, (-int(bounds[right]), right))
                continue
            scores = self.rows[begin:end] @ query
            for i in np.flatnonzero(scores >= (np.iinfo(np.int64).min if limit is None else limit)):
                if self.ids[begin + i] != own:
                    found = int(scores[i]), -int(self.ids[begin + i])
                    if len(best) < k:
                        heapq.heappush(best, found)
                    elif found > best[0]:
                        heapq.heapreplace(best, found)
            if len(best) == k:
                limit = best[0][0] if limit is None else max(limit, best[0][0])
        return best


def _search(pairs, k: int):
    """Search a shard's tree for a block of queries: rows (tree, queries with their limits)."""
    for batch in pairs:
        for tree, block in zip(batch.column(0), batch.column(1), strict=True):
            tree, (ids, queries, limits) = pickle.loads(tree.as_py()), pickle.loads(block.as_py())
            width = max(tree.rows.shape[1], queries.shape[1])
            pad = lambda x: np.pad(x, ((0, 0), (0, width - x.shape[1])))
            tree.rows, low, high, queries = pad(tree.rows), pad(tree.low), pad(tree.high), pad(queries)
            bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
            out = [
                (own, -negative, score)
                for own, query, limit, bound in zip(ids.tolist(), queries, limits, bounds, strict=True)
                for score, negative in tree.search(own, query, k, limit, bound)
            ]
            columns = list(zip(*out, strict=True)) or [[], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names=["query_id", "vec_id", "score"])


def nearest_rows(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For each query the k rows of ``vectors`` with the highest inner products, without the query's own.

    Both tables hold vec_id and vector, an array of whole numbers. Returns
    query_id, rank from 1, vec_id and score; equal scores go to smaller ids.
    """
    vectors, queries = written(vectors, "vectors"), written(queries, "queries")
    shards, blocks = vectors.count() // SHARD_ROWS + 1, queries.count() // QUERY_ROWS + 1

    def plant(table: pa.Table) -> pa.Table:
        tree = Tree(table.column("vec_id").to_numpy(), _matrix(table.column("vector")))
        return pa.table({"shard": table.column("shard")[:1], "tree": pa.array([pickle.dumps(tree)], pa.binary())})

    def gather(table: pa.Table) -> pa.Table:
        limits = [x if n == k else None for x, n in zip(table.column("limit").to_pylist(), table.column("n").to_pylist(), strict=True)]
        block = table.column("vec_id").to_numpy(), _matrix(table.column("vector")), limits
        return pa.table({"block": table.column("block")[:1], "queries": pa.array([pickle.dumps(block)], pa.binary())})

    dealt = lambda df, name, n: df.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int"))
    trees = written(dealt(vectors, "shard", shards).groupBy("shard").applyInArrow(plant, "shard int, tree binary"), "trees")
    queries = dealt(queries, "block", blocks)
    pack = lambda df: df.groupBy("block").applyInArrow(gather, "block int, queries binary")
    # Trees and blocks are far larger in memory than in their files: as broadcasts they would fill the driver.
    search = lambda df: df.join(trees.hint("merge"), "shard").select("tree", "queries").mapInArrow(lambda it: _search(it, k), _FOUND)

    home = F.pmod("block", F.lit(shards)).cast("int")
    first = pack(queries.withColumn("limit", F.lit(None).cast("long")).withColumn("n", F.lit(0).cast("long"))).withColumn("shard", home)
    first = written(search(first), "first_found")
    limits = first.groupBy(F.col("query_id").alias("vec_id")).agg(F.min("score").alias("limit"), F.count("*").alias("n"))
    others = F.array_remove(F.sequence(F.lit(0), F.lit(shards - 1)), home)
    rest = pack(queries.join(limits.hint("merge"), "vec_id", "left").withColumn("n", F.coalesce("n", F.lit(0)))).withColumn("shard", F.explode(others))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    found = first.union(search(rest)).withColumn("rank", rank).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best partners of every hundredth embedding, scored on components in 1024ths."""
    table = spark.read.parquet(table_path(sf_dir, "embeddings")).where("embedding is not null")
    sound = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    table = table.where(F.coalesce(sound, F.lit(False))).select("vec_id", vector.alias("vector"))
    return nearest_rows(table, table.where("vec_id % 100 = 0"))
