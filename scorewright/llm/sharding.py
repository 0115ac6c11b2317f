"""Shards of equal row counts that keep linked documents together.

Documents with equal texts are linked. They start side by side, in the order of
their texts' hashes, which is cut into shards of equal row counts, so only the
groups at the cuts are divided. Balanced label propagation then moves linked
documents to the shard where most of their group already is. Each move into a
shard displaces an unlinked document from there to a place that a mover left, so
the row counts of the shards never change. It ends when no move is left. A group
that is larger than one shard fills several.

All of it is DataFrame code. Null texts count as empty ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewright.llm.order import numbered
from scorewright.llm.ranks import positions
from scorewright.llm.stages import written
from scorewright.session import table_path


def _round(docs: DataFrame, shards: int, rows: int) -> tuple[DataFrame, int]:
    """One pass of label propagation over (doc_id, text_key, linked, shard); the new table and the number of moves."""
    free = dict(docs.where("not linked").groupBy("shard").count().collect())  # a row for each shard
    room = F.element_at(F.array(*[F.lit(free.get(i, 0)) for i in range(shards)]), F.col("shard") + 1)
    parts = docs.where("linked").groupBy("text_key", "shard").agg(F.count("*").alias("n"))
    score = F.struct("n", (-F.col("shard")).alias("order"))
    group = Window.partitionBy("text_key")
    # A group has at most one row for each shard here.
    parts = parts.withColumn("score", score).withColumn("best", F.max(F.when(room > 0, F.col("score"))).over(group))
    parts = parts.where("best > score").select("text_key", "shard", (-F.col("best.order")).alias("to"))
    movers = docs.where("linked").join(written(parts, "wishes"), ["text_key", "shard"]).select("doc_id", "shard", "to")
    movers = positions(movers, "to", "doc_id", rows)
    room_there = F.element_at(F.array(*[F.lit(free.get(i, 0)) for i in range(shards)]), F.col("to") + 1)
    movers = written(movers.where(F.col("position") < room_there).select("doc_id", F.col("shard").alias("left"), "to"), "moves")
    arrived, left = (dict(movers.groupBy(x).count().collect()) for x in ("to", "left"))  # a row for each shard
    if not arrived:
        return docs, 0

    # The displaced documents, numbered over all shards, take the places that were left, shard by shard.
    displaced, places, d, p = [], [], 0, 0
    for i in range(shards):
        displaced.append(F.lit(d))
        d, p = d + arrived.get(i, 0), p + left.get(i, 0)
        places.append(F.lit(p))
    out = positions(docs.where("not linked"), "shard", "doc_id", rows)
    count = F.element_at(F.array(*[F.lit(arrived.get(i, 0)) for i in range(shards)]), F.col("shard") + 1)
    number = F.element_at(F.array(*displaced), F.col("shard") + 1) + F.col("position")
    place = F.size(F.filter(F.array(*places), lambda end: end <= number))
    out = out.withColumn("shard", F.when(F.col("position") < count, place).otherwise(F.col("shard"))).drop("position")
    moved = docs.where("linked").join(movers.select("doc_id", "to"), "doc_id", "left")
    moved = moved.withColumn("shard", F.coalesce("to", "shard")).drop("to")
    return written(out.unionByName(moved), "shards"), sum(arrived.values())


def balanced_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Deal documents to shards whose row counts are at most one apart, equal texts together where they fit.

    ``docs`` needs doc_id (unique) and text. Returns doc_id, size (UTF-8 bytes
    plus 1), text_crc32, shard and slot, the document's place in its shard.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_key")
    )
    base = written(docs, "digests")
    rows = base.count()
    copies = written(base.groupBy("text_key").agg(F.count("*").alias("n")).where("n > 1"), "repeated")
    dealt = numbered(base.select("doc_id", "text_key"), [F.asc("text_key"), F.asc("doc_id")], "place")
    shard = F.floor(F.col("place") * shards / F.lit(max(rows, 1))).cast("int")
    state = dealt.join(copies, "text_key", "left").select("doc_id", "text_key", F.isnotnull("n").alias("linked"), shard.alias("shard"))
    state, moves = written(state, "shards"), 1
    while moves:
        state, moves = _round(state, shards, rows)
    placed = positions(state.select("doc_id", "shard"), "shard", "doc_id", rows, "slot")
    return base.drop("text_key").join(placed, "doc_id")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 16 shards with equal row counts."""
    shards = balanced_shards(spark.read.parquet(table_path(sf_dir, "documents")))
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )
