"""Mix sources to target weights by Sainte-Laguë apportionment of word blocks.

Every source gets a target number of words. Its documents are dealt to shards
of bounded size; blocks of equal word counts are apportioned to all shards at
once by the highest quotients (target / 1, 3, 5, ...), which gives each shard a
whole number of blocks. A shard then takes that many successive blocks from a
seeded start, going round as often as its quota asks.

Texts without words, null ones too, are never taken. Null sources are one source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewright.llm.stages import written
from scorewright.session import table_path

WORD = r"[^\x20\x09-\x0D]+"
SHARD_DOCS = 1000
MOST_REPEATS = 3


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words of each source, for a table of (source, source_size).

    In code-point order, null last, sources weigh 1, 2, 3 and so on again. They
    share all words by weight; no target exceeds three times its source's size,
    and the excess is shared again among the others.
    """
    weight = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(3)) + 1
    sizes = sizes.withColumn("weight", weight).withColumn("most", MOST_REPEATS * F.col("source_size"))
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    # Sources are filled up in the order in which they reach their limit; the first that doesn't sets the level.
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    sizes = sizes.withColumn("level", F.when(F.col("most") >= level * F.col("weight"), level))
    level = F.max("level").over(everything)
    return sizes.select("source", "source_size", F.least(level * F.col("weight"), F.col("most").cast("double")).alias("target"))


def highest_quotients(parties: DataFrame, seats: float) -> DataFrame:
    """Add ``seats``: Sainte-Laguë shares of the seats in proportion to ``votes``.

    Looks for the last quotient that still wins a seat, by counting seats for
    many candidates in one pass; parties that tie for the last seat all get it.
    """
    votes, count = parties.agg(F.sum("votes"), F.count("*")).first()
    if not votes or seats < 1:
        return parties.withColumn("seats", F.lit(0).cast("long"))
    low, high = votes / (2 * seats + count) * 0.999, votes / max(2 * seats - count, 1) * 1.001
    won = lambda last: F.floor((F.col("votes") / last + 1) / 2)
    for _ in range(6):
        steps = [low + (high - low) * i / 63 for i in range(64)]
        tried = parties.select("votes", F.explode(F.array(*map(F.lit, steps))).alias("last"))
        totals = dict(tried.groupBy("last").agg(F.sum(won(F.col("last")))).collect())  # 64 rows
        low = max((x for x in steps if totals[x] >= seats), default=low)
        high = min((x for x in steps if totals[x] < seats), default=high)
    return parties.withColumn("seats", won(F.lit(low)))


def mix_sources(docs: DataFrame, block_words: int = 8, seed: int = 11) -> DataFrame:
    """Decide how many words of each document the mix takes.

    ``docs`` needs doc_id (unique), text and source. Returns doc_id, size,
    source_size, target, taken, and what ``taken`` consists of: whole copies, and
    ``parts``, ranges [from, to) of the document's words.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    docs = written(docs.select("doc_id", "source", size.alias("size")), "word_counts")
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_docs"))
    targets = source_targets(sizes.select("source", "source_size")).withColumnRenamed("source", "of")
    targets = written(sizes.join(targets.drop("source_size"), F.col("source").eqNullSafe(F.col("of"))).drop("of"), "targets")

    chance = F.xxhash64("doc_id", F.lit(seed))
    shard = F.pmod(chance, F.floor(F.col("source_docs") / SHARD_DOCS) + 1)
    named = targets.withColumnRenamed("source", "of")
    docs = docs.join(named, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    docs = docs.withColumn("shard", F.struct(F.coalesce("source", F.lit("")).alias("name"), F.isnull("source").alias("none"), shard.alias("n")))
    shards = docs.groupBy("shard").agg(F.sum("size").alias("words"), F.first(F.col("target") / F.col("source_size")).alias("rate"))
    shards = written(shards.withColumn("votes", F.coalesce(F.col("words") * F.col("rate"), F.lit(0.0))), "shards")
    total = targets.agg(F.sum("target")).first()[0] or 0.0
    quotas = highest_quotients(shards, total / block_words).select(
        "shard", "words", F.least(F.col("seats") * block_words, MOST_REPEATS * F.col("words")).alias("quota"), F.pmod(F.xxhash64("shard", F.lit(seed)), F.greatest("words", F.lit(1))).alias("begin")
    )

    row = Window.partitionBy("shard").orderBy(chance, "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    docs = docs.join(quotas, "shard").withColumn("at", F.coalesce(F.sum("size").over(row), F.lit(0)))
    extra = F.when(F.col("words") > 0, F.col("quota") % F.col("words")).otherwise(0)
    docs = docs.withColumn("copies", F.when(F.col("size") > 0, F.floor(F.col("quota") / F.col("words"))).otherwise(0)).withColumn("end", F.col("begin") + extra)

    def part(low, high):
        """The overlap of the shard's words [low, high) with the document."""
        low, high = (F.least(F.greatest(x - F.col("at"), F.lit(0)), F.col("size")) for x in (low, high))
        return F.struct(low.alias("from"), F.greatest(low, high).alias("to"))

    parts = F.array(part(F.lit(0), F.col("end") - F.col("words")), part(F.col("begin"), F.col("end")))
    docs = docs.withColumn("parts", F.filter(parts, lambda x: x["to"] > x["from"]))
    taken = F.col("copies") * F.col("size") + F.aggregate("parts", F.lit(0).cast("long"), lambda n, x: n + x["to"] - x["from"])
    return docs.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "copies", "parts")


def mixed_texts(docs: DataFrame, block_words: int = 8, seed: int = 11) -> DataFrame:
    """The mix itself: the columns of ``docs``, with a row for each whole copy and each part that is taken."""
    whole = F.struct(F.lit(0).cast("long").alias("from"), F.col("size").alias("to"))
    takes = F.concat(F.array_repeat(whole, F.col("copies").cast("int")), "parts")
    plan = mix_sources(docs, block_words, seed).select("doc_id", "size", F.explode(takes).alias("take"))
    # Kept as one struct, the documents' columns can't clash with those of the plan.
    taken = docs.select(F.struct("*").alias("row")).join(plan, F.col("row.doc_id") == F.col("doc_id"))
    pieces = F.regexp_extract_all("row.text", F.lit(rf"^[\x20\x09-\x0D]*{WORD}[\x20\x09-\x0D]*|{WORD}[\x20\x09-\x0D]*"), F.lit(0))
    length = F.col("take.to") - F.col("take.from")
    cut = F.array_join(F.slice(pieces, F.col("take.from").cast("int") + 1, length.cast("int")), "")
    text = F.when(length == F.col("size"), F.col("row.text")).otherwise(cut)
    return taken.select(F.col("row").withField("text", text).alias("row")).select("row.*")


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 1, 2, 3 in turn, takes from each document."""
    mix = mix_sources(spark.read.parquet(table_path(sf_dir, "documents")))
    return mix.select("doc_id", "size", "source_size", "target", "taken")
