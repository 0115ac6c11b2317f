"""From raw documents to packed training sequences, one written table after another.

Each stage takes (spark, docs, sf_dir) and works on all that the stage before it
kept. All but the last return the columns of ``docs``.

Null texts count as empty, and a null language or source is one of its own. Until
documents are packed, rows that repeat an id and its text count once, and rows
without an id, or with one that another text has too, get a new one. An empty
table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.llm.identity import with_own_ids
from scorewright.llm.mixing import mixed_texts
from scorewright.llm.near_duplicates import near_duplicate_groups
from scorewright.llm.packing import pack_documents
from scorewright.llm.perplexity import judge_texts
from scorewright.llm.stages import written
from scorewright.llm.substrings import remove_repeats
from scorewright.session import table_path


def keep_sound_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject: short, repetitive or of unusual perplexity."""
    docs = with_own_ids(docs)
    return docs.join(judge_texts(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group whose five-word shingles are at least 80 % alike."""
    docs = with_own_ids(docs)
    return docs.join(near_duplicate_groups(docs, shingle=5, percent=80).where("kept").select("doc_id"), "doc_id", "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has too; documents of which nothing is left go."""
    docs = with_own_ids(docs)
    left = remove_repeats(docs, with_text=True).where("n_removed < n_bytes or n_bytes = 0").select("doc_id", "text", "n_removed")
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("row.n_chars")))
    # Kept as one struct, the documents' columns can't clash with those of the result.
    joined = docs.select(F.struct("*").alias("row")).join(left, F.col("row.doc_id") == F.col("doc_id"))
    return joined.select(row.alias("row")).select("row.*")


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and cut documents so that sources have their target shares of all words."""
    return mixed_texts(with_own_ids(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences of 1024; every row counts, as the mix repeats documents."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_sound_texts),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_by_weight),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
