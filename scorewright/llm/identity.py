"""An id of its own for every document, whatever the input's ids are like."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.llm.stages import written


def with_own_ids(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text), each with a doc_id that no other row has.

    Of rows that share an id and the text, one stays. Where texts under one id
    differ, one keeps the id. The others, and rows without an id, get a negative
    one from a hash of their id and text. Other columns keep their values.
    """
    digest = F.xxhash64("text")
    ids = docs.select("doc_id", digest.alias("digest")).groupBy("doc_id").agg(F.min("digest").alias("first"), F.count("*").alias("n"))
    odd = written(ids.where("n > 1 or doc_id is null"), "odd_ids")
    if odd.isEmpty():
        return docs
    kind = docs.schema["doc_id"].dataType
    made = (-F.pmod(F.xxhash64("row.doc_id", "row.text"), F.lit(2**62)) - 1).cast(kind)
    # Kept as one struct, the input's columns can't clash with those used here.
    rows = docs.select(F.struct("*").alias("row"), digest.alias("digest"))
    joined = rows.where("row.doc_id is not null").join(odd.where("doc_id is not null").select(F.col("doc_id").alias("shared"), "first"), F.col("row.doc_id") == F.col("shared"), "left")
    own = F.when(F.col("digest") == F.col("first"), F.col("row.doc_id")).otherwise(made)
    again = joined.where("shared is not null").select(own.alias("own"), "row").union(rows.where("row.doc_id is null").select(made.alias("own"), "row"))
    again = again.groupBy("own").agg(F.first("row").alias("row")).select(F.col("row").withField("doc_id", F.col("own")).alias("row"))
    return joined.where("shared is null").select("row").union(again).select("row.*")
