"""Bounded samples of labelled texts to fit models on."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_texts(docs: DataFrame, labels: DataFrame, rows: int, size: int) -> pd.DataFrame:
    """At most ``rows`` whole texts, and about ``size`` bytes, for each label.

    ``labels`` holds doc_id and label; rows with a null are left out. Returns
    text, label and share: how many labelled rows each sampled one stands for.
    The sample depends only on the ids and sizes: texts over a hundredth of ``size``
    come last, so that a few of them don't take the room of all others, and each
    label keeps one text at least.
    """
    labels = labels.dropna().dropDuplicates(["doc_id"]).select("doc_id", "label", F.xxhash64("doc_id").alias("chance"))
    totals = dict(labels.groupBy("label").count().collect())
    chosen = [labels.where(F.col("label") == F.lit(x)).orderBy("chance", "doc_id").limit(rows) for x in sorted(totals)]
    if not chosen:
        return pd.DataFrame({"text": [], "label": [], "share": []})
    sample = chosen[0]
    for more in chosen[1:]:
        sample = sample.union(more)
    # The sample has at most ``rows`` rows a label, so it is small enough to send to every scan of the texts.
    found = docs.select("doc_id", "text").where("octet_length(text) > 0").join(F.broadcast(sample), "doc_id")
    order = Window.partitionBy("label").orderBy(F.octet_length("text") > size // 100, "chance", "doc_id")
    found = found.withColumn("so_far", F.sum(F.octet_length("text")).over(order)).withColumn("place", F.row_number().over(order))
    found = found.where((F.col("so_far") <= size) | (F.col("place") == 1)).select("text", "label").toPandas()
    return found.assign(share=found["label"].map(totals) / found.groupby("label")["label"].transform("size"))
