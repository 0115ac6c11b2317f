"""A quality classifier that compares how well two dictionaries compress a text.

One zstandard dictionary is built from good and one from bad labelled texts. The
better the good one does beside the bad one, the more a text is like the good
texts. Sizes are normalised by length and turned into a probability by a
logistic calibration on the labelled sample, which also sees the size without a
dictionary, because very repetitive texts compress well under either.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.llm.labelled import sample_texts
from scorewright.session import table_path

#: Texts are compressed in parts, so that a dictionary counts throughout long ones.
PART, DICTIONARY = 1024, 65536


def build_dictionary(texts: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A trained dictionary, or the texts themselves where they are too few to train on."""
    parts = [t[i : i + 2 * PART] for t in texts for i in range(0, len(t), 2 * PART)]
    if len(parts) >= 200:
        return zstandard.train_dictionary(DICTIONARY, parts)
    return zstandard.ZstdCompressionDict((b"".join(texts) or b"-" * 8)[-DICTIONARY:].rjust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)


class Sizes:
    """Normalised compressed sizes of texts under the two dictionaries."""

    def __init__(self, good: zstandard.ZstdCompressionDict, bad: zstandard.ZstdCompressionDict):
        plain = {"write_content_size": False, "write_dict_id": False}
        self.good, self.bad = (zstandard.ZstdCompressor(level=3, dict_data=x, **plain) for x in (good, bad))
        self.alone = zstandard.ZstdCompressor(level=3)

    def features(self, text: bytes) -> list[float]:
        parts = [text[i : i + PART] for i in range(0, max(len(text), 1), PART)]
        lengths = np.array([len(p) + 8 for p in parts])
        good, bad = (np.array([len(c.compress(p)) for p in parts]) for c in (self.good, self.bad))
        gain, total = (bad - good) / lengths, lengths.sum()
        return [(bad - good).sum() / total, gain.min(), gain.max(), good.sum() / total, len(self.alone.compress(text)) / total, np.log(total)]


@dataclass
class Calibration:
    """A logistic model over the standardised sizes, their squares and products."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @staticmethod
    def _terms(x: np.ndarray) -> np.ndarray:
        i, j = np.triu_indices(x.shape[1])
        return np.column_stack([np.ones(len(x)), x, x[:, i] * x[:, j]])

    @classmethod
    def fit(cls, x: np.ndarray, good: np.ndarray, share: np.ndarray) -> Calibration:
        mean, scale = x.mean(0), x.std(0) + 1e-6
        terms = cls._terms(np.clip((x - mean) / scale, -4, 4))
        weights, share = np.zeros(terms.shape[1]), share / share.mean()
        loss = lambda w: (share * np.logaddexp(0, np.where(good, -1, 1) * (terms @ w))).sum() + 0.5 * (w[1:] ** 2).sum()
        ridge = np.diag([1e-3] + [1.0] * (len(weights) - 1))
        for _ in range(100):
            p = 1 / (1 + np.exp(-np.clip(terms @ weights, -35, 35)))
            slope = terms.T @ (share * (good - p)) - ridge @ weights
            step = np.linalg.solve((terms * (share * p * (1 - p))[:, None]).T @ terms + ridge, slope)
            size = 1.0
            while loss(weights + size * step) > loss(weights) and size > 1e-6:
                size /= 2
            weights = weights + size * step
            if np.abs(size * step).max() < 1e-6:
                break
        return cls(mean, scale, weights)

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._terms(np.clip((x - self.mean) / self.scale, -4, 4)) @ self.weights, -35, 35)))


def _scores(batches: Iterator[pa.RecordBatch], good: bytes, bad: bytes, kinds: tuple[int, int], model: Calibration) -> Iterator[pa.RecordBatch]:
    sizes = Sizes(*(zstandard.ZstdCompressionDict(x, dict_type=k) for x, k in zip((good, bad), kinds, strict=True)))
    for batch in batches:
        if len(batch):
            found = np.array([sizes.features(t.as_buffer() if t.is_valid else b"") for t in batch.column(1).cast(pa.binary())], float)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(found))], names=["doc_id", "score"])


def score_quality(docs: DataFrame, labels: DataFrame, fit_rows: int = 3000, fit_bytes: int = 12_000_000) -> DataFrame:
    """Probability that each text of ``docs`` (doc_id, text) is good: doc_id and score.

    ``labels`` holds doc_id and label (1 good, 0 bad). The model is fitted on at
    most ``fit_rows`` texts and ``fit_bytes`` bytes of each label; every text is
    scored whole. Null counts as empty. Without labels all scores are 0.5.
    """
    sample = sample_texts(docs, labels, fit_rows, fit_bytes)
    texts, label = [t.encode() for t in sample["text"]], sample["label"].to_numpy() == 1
    # Half of the texts build the dictionaries and the others calibrate, as a text compresses best under its own dictionary.
    built = np.arange(len(texts)) % 2 == 0
    pick = lambda which: [t for t, x in zip(texts, which, strict=True) if x]
    good, bad = build_dictionary(pick(label & built)), build_dictionary(pick(~label & built))
    kinds = tuple(zstandard.DICT_TYPE_FULLDICT if d.dict_id() else zstandard.DICT_TYPE_RAWCONTENT for d in (good, bad))
    sizes, used = Sizes(good, bad), ~built if (~built).sum() > 50 else np.ones(len(texts), bool)
    x = np.array([sizes.features(t) for t in pick(used)], float).reshape(-1, 6)
    model = Calibration.fit(x, label[used], sample["share"].to_numpy(float)[used]) if len(x) else Calibration(np.zeros(6), np.ones(6), np.zeros(28))
    good, bad = good.as_bytes(), bad.as_bytes()
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    return docs.mapInArrow(lambda it: _scores(it, good, bad, kinds, model), "doc_id long, score double")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality scores of all documents, learnt from two thirds of the labels; the others are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = spark.read.parquet(table_path(sf_dir, "labels")).where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scores = score_quality(spark.read.parquet(table_path(sf_dir, "documents")), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
