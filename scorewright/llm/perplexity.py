"""Quality rules: counts over words and lines, and bands of n-gram perplexity.

Each language has a modified Kneser-Ney model of character trigrams, counted over
all its texts. A trigram is hashed to one number, its three code points side by
side, so no two share one. A model is two arrays, the sorted hashes and their
log-probabilities, and takes 12 bytes for each different trigram of the language.
Each language also has its own lower and upper perplexity band around its median;
texts outside it are rejected.

Perplexity is taken per word, and only words with a letter or digit count. Junk
strewn with symbols is common enough for the model to foresee the symbols that
follow a first one, so per character such a text looks ordinary; per word, all
its symbols add to the loss of the few words between them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.llm.stages import written
from scorewright.llm.words import BREAKS, flat_bytes, row_slices, span_hashes, split_words, word_bounds
from scorewright.session import table_path

#: More than there are code points; a trigram's hash is a number of three digits to this base.
LETTERS = 1 << 21
#: Different trigrams that a task holds before it adds up their counts.
HELD = 1 << 22
SYMBOLS = np.isin(np.arange(256), [*b"#*$%&|<>"])
#: Bytes of letters and digits; every character beyond ASCII counts as a letter.
SPOKEN = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
#: Half the width of a band, in median absolute deviations, and the least in log-perplexity.
SPREAD, LEAST_SPREAD = 9.0, 1.5
#: A short text's perplexity varies more. Its band widens as if each text had this many words' worth of variation of its own.
OWN_WORDS = 100

_RULES = "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_perplexity double"


def code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of UTF-8 text, with a space for white space and control characters, and which bytes begin one."""
    first = data & 0xC0 != 0x80
    at = np.flatnonzero(first)
    codes = data[at].astype(np.int64)
    codes[(codes < 33) | (codes == 127)] = 32
    long = np.flatnonzero(codes > 127)
    lead, at = codes[long], at[long]
    size = 2 + (lead >= 0xE0) + (lead >= 0xF0)
    codes[long] = lead & (0x7F >> size)
    for i in (1, 2, 3):
        more = size > i
        codes[long[more]] = codes[long[more]] << 6 | data[at[more] + i] & 0x3F
    return codes, first


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all trigrams of whole characters inside the texts, and each text's first index in them."""
    codes, first = code_points(data)
    offsets = np.concatenate(([0], np.cumsum(first)))[offsets]
    grams = (codes[:-2] * LETTERS + codes[1:-1]) * LETTERS + codes[2:]
    inside = np.ones(len(codes), bool)
    starts = offsets[:-1][offsets[:-1] < len(codes)]
    inside[starts], inside[np.minimum(starts + 1, len(codes) - 1)] = False, False
    ends = np.flatnonzero(inside)
    return grams[ends - 2], np.searchsorted(ends, offsets)


def _by_language[Rows: (pa.RecordBatch, pa.Table)](rows: Rows) -> Iterator[tuple[str, Rows]]:
    """The rows of each language in the column ``lang``."""
    for lang in pc.unique(rows.column("lang")):
        yield lang.as_py(), rows.filter(pc.equal(rows.column("lang"), lang))


def _add_up(grams: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Different trigrams in order, and the sum of each one's counts."""
    every, many = np.concatenate(grams), np.concatenate(counts)
    order = np.argsort(every)
    every = every[order]
    heads = np.flatnonzero(np.concatenate(([True], every[1:] != every[:-1])))
    return every[heads], np.add.reduceat(many[order], heads)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, list] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        for lang, parts in held.items():
            grams, counts = _add_up(*zip(*parts, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], names=["lang", "gram", "n"])
        held.clear()

    for batch in batches:
        for lang, rows in _by_language(batch):
            data, offsets = flat_bytes(rows.column("text"))
            for low, high in row_slices(offsets, 1 << 20):
                part, at = data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
                grams, counts = np.unique(_trigrams(part, at)[0], return_counts=True)
                if len(grams):
                    held.setdefault(lang, []).append((grams, counts))
        if sum(len(grams) for parts in held.values() for grams, _ in parts) > HELD:
            yield from flush()
    yield from flush()


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the wanted keys are among sorted ones, and which are there at all."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def kneser_ney(grams: np.ndarray, counts: np.ndarray, letters: int = LETTERS, wanted: np.ndarray | None = None) -> np.ndarray:
    """Log-probability of the last letter of each wanted trigram after its first two, by modified Kneser-Ney smoothing.

    Without ``wanted``, of all trigrams of so many letters, in order."""
    order = np.argsort(grams)
    grams, counts = grams[order], counts[order].astype(float)
    wanted = np.arange(letters**3) if wanted is None else wanted

    def level(keys: np.ndarray, counts: np.ndarray, wanted: np.ndarray, lower: np.ndarray | float) -> np.ndarray:
        """Probabilities of the last letter, the discounted mass going to the lower order."""
        n1, n2, n3, n4 = ((counts == i).sum() for i in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2) if n1 and n2 else 0.5
        steps = [i - (i + 1) * y * b / a if a and b else 0.5 * i for i, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
        discount = np.select([counts == 1, counts == 2], np.clip(steps[:2], 0.05, [0.95, 1.9]), np.clip(steps[2], 0.05, 2.9))
        before = keys // letters
        heads = np.flatnonzero(np.concatenate(([True], before[1:] != before[:-1])))
        total, left = np.add.reduceat(counts, heads), np.add.reduceat(discount, heads)
        (at, seen), (context, known) = _find(keys, wanted), _find(before[heads], wanted // letters)
        return np.where(seen, (counts - discount)[at] / total[context], 0) + np.where(known, left[context] / total[context], 1) * lower

    pairs, before_pair = np.unique(grams % letters**2, return_counts=True)
    single, before_single = np.unique(pairs % letters, return_counts=True)
    lowest = level(single, before_single.astype(float), wanted % letters, 1 / letters)
    middle = level(pairs, before_pair.astype(float), wanted % letters**2, lowest)
    return np.log(level(grams, counts, wanted, middle)).astype(np.float32)


def trigram_models(docs: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """For each language, the sorted hashes of all its trigrams and their log-probabilities."""
    counts = docs.select("text", "lang").mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    models = {}
    for lang, rows in _by_language(counts.toArrow()):
        grams, n = (rows.column(x).to_numpy() for x in ("gram", "n"))
        order = np.argsort(grams)
        models[lang] = grams[order], kneser_ney(grams[order], n[order], wanted=grams[order])
    return models


def repeated(values: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which values occur more than once for the same owner."""
    keys = values ^ (owner.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def _line_repeats(data: np.ndarray, offsets: np.ndarray, word_starts: np.ndarray) -> np.ndarray:
    """For each text, its lines with a word that equal an earlier one."""
    edge = np.zeros(len(data) + 1, bool)
    edge[1:] = data == 10
    edge[offsets] = True
    starts = np.flatnonzero(edge[:-1])
    ends = np.append(starts[1:], len(data))
    ends = ends - ((ends > starts) & (data[np.maximum(ends - 1, 0)] == 10))
    filled = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    starts, ends = starts[filled], ends[filled]
    owner = np.searchsorted(offsets, starts, "right") - 1
    lines = span_hashes(data, starts, ends) ^ (owner.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    first = np.zeros(len(lines), bool)
    first[np.unique(lines, return_index=True)[1]] = True
    return np.bincount(owner[~first], minlength=len(offsets) - 1)


def _rules(batches: Iterator[pa.RecordBatch], models: dict[str, tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    for lang, batch in (rows for batch in batches for rows in _by_language(batch)):
        hashes, chances = models.get(lang, (np.zeros(0, np.int64), np.zeros(0, np.float32)))
        data, offsets = flat_bytes(batch.column(1))
        for low, high in row_slices(offsets, 1 << 20):
            part, at = data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
            count = lambda mask: np.diff(np.concatenate(([0], np.cumsum(mask)))[at])
            words, starts, ends = split_words(part, at)
            bounds = word_bounds(starts, at)
            owner = np.repeat(np.arange(high - low), np.diff(bounds))
            windows = np.flatnonzero(owner[2:] == owner[:-2])
            held = words[windows] * np.uint64(0x100000001B3) + words[windows + 1]
            held = windows[repeated(held * np.uint64(0x100000001B3) + words[windows + 2], owner[windows])]
            again = np.zeros(len(words) + 1, bool)
            again[held] = again[held + 1] = again[held + 2] = True
            grams, first = _trigrams(part, at)
            spoken = np.concatenate(([0], np.cumsum(SPOKEN[part])))
            spoken = np.concatenate(([0], np.cumsum(spoken[ends] > spoken[starts])))[bounds]
            loss = -np.diff(np.concatenate(([0.0], np.cumsum(chances[np.searchsorted(hashes, grams)], dtype=np.float64)))[first]) / np.maximum(np.diff(spoken), 1)
            columns = [
                np.diff(bounds), count(~BREAKS[part] & (part & 0xC0 != 0x80)), count(SYMBOLS[part]),
                _line_repeats(part, at, starts), np.diff(np.concatenate(([0], np.cumsum(again)))[bounds]),
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[low:high], batch.column(2)[low:high], *[pa.array(x.astype(np.int64)) for x in columns], pa.array(loss)],
                names=["doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "log_perplexity"],
            )


def judge_texts(docs: DataFrame) -> DataFrame:
    """Rule figures and a verdict for each text of ``docs`` (doc_id, text, lang).

    ``base_failed``: under 50 words, or more than half of them in repeated
    three-word windows. ``kept``: neither that, nor outside the perplexity band of
    the language. Bands come from all texts that pass the base rules, copies
    counted once. ``log_perplexity`` is per word with a letter or digit. Null texts
    have no words; null is a language of its own.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce("lang", F.lit("")).alias("lang"))
    models = docs.sparkSession.sparkContext.broadcast(trigram_models(docs))
    judged = docs.mapInArrow(lambda it: _rules(it, models.value), _RULES)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = written(judged.withColumn("base_failed", failed), "rules")
    sound = judged.where("not base_failed").select("lang", "log_perplexity", "n_words").distinct()
    middle = written(sound.groupBy("lang").agg(F.percentile_approx("log_perplexity", 0.5, 10000).alias("middle")), "medians")
    distance = F.abs(F.col("log_perplexity") - F.col("middle"))
    scale = F.sqrt(1 / F.col("n_words") + 1 / F.lit(OWN_WORDS))
    spread = F.percentile_approx(distance / scale, 0.5, 10000).alias("spread")
    bands = written(sound.join(middle, "lang").groupBy("lang", "middle").agg(spread), "bands")
    judged = judged.join(bands, "lang", "left")
    inside = distance <= F.greatest(SPREAD * F.col("spread") * scale, F.lit(LEAST_SPREAD))
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(True))).drop("lang", "middle", "spread")


def document_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality rules over all documents."""
    return judge_texts(spark.read.parquet(table_path(sf_dir, "documents"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "log_perplexity"
    )
