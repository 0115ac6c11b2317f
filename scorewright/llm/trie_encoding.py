"""Encode whole texts with a byte-pair vocabulary through a trie of their words, and decode them.

The encoding of a word's prefix is the encoding of a shorter prefix and one last
token. So a trie node needs to know only its last token and the node where that
token begins, and words that start alike share this work. Distinct words go into
the trie in sorted order; new nodes are then numbered depth first, and their last
tokens are found in that order.

A null text is encoded as an empty one. Repeated rows give repeated results.
"""

from __future__ import annotations

import json
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewright.llm.segments import PIECES, Remembered, byte_letters, segment_starts, tokenizer_file
from scorewright.llm.words import flat_bytes, row_slices
from scorewright.session import table_path

#: A trie with more nodes than this starts anew, which bounds a worker's memory.
MOST_NODES = 600_000
#: Pairs of neighbouring tokens whose verdict a worker remembers.
MOST_PAIRS = 500_000
#: Longer words are walked on their own, at a few bytes of memory for each of theirs.
LONGEST_SHARED = 1000

_pieces = regex.compile(PIECES)
_worker: dict[tuple[str, int], object] = {}


class PrefixTrie:
    """Encodings of words by the vocabulary of a tokenizer's JSON file, whose ids follow the order of its merges."""

    def __init__(self, file: bytes):
        spec, letters = json.loads(file), byte_letters()
        ids = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", []) if t["special"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.halves, self.joined = {}, {}
        for merge in spec["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            whole = ids[left + right]
            self.halves[whole] = ids[left], ids[right]
            self.joined[ids[left], ids[right]] = whole
        # Every token spelt backwards, to find all tokens that end at a node by walking up from it.
        self.ending, self.ended, nodes = {}, {}, 1
        for token, number in ids.items():
            if token in self.special:
                continue
            node = 0
            for letter in reversed(token):
                step = node << 8 | letters[letter]
                if step not in self.ending:
                    self.ending[step] = nodes
                    nodes += 1
                node = self.ending[step]
            self.ended[node] = number
        self.settled: dict[int, bool] = {}
        self._restart()

    def _restart(self) -> None:
        self.children: dict[int, int] = {}
        self.parent, self.byte = array("i", [-1]), array("B", [0])
        self.last, self.begin = array("i", [-1]), array("i", [0])

    def _apart(self, left: int, right: int, before: int) -> bool:
        """Whether merges earlier than ``before`` leave the border between two tokens uncrossed.

        The merges that made the two tokens are undone, latest first. The border
        is crossed if the tokens then beside it have a merge that came earlier
        than the one undone.
        """
        while True:
            if self.joined.get((left, right), before) < before:
                return False
            if left not in self.halves and right not in self.halves:
                return True
            if right not in self.halves or (left in self.halves and left > right):
                before, left = left, self.halves[left][1]
            else:
                before, right = right + 1, self.halves[right][0]

    def _stands(self, left: int, right: int) -> bool:
        """Whether ``right`` can follow ``left``, or begin a word if ``left`` is -1; remembers the verdict."""
        if len(self.settled) > MOST_PAIRS:
            self.settled.clear()
        if left >= 0:
            stands = self._apart(left, right, 1 << 31)
        else:
            half = self.halves.get(right)
            stands = half is None or self._apart(*half, right)
        self.settled[left << 20 | right] = stands
        return stands

    def _grow(self, word: bytes) -> int:
        """The word's node, after adding the nodes that are missing on the way."""
        node, children = 0, self.children
        for i, byte in enumerate(word):
            below = children.get(node << 8 | byte)
            if below is None:
                for more in word[i:]:
                    children[node << 8 | more] = below = len(self.parent)
                    self.parent.append(node)
                    self.byte.append(more)
                    node = below
                return node
            node = below
        return node

    def _settle(self, node: int) -> None:
        """Find the last token of a node whose ancestors have theirs."""
        ending, ended, parent, byte = self.ending, self.ended, self.parent, self.byte
        at, state, found = node, 0, []
        while at:
            state = ending.get(state << 8 | byte[at])
            if state is None:
                break
            at = parent[at]
            if state in ended:
                found.append((ended[state], at))
        token, at = self._longest(found, self.last)
        self.last.append(token)
        self.begin.append(at)

    def _longest(self, found: list[tuple[int, int]], last: array) -> tuple[int, int]:
        """The longest of the tokens ending at a node, shortest first, that can follow the one before it."""
        while True:
            token, at = found.pop()
            left = last[at]
            stands = self.settled.get(left << 20 | token)
            if stands or (stands is None and self._stands(left, token)):
                return token, at

    def _long(self, word: bytes) -> bytes:
        """Ids of one word by the same steps along a single path."""
        ending, ended = self.ending, self.ended
        last, begin = array("i", [-1]), array("i", [0])
        for end in range(1, len(word) + 1):
            at, state, found = end, 0, []
            while at:
                state = ending.get(state << 8 | word[at - 1])
                if state is None:
                    break
                at -= 1
                if state in ended:
                    found.append((ended[state], at))
            token, at = self._longest(found, last)
            last.append(token)
            begin.append(at)
        return _read_back(len(word), last, begin)

    def words(self, words: set[str]) -> dict[str, bytes]:
        """Ids of each distinct word."""
        if len(self.parent) > MOST_NODES:
            self._restart()
        nodes, found = {}, {}
        for word in sorted(words):
            raw = word.encode("utf-8", "surrogatepass")
            if len(raw) <= LONGEST_SHARED:
                nodes[word] = self._grow(raw)
            else:
                found[word] = self._long(raw)
        for node in range(len(self.last), len(self.parent)):
            self._settle(node)
        for word, node in nodes.items():
            found[word] = _read_back(node, self.last, self.begin)
        return found

    def texts(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit numbers; strings of special tokens inside it become these tokens."""
        whole, marked = [t.decode("utf-8", "surrogatepass") for t in texts], set()
        if self.special:
            marked = {i for i, text in enumerate(whole) if self.special_pattern.search(text)}
        cut = []
        for i, text in enumerate(whole):
            if i in marked:
                parts = self.special_pattern.split(text)
                cut.append([x for p in parts for x in ([p] if p in self.special else _pieces.findall(p))])
            else:
                cut.append(_pieces.findall(text))
        ids = self.words({x for row in cut for x in row if x not in self.special})
        ids |= {token: number.to_bytes(4, "little") for token, number in self.special.items()}
        return [b"".join([ids[x] for x in row]) for row in cut]


def _read_back(node: int, last: array, begin: array) -> bytes:
    ids = []
    while node:
        ids.append(last[node])
        node = begin[node]
    return np.array(ids[::-1], "<u4").tobytes() if len(ids) > 1 else ids[0].to_bytes(4, "little")


def _encoded(batches: Iterator[pa.RecordBatch], file: bytes) -> Iterator[pa.RecordBatch]:
    key = "encode", zlib.crc32(file)
    if key not in _worker:
        _worker[key] = Remembered(PrefixTrie(file).texts)
    encoder = _worker[key]
    for batch in batches:
        data, offsets = flat_bytes(batch.column(1))
        for low, high in row_slices(offsets, 1 << 20):
            part, at = data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
            starts = segment_starts(part, at)
            values, which = encoder.of(part, starts) if len(starts) else ([], np.zeros(0, int))
            which, bounds = which.tolist(), np.searchsorted(starts, at).tolist()
            ids = [b"".join([values[j] for j in which[a:b]]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            counts = pa.array([len(x) // 4 for x in ids], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0)[low:high], counts, pa.array(ids, pa.binary())], names=["doc_id", "n_tokens", "ids"])


def encode_texts(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Encode every text of ``docs`` (doc_id, text): doc_id, n_tokens and ids.

    ``ids`` holds the tokens as little-endian 32-bit numbers, as training files do.
    ``tokenizers`` is the folder of the tokenizer's file.
    """
    file = tokenizer_file(tokenizers)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    return docs.mapInArrow(lambda it: _encoded(it, file), "doc_id long, n_tokens long, ids binary")


def _token_bytes(file: bytes) -> list[bytes]:
    spec, letters = json.loads(file), byte_letters()
    special = {t["id"]: t["content"].encode() for t in spec.get("added_tokens", [])}
    ids = {number: token for token, number in spec["model"]["vocab"].items()}
    return [special[i] if i in special else bytes(letters[x] for x in ids[i]) for i in range(max(*ids, *special) + 1)]


def _decoded(batches: Iterator[pa.RecordBatch], file: bytes, column: int) -> Iterator[pa.RecordBatch]:
    key = "decode", zlib.crc32(file)
    if key not in _worker:
        _worker[key] = _token_bytes(file)
    look_up = _worker[key].__getitem__
    for batch in batches:
        data, offsets = flat_bytes(batch.column(column))
        for low, high in row_slices(offsets, 1 << 22):
            texts = []
            for a, b in zip(offsets[low:high].tolist(), offsets[low + 1 : high + 1].tolist(), strict=True):
                ids = np.frombuffer(data[a:b], "<u4").tolist()
                texts.append(b"".join(map(look_up, ids)).decode("utf-8", "replace"))
            part = batch.slice(low, high - low)
            columns = [pa.array(texts, pa.string()) if i == column else c for i, c in enumerate(part.columns)]
            yield pa.RecordBatch.from_arrays(columns, names=["text" if i == column else n for i, n in enumerate(part.schema.names)])


def decode_ids(encoded: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Replace the column ``ids`` by ``text``: the text that the ids stand for, special tokens included.

    Null ids give an empty text. Other columns stay as they are.
    """
    file, column = tokenizer_file(tokenizers), encoded.columns.index("ids")
    fields = [T.StructField("text", T.StringType()) if f.name == "ids" else f for f in encoded.schema.fields]
    return encoded.mapInArrow(lambda it: _decoded(it, file, column), T.StructType(fields))


def document_round_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode all documents: token counts and digests of the ids and of the decoded texts."""
    encoded = encode_texts(spark.read.parquet(table_path(sf_dir, "documents")))
    decoded = decode_ids(encoded.withColumn("ids_sha256", F.sha2("ids", 256)))
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"))
