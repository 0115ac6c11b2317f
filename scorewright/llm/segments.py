"""Cut texts before spaces into segments that a byte-level tokenizer encodes independently.

Byte-level pair encoders attach one space to the word after it, so no token
crosses from one segment into the next. A corpus repeats its segments, and each
distinct one needs to be encoded only once per worker.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable

import numpy as np
import tiktoken

from scorewright.llm.words import BREAKS, span_hashes

TOKENIZER = "byte_bpe_50k.json"
#: How the byte-level encoders split text into pieces before pairing.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Distinct segments that a worker remembers before it starts anew.
REMEMBERED = 300_000


def tokenizer_file(folder: str | None = None) -> bytes:
    """Content of the tokenizer's file in the folder, or else in the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER), "rb") as f:
        return f.read()


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def byte_pair_encoding(file: bytes) -> tiktoken.Encoding:
    """An encoder of a tokenizer file's vocabulary, whose ids follow the order of its merges."""
    spec, letters = json.loads(file), byte_letters()
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    ranks = {bytes(letters[x] for x in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_pairs", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)


def segment_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where segments start: at each text, and at each space beside a plain ASCII character that isn't white space."""
    plain = ~BREAKS[data] & (data < 128)
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (data[1:] == 32) & (plain[:-1] | np.append(plain[2:], False))
    cut[offsets] = True
    return np.flatnonzero(cut[:-1])


class Remembered:
    """A value for each distinct segment, computed once; ``compute`` maps a list of byte strings to values."""

    def __init__(self, compute: Callable[[list[bytes]], list]):
        self.compute, self.values = compute, {}

    def of(self, data: np.ndarray, starts: np.ndarray) -> tuple[list, np.ndarray]:
        """Values of the distinct segments, and for each segment the index of its value."""
        ends = np.append(starts[1:], len(data))
        keys, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.values) > REMEMBERED:
            self.values = {}
        found = [self.values.get(k) for k in keys.tolist()]
        new = [i for i, v in enumerate(found) if v is None]
        raw = data.tobytes()
        spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)
        for i, value in zip(new, self.compute([raw[a:b] for a, b in spans]), strict=True):
            found[i] = self.values[int(keys[i])] = value
        return found, which
