"""Count a byte-pair encoder's tokens with a finite-state transducer.

The tokens of a growing piece of text are known from the last token at each of
its ends: the new last token is the longest vocabulary entry that ends here and
that the encoder would leave standing beside the token before it. What a later
byte can still change is a finite state. Each transition carries the change in
the number of tokens, so a count is a sum along one path.

States are compiled when a text first reaches them.
"""

from __future__ import annotations

import json

import regex

from scorewright.llm.segments import PIECES, byte_letters

_PIECES = regex.compile(PIECES)
#: Compiled transitions that are kept before compiling starts anew.
MOST_TRANSITIONS = 800_000


class TokenCounter:
    """Counts tokens as the byte-pair vocabulary in a tokenizer's JSON file gives them."""

    def __init__(self, file: bytes):
        spec, letters = json.loads(file), byte_letters()
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        # Tokens are numbered in the order in which the encoder would make them.
        order = {letter: i for i, letter in enumerate(letters)}
        self.parts = {i: (i, i) for i in order.values()}
        self.pairs = {}
        for left, right in merges:
            made = order.setdefault(left + right, len(order))
            self.parts[made] = self.pairs[order[left], order[right]] = None
            self.parts[made], self.pairs[order[left], order[right]] = (order[left], order[right]), made
        self.special = [t["content"] for t in spec.get("added_tokens", []) if t["special"]]
        self.special_pattern = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        self.next_node, self.token_at, self.inner = {}, {}, {0}
        nodes = 1
        for token, number in order.items():
            node = 0
            for letter in token:
                self.inner.add(node)
                key = node << 8 | letters[letter]
                if key not in self.next_node:
                    self.next_node[key] = nodes
                    nodes += 1
                node = self.next_node[key]
            self.token_at[node] = number
        self._restart()

    def _restart(self) -> None:
        self.states, self.known, self.steps, self.stands = [(None, ())], {(None, ()): 0}, {}, {}

    def _stand(self, left: int, right: int) -> bool:
        """Whether the encoder leaves two neighbouring tokens as they are.

        Takes both apart again, latest pairing first, and looks for a pair across
        their border that the encoder would have joined before.
        """
        key, limit = (left, right), len(self.parts)
        if key not in self.stands:
            ok = None
            while ok is None:
                joined = self.pairs.get((left, right))
                if joined is not None and joined < limit:
                    ok = False
                elif left > right:
                    limit, whole = left, left
                    left = self.parts[left][1]
                    if left == whole:
                        ok = True
                else:
                    limit, whole = right + 1, right
                    right = self.parts[right][0]
                    if right == whole:
                        limit, whole = left, left
                        left = self.parts[left][1]
                        ok = True if left == whole else None
            self.stands[key] = ok
        return self.stands[key]

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """The next state and the change in the number of tokens."""
        last, open_ = self.states[state]
        still, made, change = [], None, 0
        for node, before, tokens in (*open_, (0, last, 0)):  # longest first
            node = self.next_node.get(node << 8 | byte)
            if node is None:
                continue
            token = self.token_at.get(node)
            if made is None and token is not None and (before is None or self._stand(before, token)):
                made, change = token, tokens + 1
            if node in self.inner:
                still.append((node, before, tokens))
        after = (made, tuple((n, b, t - change) for n, b, t in still))
        if after not in self.known:
            self.known[after] = len(self.states)
            self.states.append(after)
        self.steps[state << 8 | byte] = found = (self.known[after], change)
        return found

    def count_piece(self, piece: bytes) -> int:
        state = total = 0
        steps = self.steps
        for byte in piece:
            step = steps.get(state << 8 | byte) or self._compile(state, byte)
            state = step[0]
            total += step[1]
        return total

    def count(self, text: bytes) -> int:
        """Tokens of a text; strings of special tokens inside it count as one token each."""
        if len(self.steps) > MOST_TRANSITIONS:
            self._restart()
        text, total = text.decode("utf-8", "surrogatepass"), 0
        if self.special and any(s in text for s in self.special):
            total = len(self.special_pattern.findall(text))
            return total + sum(self.count(x.encode("utf-8", "surrogatepass")) for x in self.special_pattern.split(text) if x)
        return sum(self.count_piece(p.encode("utf-8", "surrogatepass")) for p in _PIECES.findall(text))
