"""A probabilistic suffix tree: variable-length contexts of symbols and what follows them.

A symbol is one byte, and a text is a byte string.

The tree holds every context that makes up at least a given share of the
training text, up to a greatest length, so its size has a bound that does not
depend on the corpus. A context keeps a distribution of its own only if a
divergence test finds that it predicts the next symbol clearly better than the
context one symbol shorter; otherwise it passes that one's distribution on.

Texts are scored by running through the tree as an automaton: every symbol
leads from the longest known suffix of what was read so far to the next one.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Symbols that texts must not contain: what stands before a text, and its end.
BEFORE, END = b"\t", b"\n"
# Weight of the shorter context's distribution, in symbols, when it smooths a longer one's.
SMOOTHING = 30.0
# The least gain in log-likelihood (nats) that a context needs to keep a distribution of its own.
LEAST_GAIN = 10.0
# Long texts are scored in pieces of this many symbols, side by side.
PIECE = 2048


class SuffixModel:
    """Built from counts: ``grams[d]`` has a context of ``d`` bytes and the byte that follows, packed into one number."""

    def __init__(self, depth: int, grams: Sequence[np.ndarray], counts: Sequence[np.ndarray]):
        self.depth = depth
        seen = np.unique(np.concatenate([grams[0], np.frombuffer(BEFORE + END, dtype=np.uint8)])).astype(np.int64)
        # The last symbol stands for all bytes that the training text does not have.
        self.symbols = np.full(256, len(seen), dtype=np.int32)
        self.symbols[seen] = np.arange(len(seen))
        width = len(seen) + 1
        contexts = [np.unique(g >> 8) if d else np.zeros(1, dtype=np.int64) for d, g in enumerate(grams)]
        offsets = np.cumsum([0, *map(len, contexts)])
        self.next = np.zeros((offsets[-1], width), dtype=np.int32)
        scores = np.zeros((offsets[-1], width))

        def number(of: np.ndarray, length: int) -> np.ndarray:
            """State numbers of contexts that are in the tree."""
            return offsets[length] + np.searchsorted(contexts[length], of)

        for d, known in enumerate(contexts):
            rows = np.zeros((len(known), width))
            context = np.searchsorted(known, grams[d] >> 8)
            np.add.at(rows, (context, self.symbols[grams[d] & 255]), counts[d])
            total = rows.sum(axis=1, keepdims=True)
            if d == 0:
                share = (rows + 0.5) / (total + 128)
            else:
                shorter = number(known & ((1 << 8 * (d - 1)) - 1), d - 1)
                expected = np.exp(scores[shorter])
                share = (rows + SMOOTHING * expected) / (total + SMOOTHING)
                gain = (rows * (np.log(share) - scores[shorter])).sum(axis=1)
                share[gain < LEAST_GAIN] = expected[gain < LEAST_GAIN]
                self.next[offsets[d] : offsets[d + 1]] = self.next[shorter]
            scores[offsets[d] : offsets[d + 1]] = np.log(share)
            if d + 1 < len(contexts) and len(contexts[d + 1]):
                longer = contexts[d + 1]
                self.next[number(longer >> 8, d), self.symbols[longer & 255]] = number(longer, d + 1)
        self.scores = (scores / np.log(10)).astype(np.float32).ravel()
        self.next = self.next.ravel()
        self.width = width

    def score(self, texts: Sequence[bytes]) -> np.ndarray:
        """The log10 probability of each text, its end included."""
        lead = BEFORE * self.depth
        symbols = self.symbols[np.frombuffer(b"".join(lead + t + END for t in texts), dtype=np.uint8)]
        lengths = np.array([len(t) + 1 for t in texts], dtype=np.int64)
        pieces = -(-lengths // PIECE)
        owner = np.repeat(np.arange(len(texts)), pieces)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = np.repeat(np.cumsum(lengths + self.depth) - lengths - self.depth, pieces) + within * PIECE
        length = np.minimum(PIECE, np.repeat(lengths, pieces) - within * PIECE) + self.depth
        order = np.argsort(-length, kind="stable")
        start, length, owner = start[order], length[order], owner[order]
        state, total = np.zeros(len(start), dtype=np.int64), np.zeros(len(start))
        # The symbols before a piece only lead to its first state.
        for time, n in enumerate(np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), side="left").tolist()):
            at = state[:n] * self.width + symbols[start[:n] + time]
            if time >= self.depth:
                total[:n] += self.scores[at]
            state = self.next[at].astype(np.int64)
        return np.bincount(owner, weights=total, minlength=len(texts)).astype(np.float64)


def gram_codes(texts: Sequence[bytes], depth: int) -> np.ndarray:
    """Every symbol of the texts and their ends, with the ``depth`` symbols before it, packed into one number each."""
    stream = np.frombuffer(b"".join(BEFORE * depth + t + END for t in texts), dtype=np.uint8)
    codes = np.zeros(len(stream) - depth, dtype=np.int64)
    for k in range(depth + 1):
        codes = (codes << 8) | stream[k : len(stream) - depth + k]
    return codes[stream[depth:] != BEFORE[0]]
