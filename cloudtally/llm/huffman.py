"""Canonical Huffman codes of limited length for token ids, with numpy.

Frequent ids get short codes. The codes follow from their lengths alone, so a
file only needs to hold those. Ids are coded in blocks, and the bit at which each
block starts is kept. Any block can then be decoded by itself, and many blocks
are decoded side by side: one table lookup yields the next id of all of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Longest code. The decoding table has 2 ** 20 entries, which take 5 MiB and are enough for a million different ids.
MAX_BITS = 20
BLOCK_IDS = 256
# Ids that are coded or decoded at once, which bounds the memory needed for texts of any length.
CHUNK_IDS = 1 << 20


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """The length of each symbol's code that gives the shortest total for these counts, none above ``limit``.

    Package-merge: ``limit`` times over, the cheapest symbols and packages of
    two are put in order. A symbol's code has one bit for every time it is among
    those needed.
    """
    n = len(counts)
    if n < 2:
        return np.ones(n, dtype=np.int64)
    if n > 1 << limit:
        raise ValueError(f"{n} different ids do not fit codes of {limit} bits")
    by_count = np.argsort(counts, kind="stable")
    weights = counts[by_count].astype(np.int64)
    packages, rounds = weights[:0], []
    for _ in range(limit):
        both = np.concatenate([weights, packages])
        order = np.argsort(both, kind="stable")
        rounds.append(order < n)
        both = both[order]
        packages = both[: len(both) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths, needed = np.zeros(n, dtype=np.int64), 2 * n - 2
    for is_symbol in reversed(rounds):
        symbols = int(is_symbol[:needed].sum())
        lengths[by_count[:symbols]] += 1
        needed = 2 * (needed - symbols)
    return lengths


@dataclass(frozen=True)
class Codebook:
    """Ids with their code lengths, shortest codes first and ids in order within a length."""

    ids: np.ndarray
    lengths: np.ndarray

    @classmethod
    def canonical(cls, ids: np.ndarray, lengths: np.ndarray) -> Codebook:
        order = np.lexsort((ids, lengths))
        return cls(ids[order].astype(np.int64), lengths[order].astype(np.int64))

    def spans(self) -> np.ndarray:
        """How many bit patterns of full length start with each code."""
        return np.int64(1) << (MAX_BITS - self.lengths)


class Encoder:
    def __init__(self, book: Codebook):
        size = int(book.ids.max(initial=0)) + 1
        self.code, self.length = np.zeros(size, dtype=np.uint64), np.zeros(size, dtype=np.int64)
        first = np.cumsum(book.spans()) - book.spans()
        self.code[book.ids] = (first >> (MAX_BITS - book.lengths)).astype(np.uint64)
        self.length[book.ids] = book.lengths

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The coded ids, and the bit at which every block starts."""
        coded, starts, size = [], [], 0
        for at in range(0, len(ids), CHUNK_IDS):
            data, start = self._chunk(ids[at : at + CHUNK_IDS])
            coded.append(data)
            starts.append(start + 8 * size)
            size += len(data)
        return b"".join(coded), np.concatenate(starts) if starts else np.zeros(0, dtype=np.int64)

    def _chunk(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        lengths = self.length[ids]
        ends = np.cumsum(lengths)
        starts = ends - lengths
        # A code lies in one 32-bit word or across two. Codes share no bits, so adding them sets the right ones.
        word = starts >> 5
        placed = self.code[ids] << (64 - (starts & 31) - lengths).astype(np.uint64)
        words = np.zeros(int(ends[-1] >> 5) + 2, dtype=np.uint64)
        np.add.at(words, word, placed >> np.uint64(32))
        np.add.at(words, word + 1, placed & np.uint64(0xFFFFFFFF))
        return words.astype(">u4").tobytes()[: (int(ends[-1]) + 7) // 8], starts[::BLOCK_IDS]


class Decoder:
    def __init__(self, book: Codebook):
        self.ids, self.lengths = np.zeros(1 << MAX_BITS, dtype=np.uint32), np.ones(1 << MAX_BITS, dtype=np.uint8)
        used = int(book.spans().sum())
        self.ids[:used] = np.repeat(book.ids, book.spans())
        self.lengths[:used] = np.repeat(book.lengths, book.spans())

    def decode(self, data: bytes, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The ids of blocks that start at the bits ``starts`` of ``data`` and hold ``counts`` ids each, in order."""
        raw = np.frombuffer(data + bytes(4), dtype=np.uint8).astype(np.uint32)
        # The 32 bits from each byte on.
        window = (raw[:-3] << 24) | (raw[1:-2] << 16) | (raw[2:-1] << 8) | raw[3:]
        out = np.zeros(int(counts.sum()), dtype=np.uint32)
        longest_first = np.argsort(-counts, kind="stable")
        position, place = starts[longest_first].astype(np.int64), (np.cumsum(counts) - counts)[longest_first]
        left = np.sort(counts)
        for step in range(int(counts.max(initial=0))):
            going = len(left) - int(np.searchsorted(left, step, side="right"))
            at = position[:going]
            bits = (window[at >> 3] << (at & 7).astype(np.uint32)) >> np.uint32(32 - MAX_BITS)
            out[place[:going] + step] = self.ids[bits]
            at += self.lengths[bits]
        return out
