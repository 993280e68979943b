"""A set of hashes as a bit table of fixed size, small enough to send to every task.

The table never misses a hash that was put in. It may report others: few while
it is sparse, more as it fills. Callers verify what it lets through, so a full
table costs time and never changes a result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def build_table(hashes: DataFrame, bits: int) -> np.ndarray:
    """A table of ``2 ** bits`` bits, as 64-bit words, with two bits set for each value of the column ``hash``."""
    mask = F.lit((1 << bits) - 1)
    places = F.array(F.col("hash").bitwiseAND(mask), F.shiftrightunsigned("hash", 32).bitwiseAND(mask))
    one = F.expr("shiftleft(1L, CAST(place & 63 AS INT))")
    words = hashes.select(F.explode(places).alias("place")).groupBy(F.shiftright("place", 6).alias("at")).agg(F.bit_or(one).alias("word"))
    found = words.toArrow()
    table = np.zeros(1 << (bits - 6), dtype=np.int64)
    table[found["at"].to_numpy()] = found["word"].to_numpy()
    return table.view(np.uint64)


def in_table(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether both bits of each hash are set."""
    mask = np.uint64(len(table) * 64 - 1)
    places = hashes & mask, (hashes >> np.uint64(32)) & mask
    first, second = ((table[p >> np.uint64(6)] >> (p & np.uint64(63))) & np.uint64(1) for p in places)
    return (first & second).astype(bool)
