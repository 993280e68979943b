"""Shuffle a corpus uniformly into shards of exact size.

How many rows of each input partition go to each shard follows a multivariate
hypergeometric law, given the partitions' row counts and the shards' sizes.
Drawing that table of counts first means that every partition can then deal
out its own rows without talking to the others, and the shards still come out
with exactly the sizes wanted:

1. count the rows of each partition,
2. draw the table of counts, partitions by shards,
3. permute each partition and deal its rows to the shards by its counts,
4. exchange the rows,
5. permute each shard.

The table is never held whole. A tree over the partitions splits the counts in
halves, each node with a random generator of its own, so a task walks down to
its partition's row of the table, and learns on the way how many rows of each
shard come from the partitions before it. That gives each row a place in its
shard, and a keyed permutation of the shard's places makes the final order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudtally.llm.corpus import quoted, read, spare_name, stored

SHARDS = 24
SEED = 23
# Rows of a shard that are written together. A shard of any size is spread over tasks in such blocks, which are small
# enough that tasks get about equally many bytes, long texts included.
BLOCK_ROWS = 2_000
# numpy draws hypergeometric numbers only for totals below this.
NUMPY_BELOW = 1_000_000_000
# monotonically_increasing_id() holds the partition above this bit and the row's position below it.
PARTITION_BIT = 33


def even_sizes(rows: int, shards: int) -> np.ndarray:
    """Shard sizes that differ by at most one row."""
    return np.full(shards, rows // shards, dtype=np.int64) + (np.arange(shards) < rows % shards)


def hypergeometric(rng: np.random.Generator, n: int, rest: int, taken: int) -> int:
    """How many of ``n`` rows are among ``taken`` drawn from these and ``rest`` others, for totals of any size.

    Inverts the distribution, summed from the ratios of neighbouring
    probabilities. What is left out at both ends is below double precision.
    """
    total = n + rest
    if total < NUMPY_BELOW:
        return int(rng.hypergeometric(n, rest, taken))
    mean = taken * (n / total)
    reach = int(12 * np.sqrt(mean * (rest / total) * ((total - taken) / (total - 1)))) + 60
    first, last = max(0, taken - rest, int(mean) - reach), min(n, taken, int(mean) + reach)
    k = np.arange(first, last, dtype=np.float64)
    steps = np.log((n - k) / (k + 1)) + np.log((taken - k) / (rest - taken + k + 1))
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    sums = np.cumsum(np.exp(logs - logs.max()))
    return first + int(np.searchsorted(sums, rng.random() * sums[-1], side="right"))


def draw(rng: np.random.Generator, available: np.ndarray, taken: int) -> np.ndarray:
    """How many of each kind are among ``taken`` rows drawn without replacement."""
    counts = np.zeros(len(available), dtype=np.int64)
    total = int(available.sum())
    for kind, n in enumerate(available.tolist()):
        rest = total - n
        k = hypergeometric(rng, n, rest, taken) if n and taken else 0
        counts[kind] = k
        taken, total = taken - k, rest
    return counts


class CommunicationMatrix:
    """The table of row counts, partitions by shards, one row at a time."""

    def __init__(self, partition_rows: np.ndarray, shard_sizes: np.ndarray, seed: int):
        self.ends = np.concatenate([[0], np.cumsum(partition_rows)])
        self.shard_sizes = shard_sizes
        self.seed = seed

    def row(self, partition: int) -> tuple[np.ndarray, np.ndarray]:
        """This partition's rows for each shard, and those that come from the partitions before it."""
        low, high = 0, len(self.ends) - 1
        counts, before = self.shard_sizes, np.zeros_like(self.shard_sizes)
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            left = draw(rng, counts, int(self.ends[middle] - self.ends[low]))
            if partition < middle:
                counts, high = left, middle
            else:
                counts, before, low = counts - left, before + left, middle
        return counts, before


def permuted(place: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Map places 0 to size - 1 one to one onto themselves, in an order given by ``key``.

    A Feistel network permutes the next even power of two; places that land
    outside are permuted again until they are inside.
    """
    half = (np.ceil(np.log2(np.maximum(size, 2))).astype(np.uint64) + np.uint64(1)) // np.uint64(2)
    mask = (np.uint64(1) << half) - np.uint64(1)
    size = size.astype(np.uint64)
    out = place.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half[todo], out[todo] & mask[todo]
        for turn in range(6):
            mixed = (right + key[todo] + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
            mixed *= np.uint64(0xBF58476D1CE4E5B9)
            mixed ^= mixed >> np.uint64(32)
            left, right = right, left ^ (mixed & mask[todo])
        out[todo] = (left << half[todo]) | right
        todo = todo[out[todo] >= size[todo]]
    return out.astype(np.int64)


def shard_rows(docs: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """All rows with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Shard sizes differ by at most one row. Every row counts by itself, so
    repeated rows and null or repeated ids are dealt like any others. An empty
    table gives empty shards, and fewer rows than shards leave some empty.
    Columns of the input named ``shard`` or ``slot`` are replaced. The rows
    come out grouped by shard and ordered by slot.
    """
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    docs = docs.select(*[F.col(quoted(c)) for c in kept])
    origin, dealt = spare_name(docs, "origin"), spare_name(docs, "dealt")
    # The rows are stored with their partition and position, so a task that runs again deals the same rows.
    numbered = stored(docs.withColumn(origin, F.monotonically_increasing_id()), "numbered")
    partition = F.shiftright(origin, PARTITION_BIT)
    counts = {r["p"]: r["n"] for r in numbered.groupBy(partition.alias("p")).agg(F.count("*").alias("n")).collect()}
    rows = np.zeros(max(counts, default=0) + 1, dtype=np.int64)
    rows[list(counts)] = list(counts.values())
    sizes = even_sizes(int(rows.sum()), shards)
    matrix = CommunicationMatrix(rows, sizes, seed)

    @F.pandas_udf("shard int, slot long")
    def deal(origins: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for ids in origins:
            ids = ids.to_numpy()
            owners, positions = ids >> PARTITION_BIT, ids & ((1 << PARTITION_BIT) - 1)
            shard, place = np.zeros(len(ids), dtype=np.int32), np.zeros(len(ids), dtype=np.int64)
            for owner in np.unique(owners).tolist():
                if owner not in known:
                    known = {owner: deal_partition(matrix, owner)}
                here = owners == owner
                shard[here], place[here] = (x[positions[here]] for x in known[owner])
            slot = permuted(place, sizes[shard], shard.astype(np.uint64) * np.uint64(1_000_003) + np.uint64(seed))
            yield pd.DataFrame({"shard": shard, "slot": slot})

    block = F.floor(F.col("slot") / BLOCK_ROWS)
    return (
        numbered.withColumn(dealt, deal(origin))
        .select(*[F.col(quoted(c)) for c in kept], F.col(dealt)["shard"].alias("shard"), F.col(dealt)["slot"].alias("slot"))
        .repartition("shard", block)
        .sortWithinPartitions("shard", "slot")
    )


def deal_partition(matrix: CommunicationMatrix, partition: int) -> tuple[np.ndarray, np.ndarray]:
    """The shard of each row of a partition, and the row's place among all rows of that shard."""
    counts, before = matrix.row(partition)
    shard = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    place = np.concatenate([np.arange(b, b + n) for b, n in zip(before.tolist(), counts.tolist(), strict=True)])
    order = np.random.default_rng([matrix.seed, partition]).permutation(len(shard))
    return shard[order], place[order]


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, dealt so that shards have equally many rows."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return shard_rows(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
