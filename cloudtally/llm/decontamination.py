"""Find benchmark items inside the documents of a training corpus, and remove documents that hold one.

A short test item inside a long document has almost no overall similarity with
it, so plain MinHash would miss it. Here items are partitioned by size, and
for each size class documents are read in overlapping windows not much longer
than the items of that class. Every window that could hold an item then has
a known least similarity with it, and enough independent MinHash values are
compared that practically none is missed. Each candidate pair of document and
item is verified by exact containment: at least 80% of the item's distinct
five-word shingles must occur in the document.

Signatures are only worked out for windows that share a shingle with some
item, which loses nothing: two windows can only agree on a MinHash value if
they share the shingle behind it. That test uses a bit table of fixed size, so
what is sent to the executors does not grow with the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudtally.llm.bit_table import build_table, in_table
from cloudtally.llm.corpus import read, stored

SHINGLE_WORDS = 5
MIN_CONTAINED = 0.8
# Items of up to 2, 4, 8, ... shingles form a class. Its windows hold 1.5 times as many shingles and start every
# half class size, so each passage of an item's length lies in one. An item with 80% of its shingles there has a
# similarity of at least 0.25 with that window, and 64 values miss it in 1 of 100 million cases.
SIGNATURE = 64
# The table of item shingles has 2 ** 24 bits, which take 2 MiB.
TABLE_BITS = 24

_SEEDS = np.random.default_rng(7).integers(1, 2**63, size=(2, SIGNATURE), dtype=np.uint64) | np.uint64(1)


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a text in order, with A-Z in lower case and without punctuation around them."""
    return [w for w in (w.strip(b".,;:!?\"'()[]") for w in (text or b"").lower().split()) if w]


def shingle_hashes(text: bytes | None, words_per_shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """A 64-bit hash of each word shingle in order; a shorter text is one shingle, a text without words has none.

    A-Z are lower-cased and punctuation around words is ignored.
    """
    words = words_of(text)
    if not words:
        return np.zeros(0, dtype=np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(words_per_shingle, len(words)) - 1
    digest = xxhash.xxh3_64_intdigest
    spans = zip(starts[: len(starts) - last].tolist(), ends[last:].tolist(), strict=True)
    return np.array([digest(joined[a:b]) for a, b in spans], dtype=np.uint64)


def mix(hashes: np.ndarray) -> np.ndarray:
    """The value of every MinHash function, one per column, for each shingle hash."""
    mixed = hashes[:, None] * _SEEDS[0] + _SEEDS[1]
    return mixed ^ (mixed >> np.uint64(31))


def signature(hashes: np.ndarray) -> np.ndarray:
    """The least value of each MinHash function over a set of shingle hashes."""
    return mix(hashes).min(axis=0)


def size_class(shingles: int) -> int:
    """The class of an item: the power of two that its number of shingles does not exceed."""
    return max(1, (shingles - 1).bit_length())


def keys(values: np.ndarray, kind: int) -> np.ndarray:
    """Turn MinHash values into join keys that differ by function and size class."""
    salt = (np.arange(SIGNATURE, dtype=np.uint64) + np.uint64(kind * SIGNATURE + 1)) * np.uint64(0x9E3779B97F4A7C15)
    return (values ^ salt).view(np.int64)


def read_items(benchmark: DataFrame) -> DataFrame:
    """``item_id, kind, words, shingles, keys`` of each item that has words; ``words`` is the length of its shingles."""

    def prepare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for item, text in zip(batch["item_id"], batch["text"], strict=True):
                hashes = np.unique(shingle_hashes(text))
                if len(hashes):
                    kind = size_class(len(hashes))
                    words = min(len(words_of(text)), SHINGLE_WORDS)
                    rows.append((item, kind, words, hashes.view(np.int64), keys(signature(hashes), kind)))
            yield pd.DataFrame(rows, columns=["item_id", "kind", "words", "shingles", "keys"])

    schema = f"item_id {dict(benchmark.dtypes)['item_id']}, kind int, words int, shingles array<long>, keys array<long>"
    return benchmark.select("item_id", F.col("text").cast("binary").alias("text")).mapInPandas(prepare, schema)


def contained_items(docs: DataFrame, benchmark: DataFrame, min_contained: float = MIN_CONTAINED) -> DataFrame:
    """``doc_id, item_id, contained``: every item of which a document holds at least ``min_contained``.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``; other columns are ignored. Null and empty texts, on either side,
    match nothing. An item shorter than a shingle is looked for as one shingle
    of its own length. Rows that share an id count as one document or item. An empty
    table on either side gives no rows.
    """
    items = stored(read_items(benchmark), "items")
    table = build_table(items.select(F.explode("shingles").alias("hash")), TABLE_BITS)
    # Which classes of items there are for each length of shingle.
    kinds: dict[int, list[int]] = {}
    for found in sorted(items.select("words", "kind").distinct().collect()):
        kinds.setdefault(found["words"], []).append(found["kind"])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                for words, classes in kinds.items():
                    hashes = shingle_hashes(text, words)
                    hits = np.flatnonzero(in_table(table, hashes))
                    if len(hits):
                        rows.append((doc, np.unique(hashes[hits]).view(np.int64), window_keys(hashes, hits, classes)))
            yield pd.DataFrame(rows, columns=["doc_id", "shingles", "keys"])

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, shingles array<long>, keys array<long>"
    found = stored(docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInPandas(search, schema), "found")
    candidates = (
        found.select("doc_id", F.explode("keys").alias("key"))
        .join(items.select("item_id", F.explode("keys").alias("key")), "key")
        .select("doc_id", "item_id")
        .distinct()
    )
    wanted = items.select("item_id", F.col("shingles").alias("wanted"))
    shared = F.size(F.array_intersect("shingles", "wanted")) / F.size("wanted")
    verified = candidates.join(found.select("doc_id", "shingles"), "doc_id").join(wanted, "item_id").withColumn("contained", shared)
    return verified.where(F.col("contained") >= min_contained).groupBy("doc_id", "item_id").agg(F.max("contained").alias("contained"))


def window_keys(hashes: np.ndarray, hits: np.ndarray, kinds: list[int]) -> np.ndarray:
    """Join keys of all windows with hits, except values that come from a shingle of no item."""
    out = []
    for kind in kinds:
        half = 1 << (kind - 1)
        # Windows start every half class size and hold three halves.
        for start in np.unique(np.concatenate([np.maximum(hits // half - k, 0) for k in range(3)])) * half:
            least = signature(hashes[start : start + 3 * half])
            inside = hits[(hits >= start) & (hits < start + 3 * half)]
            out.append(keys(least, kind)[signature(hashes[inside]) == least])
    return np.unique(np.concatenate(out))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, min_contained: float = MIN_CONTAINED) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    holders = contained_items(docs, benchmark, min_contained).select("doc_id").distinct()
    return docs.join(holders, "doc_id", "left_anti").select(docs.columns)


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the share of it that the document holds."""
    return contained_items(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
