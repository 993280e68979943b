"""Find near-duplicate documents by SimHash fingerprints.

A fingerprint holds 64 bits, one for each bit position of the hashes of a
document's word shingles: set if more than half of the hashes have it set.
Documents that share most shingles get fingerprints that differ in few bits.

Fingerprints within ``max_bits`` differing bits are found with an inverted
index over bytes at their positions. ``d`` differing bits touch at most ``d``
of the eight bytes, so a pair must share at least ``8 - d`` positional bytes.
The index keys hold one byte less than that: a choice of positions with their
bytes, chosen so that every guaranteed minimum contains a key. For two bits that
takes 11 keys of five bytes. Within a posting list the shared bytes are tallied
for each pair, pairs below the minimum are dropped, and the rest are verified
bit by bit. A list never holds more than ``256 ** (d + 1)`` fingerprints, however
many documents there are.

Only distinct fingerprints enter the index, so exact copies cost nothing, and
each task passes on a spanning set of links instead of all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudtally.llm.components import components
from cloudtally.llm.corpus import read, stored

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Hashes whose bits are counted at once, which bounds the memory a very long text needs.
HASHES_AT_ONCE = 1 << 16
BYTES = 8


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 for a text without words.

    A-Z are lower-cased and shingles are joined by one space. A text with
    fewer words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    spans = zip(starts[: len(starts) - last].tolist(), ends[last:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[i : i + HASHES_AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, BYTES), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` of every row; a null text counts as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_py() or b"", shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["doc_id", "fingerprint"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(compute, f"doc_id {kind}, fingerprint long")


def local_roots(a: np.ndarray, b: np.ndarray, root: np.ndarray) -> np.ndarray:
    """Merge the groups of ``root`` that the links ``a``, ``b`` between positions connect."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(up := root[root], root):
            root = up


def close_pairs(lists: np.ndarray, values: np.ndarray, max_bits: int) -> np.ndarray:
    """Group fingerprints of the same posting list that lie within ``max_bits``; a group's root per position.

    ``lists`` numbers the posting list of each value, in order. Values are
    compared with the one 1, 2, 3, ... places on, all lists at once.
    """
    root = np.arange(len(values))
    at, step = np.arange(len(values) - 1), 1
    while len(at):
        at = at[lists[at] == lists[at + step]]
        differing = values[at] ^ values[at + step]
        shared = (differing.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
        candidates = shared >= BYTES - max_bits
        near = at[candidates][np.bitwise_count(differing[candidates]) <= max_bits]
        root = local_roots(near, near + step, root)
        step += 1
        at = at[at + step < len(values)]
    return root


def key_positions(max_bits: int) -> list[tuple[int, ...]]:
    """Positions of the index keys: whichever ``max_bits`` bytes differ, some key has none of them."""
    missing, keys = set(combinations(range(BYTES), max_bits)), []
    while missing:
        # The positions left out next are those that settle most of the open cases.
        out = max(combinations(range(BYTES), max_bits + 1), key=lambda left: len(missing.intersection(combinations(left, max_bits))))
        missing.difference_update(combinations(out, max_bits))
        keys.append(tuple(i for i in range(BYTES) if i not in out))
    return keys


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints within ``max_bits`` differing bits of each other."""
    postings = []
    for number, kept in enumerate(key_positions(max_bits)):
        mask = int.from_bytes(bytes(255 if i in kept else 0 for i in range(BYTES)), "little", signed=True)
        postings.append(F.struct(F.lit(number).cast("byte").alias("positions"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bytes")))
    index = distinct.select("fingerprint", F.explode(F.array(*postings)).alias("key")).select("key.positions", "key.bytes", "fingerprint")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((3, 0), dtype=np.int64)
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns]
            held = np.concatenate([held, np.stack(columns)], axis=1)
            begins = np.flatnonzero((np.diff(held[:2], axis=1) != 0).any(axis=0)) + 1
            if len(begins):  # the last list may go on in the next batch
                yield from linked(held[:, : begins[-1]])
                held = held[:, begins[-1] :]
        yield from linked(held)

    def linked(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        if rows.shape[1] < 2:
            return
        lists = np.concatenate([[0], np.cumsum((np.diff(rows[:2], axis=1) != 0).any(axis=0))])
        full = np.bincount(lists)[lists] > 1
        lists, (values, at) = lists[full], np.unique(rows[2][full], return_inverse=True)
        root = close_pairs(lists, rows[2][full].view(np.uint64), max_bits)
        # A fingerprint stands in several lists of the batch: merge what they say about it.
        merged = local_roots(at, at[root], np.arange(len(values)))
        found = merged != np.arange(len(values))
        if found.any():
            yield pa.RecordBatch.from_arrays([pa.array(values[found]), pa.array(values[merged[found]])], ["a", "b"])

    return index.repartition("positions", "bytes").sortWithinPartitions("positions", "bytes").mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row.

    ``component_id`` is the smallest ``doc_id`` that can be reached over
    fingerprints within ``max_bits`` of each other, the document's own
    included. Null, empty and blank texts have fingerprint 0 and are linked
    like any others. Repeated rows each get a row. Other columns are ignored.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct")
    groups = components(fingerprint_links(distinct, max_bits)).select(F.col("node").alias("fingerprint"), "component")
    grouped = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    firsts = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = grouped.join(firsts, "component").select("fingerprint", "component_id")
    return marked.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest ``doc_id``.

    Rows that share a ``doc_id`` are one document and stay or go together.
    """
    labels = near_duplicates(docs, shingle_words, max_bits)
    return docs.join(labels.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def label_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    labels = near_duplicates(read(spark, data_dir, "documents"))
    return labels.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
