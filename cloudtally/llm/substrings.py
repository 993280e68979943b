"""Remove long passages that repeat earlier documents, found by comparing windows of text group by group.

A window of 50 words is removed from a document if the same words also start
somewhere in a document with a smaller id.

1. Each window is filed under the least hash among the 16-word sequences in
   it, called its prefix here although it may lie anywhere in the window. Equal windows get equal prefixes, and neighbouring windows mostly share
   theirs, so a prefix stands for a short segment of text. A prefix that occurs
   in one document only has no repeats below it and is dropped.
2. The segments of a prefix go to one task, which finds equal
   sequences of 1, 2, 4, ... 32 and 50 words, each length from two sequences of
   the one before. Each distinct window knows its smallest document.
3. Where a prefix has more segments than a task should hold, it is extended to
   all 50 words. Each of these longest prefixes is one window, and its smallest
   document comes from an aggregation that Spark combines before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudtally.llm.bit_table import build_table, in_table
from cloudtally.llm.corpus import read, stored

WINDOW = 50
PREFIX = 16
# Segments of one prefix that a task holds at once; a segment has 50 to 84 words.
GROUP_SEGMENTS = 5_000
# The table of prefixes shared by several documents has 2 ** 27 bits, which take 16 MiB.
TABLE_BITS = 27


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of two neighbouring word sequences from their hashes."""
    mixed = (left ^ (left >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + right
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def sequence_hashes(words: list[bytes], length: int) -> np.ndarray:
    """The hash of every ``length`` consecutive words, from sequences of 1, 2, 4, ... words."""
    level = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    span = 1
    while span * 2 <= length:
        level = join_hashes(level[:-span], level[span:])
        span *= 2
    return join_hashes(level[: len(level) - (length - span)], level[length - span :]) if span < length else level


def least_prefixes(words: list[bytes]) -> np.ndarray:
    """For every window, the least hash among the prefixes in it."""
    least, span, wanted = sequence_hashes(words, PREFIX), 1, WINDOW - PREFIX + 1
    while span * 2 <= wanted:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    return np.minimum(least[: len(least) - (wanted - span)], least[wanted - span :])


def segments(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same prefix: the prefix, the first window and the number of windows."""
    if len(words) < WINDOW:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    prefixes = least_prefixes(words)
    starts = np.flatnonzero(np.concatenate([[True], prefixes[1:] != prefixes[:-1]]))
    return prefixes[starts], starts, np.diff(starts, append=len(prefixes))


def tree_nodes(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The tree node at depth 50 under every window of some texts, and the text each window is in.

    A node number stands for one distinct sequence of words: two windows have
    the same number exactly if they hold the same words.
    """
    lengths = np.array([len(t) for t in texts])
    _, node = np.unique(np.fromiter((xxhash.xxh3_64_intdigest(w) for t in texts for w in t), dtype=np.uint64), return_inverse=True)
    depth = 1
    while depth < WINDOW:
        step = min(depth, WINDOW - depth)
        pairs = (node[: len(node) - step].astype(np.uint64) << np.uint64(32)) | node[step:].astype(np.uint64)
        _, node = np.unique(pairs, return_inverse=True)
        depth += step
    owner = np.repeat(np.arange(len(texts)), lengths - WINDOW + 1)
    first = np.repeat(np.cumsum(lengths) - lengths, lengths - WINDOW + 1)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(lengths - WINDOW + 1) - (lengths - WINDOW + 1), lengths - WINDOW + 1)
    return node[first + within], owner


def runs(marked: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First position and length of each run of marked positions within a group."""
    at = np.flatnonzero(marked)
    if not len(at):
        return at, at
    new = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (group[at[1:]] != group[at[:-1]])]))
    return at[new], np.diff(new, append=len(at))


def shared_segments(docs: DataFrame) -> DataFrame:
    """Segments whose prefix occurs in several documents: ``doc_id, text_key, prefix, start, text``.

    ``start`` is the position of the segment's first word, ``text_key`` tells
    rows with the same ``doc_id`` but different texts apart.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), F.col("text").cast("binary").alias("text"))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(segments((t.as_py() or b"").split())[0]) for t in batch["text"]]
            ids = np.repeat(batch["doc_id"].to_numpy(), [len(f) for f in found])
            prefixes = np.concatenate([*found, np.zeros(0, dtype=np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(prefixes), pa.array(ids)], ["hash", "doc_id"])

    filed = texts.mapInArrow(file, "hash long, doc_id long").groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    table = build_table(filed.where("first < last").select("hash"), TABLE_BITS)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, key, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "text_key", "text")), strict=True):
                words = (text or b"").split()
                prefixes, starts, counts = segments(words)
                shared = in_table(table, prefixes)
                for prefix, start, count in zip(*(x[shared].tolist() for x in (prefixes.view(np.int64), starts, counts)), strict=True):
                    rows.append((doc, key, prefix, start, b" ".join(words[start : start + count - 1 + WINDOW])))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 4 + [pa.binary()], strict=True)],
                ["doc_id", "text_key", "prefix", "start", "text"],
            )

    return texts.mapInArrow(cut, "doc_id long, text_key long, prefix long, start long, text binary")


REMOVED = "doc_id long, text_key long, start long, windows long"


def subtree_repeats(found: DataFrame) -> DataFrame:
    """Runs of repeated windows from the subtrees of prefixes that fit in a task."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            # The last prefix of a batch may go on in the next one.
            last = batch["prefix"] == batch["prefix"].iloc[-1] if len(batch) else None
            if last is None or (last.all() and (not held or held[-1]["prefix"].iloc[-1] == batch["prefix"].iloc[0])):
                held.append(batch)
                continue
            yield repeats(pd.concat([*held, batch[~last]]))
            held = [batch[last]]
        if held:
            yield repeats(pd.concat(held))

    def repeats(rows: pd.DataFrame) -> pd.DataFrame:
        if not len(rows):
            return pd.DataFrame(columns=["doc_id", "text_key", "start", "windows"])
        node, owner = tree_nodes([t.split() for t in rows["text"]])
        docs = rows["doc_id"].to_numpy()
        first = np.full(node.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(first, node, docs[owner])
        at, lengths = runs(docs[owner] > first[node], owner)
        segment = owner[at]
        begin = np.searchsorted(owner, segment)
        out = rows.iloc[segment]
        return pd.DataFrame(
            {"doc_id": out["doc_id"], "text_key": out["text_key"], "start": out["start"].to_numpy() + at - begin, "windows": lengths}
        )

    return found.repartition("prefix").sortWithinPartitions("prefix").mapInPandas(search, REMOVED)


def longest_prefix_repeats(found: DataFrame) -> DataFrame:
    """Repeated windows of crowded prefixes, each window under a prefix of its full length."""

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hashes = [sequence_hashes(t.split(), WINDOW).view(np.int64) for t in batch["text"]]
            rows = batch.drop(columns="text").loc[batch.index.repeat([len(h) for h in hashes])]
            yield rows.assign(
                prefix=np.concatenate([*hashes, np.zeros(0, dtype=np.int64)]),
                start=rows["start"].to_numpy() + np.concatenate([*(np.arange(len(h)) for h in hashes), np.zeros(0, dtype=np.int64)]),
            )

    windows = found.mapInPandas(spread, "doc_id long, text_key long, prefix long, start long")
    nodes = windows.groupBy("prefix").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return windows.join(nodes, "prefix").where("doc_id > first").select("doc_id", "text_key", "start", F.lit(1).cast("long").alias("windows"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, text``: each text without passages that repeat earlier documents.

    ``text`` holds the kept words, joined by one space. Windows are judged on
    the input, so a passage stays in the document with the smallest id. A null
    text has no words; texts under 50 words are kept whole. Rows with the same
    ``doc_id`` don't count as repeats of each other. Other columns are ignored.
    """
    found = stored(shared_segments(docs), "segments")
    crowded = found.groupBy("prefix").agg(F.count("*").alias("segments")).where(F.col("segments") > GROUP_SEGMENTS).select("prefix")
    crowded = stored(crowded, "crowded")
    repeated = subtree_repeats(found.join(crowded, "prefix", "left_anti")).union(
        longest_prefix_repeats(found.join(crowded, "prefix", "left_semi").select(found.columns))
    )
    removed = repeated.groupBy("doc_id", "text_key").agg(F.collect_list("start").alias("starts"), F.collect_list("windows").alias("windows"))

    @F.pandas_udf("n_words long, n_removed long, text binary")
    def keep(texts: pd.Series, starts: pd.Series, windows: pd.Series) -> pd.DataFrame:
        rows = []
        for text, first, count in zip(texts, starts, windows, strict=True):
            words = (text or b"").split()
            if first is None:
                rows.append((len(words), 0, b" ".join(words)))
                continue
            change = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(change, first, 1)
            np.add.at(change, np.asarray(first) + count + WINDOW - 1, -1)
            kept = (np.cumsum(change)[:-1] == 0).tolist()
            left = [w for w, k in zip(words, kept, strict=True) if k]
            rows.append((len(words), len(words) - len(left), b" ".join(left)))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "text"])

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    removed = removed.withColumnRenamed("doc_id", "removed_id").withColumnRenamed("text_key", "removed_key")
    matched = texts.join(removed, (F.col("doc_id") == F.col("removed_id")) & (F.col("text_key") == F.col("removed_key")), "left")
    cleaned = matched.select("doc_id", keep(F.col("text").cast("binary"), "starts", "windows").alias("kept"))
    return cleaned.select("doc_id", "kept.n_words", "kept.n_removed", F.col("kept.text").cast("string").alias("text"))


def clean_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat earlier ones, and a digest of the text that stays."""
    cleaned = remove_repeats(read(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
