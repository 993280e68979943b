"""Score every document with a language model learned from most of the corpus.

A word's unigram probability is corrected by its context. A probabilistic
suffix tree over the words knows which words follow which. A word then has the
probability that the longest context in the tree gives it.

Counts are gathered over the whole training part, and each task adds up its
own first. Frequent words and branches of the tree, of which there can't be
many, are then sent to all tasks; those that are rare meet the documents' in a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudtally.llm.bit_table import build_table, in_table
from cloudtally.llm.corpus import read, stored
from cloudtally.llm.word_tree import LEAST_BRANCH, TABLE_BITS, branch, contexts, fit_tree

# The token that ends a text. No word can be equal to it.
END = b"\n"
# Words that a context looks back.
DEPTH = 2
# Least share of the training text with which words and branches are sent to all tasks. There can be no more than
# a million such words.
FREQUENT_WORD = 1e-6
# One of so many documents is held out, by a checksum of its id.
FOLDS, HELD_OUT = 5, 1
# Characters and distinct counts that a task works on at once.
CHARACTERS_AT_ONCE = 4_000_000
COUNTS_AT_ONCE = 4_000_000


def held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT


def tokens(text: bytes | None) -> list[bytes]:
    """Words with A-Z lower-cased; each text also has an end, which is not in this list."""
    return (text or b"").lower().split()


def word_hashes(texts: list[list[bytes]]) -> np.ndarray:
    """The hashes of all tokens of some texts, each text's end after its words."""
    return np.fromiter((xxhash.xxh3_64_intdigest(w) for t in texts for w in (*t, END)), dtype=np.uint64)


def text_sizes(texts: list[list[bytes]]) -> np.ndarray:
    """Tokens of each text, its end included."""
    return np.array([len(t) + 1 for t in texts], dtype=np.int64)


def short_codes(hashes: np.ndarray) -> np.ndarray:
    """The codes of words in the tree."""
    return (hashes >> np.uint64(32)).astype(np.int64)


def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[list[bytes]]]]:
    """Rows of about ``CHARACTERS_AT_ONCE`` characters, with their tokens; the column ``text`` is last."""
    for batch in batches:
        ends = np.cumsum([len(t.as_py() or b"") for t in batch.columns[-1]])
        cuts = np.flatnonzero(np.diff(ends // CHARACTERS_AT_ONCE)) + 1
        for first, last in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows], strict=True):
            part = batch.slice(first, last - first)
            yield part, [tokens(t.as_py()) for t in part.columns[-1]]


def add_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Merge lists of keys and counts into one with distinct keys."""
    keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(place, weights=np.concatenate([c for _, c in parts]), minlength=len(keys)).astype(np.int64)


def count_codes(texts: DataFrame, find: Callable[[list[list[bytes]]], dict[str, np.ndarray]]) -> DataFrame:
    """``kind, code, n``: how often ``find`` gives each code of a kind over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

        def give(kind: str) -> Iterator[pa.RecordBatch]:
            codes, counts = add_up(held.pop(kind))
            for i in range(0, len(codes), 500_000):
                columns = codes[i : i + 500_000], counts[i : i + 500_000]
                yield pa.RecordBatch.from_arrays([pa.array([kind] * len(columns[0])), *map(pa.array, columns)], ["kind", "code", "n"])

        for _, words in portions(batches):
            for kind, codes in find(words).items():
                held.setdefault(kind, []).append(np.unique(codes, return_counts=True))
                if sum(len(k) for k, _ in held[kind]) > COUNTS_AT_ONCE:
                    yield from give(kind)
        for kind in list(held):
            yield from give(kind)

    counted = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "kind string, code long, n long")
    return counted.groupBy("kind", "code").agg(F.sum("n").alias("n"))


def words_and_pairs(texts: list[list[bytes]]) -> dict[str, np.ndarray]:
    hashes = word_hashes(texts)
    words = short_codes(hashes)
    return {"word": hashes.view(np.int64), "branch": branch(next(contexts(words, text_sizes(texts), 1)), words)}


def branches_of(length: int, table: np.ndarray) -> Callable[[list[list[bytes]]], dict[str, np.ndarray]]:
    """Finds the words that follow contexts of one length, if the bit table has the context."""

    def find(texts: list[list[bytes]]) -> dict[str, np.ndarray]:
        words = short_codes(word_hashes(texts))
        *_, before = contexts(words, text_sizes(texts), length)
        there = in_table(table, branch(before, 0).view(np.uint64))
        return {"branch": branch(before[there], words[there])}

    return find


def learn(texts: DataFrame) -> tuple[DataFrame, DataFrame, int, int]:
    """Word counts (``code, n``), the suffix tree (``code, value, n``), and the numbers of all and of distinct tokens."""
    # Most pairs are too rare for the tree, so they are not kept.
    counts = stored(count_codes(texts, words_and_pairs).where((F.col("kind") == "word") | (F.col("n") >= LEAST_BRANCH)), "counts")
    words = counts.where("kind = 'word'").select("code", "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    share = F.sum(F.col("n") + F.lit(0.5)) / F.lit(total + 0.5 * (distinct + 1))
    single = words.groupBy(F.shiftrightunsigned("code", 32).alias("word")).agg(F.sum("n").alias("n"), share.alias("p"))

    def count_branches(length: int, table: np.ndarray) -> DataFrame:
        found = counts if length == 1 else count_codes(texts, branches_of(length, table))
        return found.where("kind = 'branch'").select("code", "n")

    return words, stored(fit_tree(single, count_branches, DEPTH), "tree"), total, distinct


def frequent_values(rows: DataFrame, least: float, value: Column) -> tuple[np.ndarray, np.ndarray]:
    """Codes that occur at least so often, in order, and their values."""
    found = rows.where(F.col("n") >= least).select("code", value.alias("value")).toArrow()
    codes = found["code"].to_numpy().view(np.uint64)
    order = np.argsort(codes)
    return codes[order], found["value"].to_numpy()[order]


def find_codes(known: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each code among the known ones, and whether it is there."""
    place = np.minimum(np.searchsorted(known, codes), max(len(known) - 1, 0))
    return place, known[place] == codes if len(known) else np.zeros(len(codes), dtype=bool)


def lists(owner: np.ndarray, codes: np.ndarray, rows: int) -> pa.ListArray:
    """The codes of each row; ``owner`` is in order."""
    return pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(rows + 1)).astype(np.int32), pa.array(codes.view(np.int64)))


def score(docs: DataFrame, training: Column) -> DataFrame:
    """Score all ``docs`` with what is learned from those where ``training`` holds.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for
    every row. A null or empty text has one token, its end. Repeated rows are
    scored, and counted in training, one by one. Without training texts all
    words are equally likely. Other columns are ignored.
    """
    words, tree, total, distinct = learn(docs.where(training))
    known, known_logs = frequent_values(words, FREQUENT_WORD * total, F.log10(F.col("n") + F.lit(0.5)))
    branches, branch_values = frequent_values(tree, FREQUENT_WORD * total, F.col("value"))
    table = build_table(tree.select(F.col("code").alias("hash")), TABLE_BITS)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in portions(batches):
            sizes, hashes = text_sizes(texts), word_hashes(texts)
            owner = np.repeat(np.arange(len(texts)), sizes)
            place, hit = find_codes(known, hashes)
            logs = np.bincount(owner[hit], weights=known_logs[place[hit]], minlength=len(texts)).astype(np.float64)
            hits = np.bincount(owner[hit], minlength=len(texts))
            rare = lists(owner[~hit], hashes[~hit], len(texts))
            gain, left = np.zeros(len(texts)), []
            short = short_codes(hashes)
            for before in contexts(short, sizes, DEPTH):
                there = np.flatnonzero(in_table(table, branch(before, 0).view(np.uint64)))
                for codes in (branch(before[there], 0), branch(before[there], short[there])):
                    maybe = in_table(table, codes.view(np.uint64))
                    codes, whose = codes[maybe].view(np.uint64), owner[there[maybe]]
                    place, hit = find_codes(branches, codes)
                    gain += np.bincount(whose[hit], weights=branch_values[place[hit]], minlength=len(texts))
                    left.append((whose[~hit], codes[~hit]))
            whose, codes = (np.concatenate(c) for c in zip(*left))
            order = np.argsort(whose, kind="stable")
            values = [part.column(0), *map(pa.array, (sizes, hits, logs, gain)), rare, lists(whose[order], codes[order], len(texts))]
            yield pa.RecordBatch.from_arrays(values, ["doc_id", "n_tokens", "hits", "logs", "gain", "rare", "branches"])

    kind = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {kind}, n_tokens long, hits long, logs double, gain double, rare array<long>, branches array<long>"
    looked = docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(look, schema)
    looked = stored(looked.withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = (
        looked.select("row", F.explode("rare").alias("code"))
        .join(words, "code", "left")
        .groupBy("row")
        .agg(F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(0.5))).alias("rare_logs"))
    )
    rare_branches = tree.where(F.col("n") < FREQUENT_WORD * total).select("code", "value")
    more = looked.select("row", F.explode("branches").alias("code")).join(rare_branches, "code").groupBy("row").agg(F.sum("value").alias("more"))
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
    base = logs - F.col("n_tokens") * F.lit(float(np.log10(total + 0.5 * (distinct + 1))))
    return looked.join(rare, "row", "left").join(more, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("hits") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (base + F.col("gain") + F.coalesce("more", F.lit(0.0))).alias("score"),
    )


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document, learned from four of five documents."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scored = score(docs, ~held_out(F.col("doc_id")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), *scored.columns[1:])
