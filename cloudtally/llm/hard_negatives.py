"""Find hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Fagin's threshold algorithm, in blocks. A block of candidates holds a list per
dimension, sorted by that component. An anchor reads each list from the end that
its own component's sign favours, and works out the full score of every row it
meets. No row that it has not met can score more than the threshold: the anchor's
product with the last values read. Each search asks for the best few scores within
a window, and ends once the threshold falls below all that it has found there.

Blocks are searched one by one, in parallel, and a row among the best of all is
among the best of its block, so the best of the blocks' findings are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cloudtally.llm.corpus import stored

SCALE = 256
POSITIVES, NEGATIVES = 5, 3
# A negative's score must be at least 50% and at most 95% of the positive's.
LOWEST, HIGHEST = 50, 95
# Candidates are searched in blocks of about so many rows, by groups of about so many anchors.
BLOCK_ROWS, GROUP_ANCHORS = 8192, 16384
# The first read of each list is a 64th of it. Each further read goes four times as deep.
FIRST_READ = 64


def usable(rows: DataFrame) -> DataFrame:
    """``vec_id, label, vector`` of all rows that can be scored, with vectors scaled and rounded down to integers.

    A row is left out if its id, label, vector or a component is null, or a
    component is not finite. Of rows that share an id, the least label and vector counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    known = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    vector = F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double")))
    one = known.select("vec_id", F.struct("label", vector.alias("vector")).alias("row")).groupBy("vec_id").agg(F.min("row").alias("row"))
    return one.select("vec_id", "row.label", "row.vector")


class SortedLists:
    """A block of candidates in order of id, with one sorted list per dimension and direction."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        rising = np.argsort(self.vectors, axis=0, kind="stable").T
        # From the lowest value on for negative components of an anchor, from the highest for others.
        self.lists = np.stack([rising, rising[:, ::-1]])
        # How deep each list must be read to meet a row.
        places = np.argsort(rising, axis=1).astype(np.min_scalar_type(len(ids)))
        self.places = np.stack([places, places.dtype.type(len(ids) - 1) - places])
        self.dimensions = np.arange(self.vectors.shape[1])

    def search(self, anchor: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows among which are the best ``wanted`` allowed ones with scores from ``low`` to ``high``, for each such window."""
        rows, side = len(self.ids), (anchor >= 0).astype(np.int8)
        met_at = self.places[side, self.dimensions].min(axis=0)
        found, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=self.vectors.dtype)
        read, depth = 0, -(-rows // FIRST_READ)
        while read < rows:
            new = np.flatnonzero((met_at >= read) & (met_at < depth) & allowed)
            found, scores = np.concatenate([found, new]), np.concatenate([scores, self.vectors[new] @ anchor])
            read = min(depth, rows)
            last_read = self.lists[side, self.dimensions, read - 1]
            threshold = self.vectors[last_read, self.dimensions] @ anchor
            better = scores[scores > threshold]
            inside = ((better >= low[:, None]) & (better <= high[:, None])).sum(axis=1)
            if ((inside >= wanted) | (threshold < low)).all():
                break
            depth *= 4
        return found, scores


def exact_type(*sides: np.ndarray) -> type:
    """The fastest number type that holds every score, and every sum on the way to it, exactly."""
    longest = [float((side.astype(np.float64) ** 2).sum(axis=1).max(initial=0)) for side in sides]
    bound = np.sqrt(longest[0]) * np.sqrt(longest[1])
    return np.float32 if bound < 2**23 else np.float64 if bound < 2**52 else np.int64


def best(ids: np.ndarray, scores: np.ndarray, wanted: int) -> np.ndarray:
    """Positions of the highest scores, ties by smaller id."""
    if len(scores) > 4 * wanted:
        least = np.partition(scores, len(scores) - wanted)[len(scores) - wanted]
        near = np.flatnonzero(scores >= least)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:wanted]]


def search_blocks(rows: DataFrame, anchors: DataFrame, same_label: bool, wanted: int) -> DataFrame:
    """For each anchor and window, the best rows of each block: ``anchor_id, window, window_score, vec_id, score``.

    ``anchors`` are rows with ``windows``, an array of ``id`` and ``score``. Rows
    of another label must score within the limits that belong to a window's
    score; others may score anything. Every anchor meets every block once.
    """
    blocks, groups = (max(1, -(-some.count() // size)) for some, size in ((rows, BLOCK_ROWS), (anchors, GROUP_ANCHORS)))
    # Vectors of different lengths are not compared.
    keys = ["group", "block", "length"]
    # Anchors come from the same rows; new columns keep both sides of the cogroup apart.
    dealt = [df.select(*[F.col(c).alias(c) for c in df.columns], F.size("vector").alias("length")) for df in (rows, anchors)]
    candidates = dealt[0].withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn(
        "group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))
    )
    askers = dealt[1].withColumn("group", F.pmod(F.xxhash64("vec_id"), F.lit(groups))).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    )

    def search(block: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(block) and len(asking):
            vectors, wanting = np.stack(block["vector"].to_numpy()), np.stack(asking["vector"].to_numpy())
            kind = exact_type(vectors, wanting)
            lists = SortedLists(block["vec_id"].to_numpy(), block["label"].to_numpy(), vectors.astype(kind))
            for anchor, label, vector, windows in zip(asking["vec_id"], asking["label"], wanting.astype(kind), asking["windows"], strict=True):
                given = np.array([w["score"] for w in windows], dtype=np.int64)
                if same_label:
                    allowed = (lists.labels == label) & (lists.ids != anchor)
                    low, high = np.full(len(given), -np.inf), np.full(len(given), np.inf)
                else:
                    allowed = lists.labels != label
                    low, high = -(-LOWEST * given // 100), HIGHEST * given // 100
                found, scores = lists.search(vector, allowed, low, high, wanted)
                for window, least, most in zip(windows, low, high, strict=True):
                    inside = np.flatnonzero((scores >= least) & (scores <= most))
                    top = inside[best(lists.ids[found[inside]], scores[inside], wanted)]
                    out += [(anchor, window["id"], window["score"], lists.ids[found[t]], int(scores[t])) for t in top]
        return pd.DataFrame(out, columns=["anchor_id", "window", "window_score", "vec_id", "score"])

    schema = "anchor_id long, window long, window_score long, vec_id long, score long"
    return candidates.groupBy(*keys).cogroup(askers.groupBy(*keys)).applyInPandas(search, schema)


def ranked(found: DataFrame, wanted: int) -> DataFrame:
    """The best rows of all blocks per anchor and window, with their ``rank``. A window has a few rows per block."""
    order = Window.partitionBy("anchor_id", "window").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def mine(rows: DataFrame, anchors_every: int) -> DataFrame:
    """Hard negatives of every anchor and positive: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` has ``vec_id, label, embedding``; other columns are left out (see
    ``usable`` for odd rows). Anchors are the rows whose id is divisible by
    ``anchors_every``, and their positives the five best other rows of their label.
    A score is the inner product of two integer vectors and must fit in 64 bits. Anchors without
    positives or negatives, and an empty table, give no rows.
    """
    rows = stored(usable(rows), "vectors")
    anchors = rows.where(F.col("vec_id") % anchors_every == 0)
    everything = F.array(F.struct(F.lit(0).cast("long").alias("id"), F.lit(0).cast("long").alias("score")))
    positives = ranked(search_blocks(rows, anchors.withColumn("windows", everything), True, POSITIVES), POSITIVES)
    windows = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(F.col("vec_id").alias("id"), "score")).alias("windows"))
    asking = stored(anchors.join(windows, "vec_id"), "positives")
    return ranked(search_blocks(rows, asking, False, NEGATIVES), NEGATIVES).select(
        "anchor_id",
        F.col("window").alias("positive_id"),
        "rank",
        F.col("vec_id").alias("negative_id"),
        F.col("window_score").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
