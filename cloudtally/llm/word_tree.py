"""A probabilistic suffix tree over words, kept as a table that grows with the corpus.

A node is a context, the one or more words before a word, with the words that
followed it. A context enters the tree if it was met often enough, and keeps a
distribution of its own only if that predicts the next word clearly better than
the context without its first word. The probabilities of a context add up to 1:
what it has not seen often is left to the shorter context.

Words and contexts have codes of 32 bits. A branch, a context with a word after
it, is the pair of this context's code and that of the context which the word
makes longer. The end of a text also stands before the first word of one.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudtally.llm.bit_table import build_table
from cloudtally.llm.corpus import stored

# How often a context must occur to enter the tree, and a word after it to get a branch.
LEAST_CONTEXT, LEAST_BRANCH = 50, 5
# The least gain in log-likelihood (nats) that a context needs to keep a distribution of its own.
LEAST_GAIN = 10.0
# Size of the tables that tell tasks which contexts and branches there may be, as a power of two in bits.
TABLE_BITS = 27

_LONGER = "((shiftleft({0}, 13) | shiftright({0}, 19)) & 4294967295) ^ {1}"
# The code of a context itself, as ``branch`` gives it for word 0.
_OWN = f"shiftleft(context, 32) | ({_LONGER.format('context', '0L')})"


def longer(context: np.ndarray, word: np.ndarray | int) -> np.ndarray:
    """The code of a context with one more word at its end."""
    return (((context << 13) | (context >> 19)) & 0xFFFFFFFF) ^ word


def branch(context: np.ndarray, word: np.ndarray | int) -> np.ndarray:
    """The code of a word after a context; word 0 stands for the context itself."""
    return (context << 32) | longer(context, word)


def contexts(words: np.ndarray, sizes: np.ndarray, depth: int) -> Iterator[np.ndarray]:
    """The contexts of one to ``depth`` words before each word of some texts; 0 where a text has fewer words before.

    ``words`` holds all texts one after another, each with its end, and ``sizes`` their lengths.
    """
    before = found = np.roll(words, 1)
    yield found
    starts = np.cumsum(sizes) - sizes
    for _ in range(depth - 1):
        older = np.roll(found, 1)
        older[starts] = 0
        found = np.where(older == 0, 0, longer(older, before))
        yield found


def fit_tree(words: DataFrame, count_branches: Callable[[int, np.ndarray], DataFrame], depth: int) -> DataFrame:
    """``code, value, n``: what each context and branch of the tree adds to the log10 probability of a word.

    ``words`` has the columns ``word``, ``n`` and ``p``, the probability without
    context. ``count_branches(length, table)`` counts the branches (``code, n``)
    of contexts of that length, at least of those in the bit table.
    """
    shorter = words.select(F.lit(0).cast("long").alias("shorter"), "word", F.col("p").alias("before"))
    known = words.where(F.col("n") >= LEAST_CONTEXT).select(F.col("word").alias("context"), F.lit(0).cast("long").alias("shorter"), F.col("n").alias("total"))
    entries = []
    for length in range(1, depth + 1):
        table = build_table(known.select(F.expr(_OWN).alias("hash")), TABLE_BITS)
        counted = (
            count_branches(length, table)
            .where(F.col("n") >= LEAST_BRANCH)
            .select(F.shiftrightunsigned("code", 32).alias("context"), "code", "n")
            .withColumn("word", F.expr(_LONGER.format("context", "(code & 4294967295)")))
        )
        branches = stored(counted.join(known, "context").join(shorter, ["shorter", "word"]), "branches")
        nodes = branches.groupBy("context").agg(F.max("total").alias("total"), F.sum("n").alias("branched"), F.count("*").alias("kinds"))
        # What the context leaves to the shorter one, in occurrences.
        spare, weight = F.expr("total - branched + kinds"), F.expr("total + kinds")
        guessed = branches.drop("total").join(nodes, "context").withColumn("p", (F.col("n") + spare * F.col("before")) / weight)
        better = F.sum(F.expr("n * ln(p / before)")) + F.max(F.expr("total - branched") * F.ln(spare / weight))
        chosen = guessed.groupBy("context").agg(better.alias("gain"), F.max(F.log10(spare / weight)).alias("own"), F.max("total").alias("n"))
        chosen = stored(chosen.where(F.col("gain") >= LEAST_GAIN).drop("gain"), "contexts")
        guessed = guessed.select("context", "shorter", "word", "code", "n", "before", "p").join(chosen.select("context", "own"), "context", "left")
        guessed = stored(guessed.withColumn("p", F.expr("if(own IS NULL, before, p)")), "tree")
        entries.append(chosen.select(F.expr(_OWN).alias("code"), F.col("own").alias("value"), "n"))
        entries.append(guessed.where("own IS NOT NULL").select("code", F.expr("log10(p / before) - own").alias("value"), "n"))
        # A branch that is frequent enough is a longer context.
        known = (
            guessed.where(F.col("n") >= LEAST_CONTEXT)
            .select(F.expr("code & 4294967295").alias("context"), F.expr(_LONGER.format("shorter", "word")).alias("shorter"), F.col("n").alias("total"))
            .groupBy("context")
            .agg(F.max("shorter").alias("shorter"), F.sum("total").alias("total"))
        )
        shorter = guessed.select(F.col("context").alias("shorter"), "word", F.col("p").alias("before"))
    return functools.reduce(DataFrame.unionByName, entries)
