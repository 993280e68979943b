"""Mix corpus sources to target weights, with a limit on how often a source is repeated.

Every source gets a share of the wanted total in proportion to its weight. A
source never gives more than ``max_epochs`` times its own size: what it cannot
give goes to the other sources by weight, until no source is above its limit.
This is water filling: there is one level such that every source gets
``min(limit, level * weight)``.

A target of, say, 1.3 times a source's size means that all its documents are
taken once, and enough documents for another 0.3 once more. Documents stand in
an order given by a seeded hash of their id, and the extra repetition takes
the documents up to a cut in that order, so the mix of a source misses its
target by at most half a document, and a rerun takes the same documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cloudtally.llm.corpus import quoted, read, spare_name, stored, words

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MAX_EPOCHS = 2.0
SEED = 17
# A document's place is a 63-bit number; its top 12 bits name one of 4096 ranges.
RANGE_SHIFT = 51


def place(doc_id: Column, seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 1)


def fill_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to one row per source with ``source`` and ``source_size``.

    Sources take the weights in turn, by code point with null last. The
    windows without partitions run over one small row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int"))).withColumn(
        "limit", F.col("source_size") * F.lit(float(max_epochs))
    )
    # From the source that reaches its limit first to the last: if all before it are at their limits,
    # the level is what is left per unit of weight. The true level is the highest of these.
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    wanted = F.sum("source_size").over(everything) * F.lit(float(share))
    levels = weighted.withColumn("level", (wanted - before) / weight_left)
    target = F.least(F.col("limit"), F.max("level").over(everything) * F.col("weight"))
    return levels.withColumn("target", target).drop("weight", "limit", "level")


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    max_epochs: float = MAX_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """Per source: its size, target, number of whole repetitions, and the last place the extra one takes.

    Columns ``source, source_size, target, epochs, cut``. Sizes are numbers of words.
    """
    sized = stored(
        docs.select("source", place(F.col("doc_id"), seed).alias("place"), F.size(words(F.col("text"))).cast("long").alias("size")),
        "sizes",
    ).withColumn("range", F.shiftright("place", RANGE_SHIFT))
    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("size"))
    targets = fill_targets(ranges.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, max_epochs)
    plan = targets.withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    ).withColumn("extra", F.col("target") - F.col("epochs") * F.col("source_size"))
    # The range in which a source's extra repetition ends, and what the ranges before it hold.
    in_order = Window.partitionBy("source").orderBy("range")
    ends = (
        ranges.withColumn("before", F.sum("size").over(in_order) - F.col("size"))
        .alias("r")
        .join(plan.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source")))
        .where("extra > 0 and before <= extra and extra < before + size")
        .select(F.col("p.source").alias("end_source"), F.col("range").alias("end_range"), (F.col("extra") - F.col("before")).alias("room"))
    )
    # Within that range, a document is taken if more than half of it fits. Equal places count as one document.
    last = (
        sized.join(ends, F.col("source").eqNullSafe(F.col("end_source")) & (F.col("range") == F.col("end_range")))
        .groupBy("source", "range", "room", "place")
        .agg(F.sum("size").alias("size"))
        .withColumn("up_to", F.sum("size").over(Window.partitionBy("source").orderBy("place")))
        .groupBy("source", "range")
        .agg(F.max(F.when(F.col("up_to") - F.col("size") / 2 <= F.col("room"), F.col("place"))).alias("last"))
        .select(
            F.col("source").alias("cut_source"),
            F.coalesce("last", F.shiftleft("range", RANGE_SHIFT) - 1).alias("cut"),
        )
    )
    plan = plan.join(last, F.col("source").eqNullSafe(F.col("cut_source")), "left").select(
        "source", "source_size", "target", "epochs", F.coalesce("cut", F.lit(-1)).alias("cut")
    )
    # Stored, the plan has a known size, and a small one is broadcast without a shuffle of the documents.
    return stored(plan, "mix-plan")


def with_copies(docs: DataFrame, plan: DataFrame, seed: int = SEED) -> tuple[DataFrame, Column, Column]:
    """``docs`` with its source's plan in one struct column, the number of copies to take, and that struct."""
    name = spare_name(docs, "mix_plan")
    plans = plan.select(F.struct("*").alias(name))
    row = F.col(name)
    joined = docs.join(plans, docs["source"].eqNullSafe(row["source"]), "left")
    extra = (place(F.col("doc_id"), seed) <= row["cut"]).cast("long")
    return joined, row["epochs"] + extra, row


def mix(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    max_epochs: float = MAX_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """The mixed corpus: each document as many times as its source's target asks for, with the columns of ``docs``.

    A null source is a source of its own. Documents without words weigh
    nothing and are repeated like the others. Rows that repeat a ``doc_id``
    within a source are taken together. An empty table gives an empty mix.
    """
    joined, copies, _ = with_copies(docs, plan_mix(docs, weights, share, max_epochs, seed), seed)
    repeated = spare_name(joined, "copy")
    return joined.withColumn(repeated, F.explode(F.array_repeat(F.lit(0), copies.cast("int")))).select(*map(quoted, docs.columns))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's size and target."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source", "text")
    joined, copies, plan = with_copies(docs, plan_mix(docs))
    size = F.size(words(F.col("text"))).cast("long")
    return joined.select(
        "doc_id",
        size.alias("size"),
        plan["source_size"].alias("source_size"),
        plan["target"].alias("target"),
        (size * copies).alias("taken"),
    )
