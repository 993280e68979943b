"""Remove boilerplate lines: lines that occur on many different sites.

How often a line occurs says little, since one site may repeat it on every
page. What counts is on how many sites it occurs. A HyperLogLog sketch per
line estimates that and is small enough to merge in an ordinary aggregation.
Sketches err by a few percent, so lines whose estimate is near the threshold
have their sites counted exactly before anything is removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudtally.llm.corpus import quoted, read, spare_name, stored

MIN_SITES = 10
# A sketch of 2 ** 8 registers has a standard error of about 6.5%; estimates within four of them are checked.
SKETCH_BITS = 8
MARGIN = 0.26


def line_hash(line: Column) -> Column:
    """What identifies a line: its text without white space around it; null for a blank line."""
    bare = F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))
    return F.when(bare != "", F.xxhash64(bare))


def lines(text: Column) -> Column:
    return F.split(text, "\n")


def distinct_lines(text: Column) -> Column:
    """The hashes of a text's different lines, without blank ones."""
    return F.array_compact(F.array_distinct(F.transform(lines(text), line_hash)))


def line_sites(docs: DataFrame) -> DataFrame:
    """``line, site``: the hash of each line of a document with a hash of its source; a null source is one of its own."""
    site = F.xxhash64("source", F.col("source").isNull())
    return docs.select(site.alias("site"), F.explode(distinct_lines(F.col("text"))).alias("line"))


def boilerplate_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``line, sites``: hashes of the lines on at least ``min_sites`` sites, with the number of sites.

    Far above the threshold that number is the sketch's estimate.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)))
    spread = line_sites(docs).groupBy("line").agg(estimate.alias("sites")).where(F.col("sites") >= min_sites * (1 - MARGIN))
    spread = stored(spread, "spread")
    sure = F.col("sites") > min_sites * (1 + MARGIN)
    exact = (
        line_sites(docs)
        .join(spread.where(~sure).select("line"), "line", "left_semi")
        .distinct()
        .groupBy("line")
        .agg(F.count("*").alias("sites"))
        .where(F.col("sites") >= min_sites)
    )
    return stored(spread.where(sure).unionByName(exact), "boilerplate")


def remove_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` without lines that occur on at least ``min_sites`` different sources; other lines stay as they are.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; all its columns are
    kept, and a last one, ``removed_lines``, counts what was taken out. White
    space around a line does not matter. Blank lines are never boilerplate, and
    a null text stays null. Repeated rows are treated alike. An empty table
    gives no rows.
    """
    key = F.xxhash64("doc_id", "text")
    found = (
        docs.select(key.alias("key"), F.explode(distinct_lines(F.col("text"))).alias("line"))
        .join(boilerplate_lines(docs, min_sites), "line")
        .groupBy("key")
        .agg(F.collect_set("line").alias("lines"))
    )
    name = spare_name(docs, "boilerplate")
    joined = docs.join(found.select(F.struct("key", "lines").alias(name)), key == F.col(name)["key"], "left")
    stays = F.filter(lines(F.col("text")), lambda line: ~F.coalesce(F.array_contains(F.col(name)["lines"], line_hash(line)), F.lit(False)))
    removed = F.coalesce(F.size(lines(F.col("text"))) - F.size(stays), F.lit(0))
    text = F.when(F.col(name).isNull(), F.col("text")).otherwise(F.array_join(stays, "\n"))
    kept = [text.alias(c) if c == "text" else F.col(quoted(c)) for c in docs.columns if c.lower() != "removed_lines"]
    return joined.select(*kept, F.when(F.col(name).isNull(), 0).otherwise(removed).alias("removed_lines"))


def clean_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without boilerplate lines, and the number of lines removed."""
    return remove_boilerplate(read(spark, data_dir, "documents")).select("doc_id", "removed_lines", "text")
