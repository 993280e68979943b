"""Turn a raw document table into shuffled training shards.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it
keeps. ``run`` writes each stage's result as Parquet to the session's shared
work folder and hands the files to the next stage, so a lost executor never
sets the pipeline back by more than its running tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cloudtally.llm import decontamination, mixing, quality_classifier, sharding, simhash
from cloudtally.llm.corpus import read, read_if_present, stored


def reject_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that the quality classifier accepts."""
    return quality_classifier.keep_good(docs, read_if_present(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_first(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark item."""
    return decontamination.remove_contaminated(docs, read(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out documents so that sources have their target weights."""
    return mixing.mix(docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Shuffle all documents uniformly into shards of equal size."""
    return sharding.shard_rows(docs)


STAGES = [
    ("quality", reject_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("shards", deal_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
