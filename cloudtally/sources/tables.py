"""Read the raw and stored billing tables with fixed schemas.

Each table is a Parquet dataset named ``<name>.parquet`` under a data folder.
Reading with the declared schema keeps ``yearmonth`` as text and lets Catalyst
prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cloudtally import schemas

LINE_ITEMS = "cur_line_items"
TENANT_REGISTRY = "tenant_registry"
REGISTRY_ITEMS = "registry_items"
STORED_DAILY_COVERAGE = "stored_daily_coverage"
STORED_MONTHLY_SUMMARY = "stored_monthly_summary"
COMMITMENT_PURCHASES = "commitment_purchases"

SCHEMAS = {
    LINE_ITEMS: schemas.LINE_ITEMS,
    TENANT_REGISTRY: schemas.TENANT_REGISTRY,
    REGISTRY_ITEMS: schemas.REGISTRY_ITEMS,
    STORED_DAILY_COVERAGE: schemas.DAILY_COVERAGE,
    STORED_MONTHLY_SUMMARY: schemas.MONTHLY_SUMMARY,
    COMMITMENT_PURCHASES: schemas.COMMITMENT_PURCHASES,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LINE_ITEMS)


def tenant_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TENANT_REGISTRY)


def registry_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REGISTRY_ITEMS)


def stored_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STORED_DAILY_COVERAGE)


def stored_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STORED_MONTHLY_SUMMARY)


def commitment_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, COMMITMENT_PURCHASES)


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register every table of a data folder as a temporary view under its own name, for SQL users.

    Parameters can then be bound safely: ``spark.sql("SELECT ... WHERE yearmonth = :m", args={"m": "202505"})``.
    """
    names = []
    for name in SCHEMAS:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
        names.append(name)
    return names
