"""Restrict line items to a set of tenants.

Three forms are supported:

- a literal list, applied as ``isin`` so Parquet and partition pruning see it;
- comma-separated text, split without trimming; empty items match nothing and a
  repeated item adds no rows;
- a DataFrame of ids (a registry), applied as a left semi-join. Spark broadcasts
  the ids if their size is below its threshold; larger sets take a shuffled
  semi-join, where adaptive execution splits a skewed tenant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_list(text: str | None) -> list[str]:
    """Items of comma-separated text, untrimmed, with empty and repeated items removed (order kept)."""
    if not text:
        return []
    seen: dict[str, None] = {}
    for item in text.split(","):
        if item != "":
            seen.setdefault(item, None)
    return list(seen)


def keep_listed(df: DataFrame, tenants, column: str = "modelid") -> DataFrame:
    """Rows whose tenant is in a literal list or comma-separated text."""
    ids = split_list(tenants) if isinstance(tenants, str) else list(dict.fromkeys(tenants))
    return df.where(F.col(column).isin(ids))


def keep_registered(df: DataFrame, ids: DataFrame, column: str = "modelid") -> DataFrame:
    """Rows whose tenant appears in ``ids`` (one column ``modelid``); a repeated id adds no rows."""
    return df.join(ids.select(F.col("modelid").alias(column)), on=column, how="left_semi")


def restrict(df: DataFrame, tenants, column: str = "modelid") -> DataFrame:
    """Apply a tenant scope of any supported form; ``None`` keeps every tenant."""
    if tenants is None:
        return df
    if isinstance(tenants, DataFrame):
        return keep_registered(df, tenants, column)
    return keep_listed(df, tenants, column)
