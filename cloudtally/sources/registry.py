"""Tenant registries: which tenants' rollups are loaded.

Two forms exist. The relational registry has one row per registration with an
``is_enrolled`` flag. The key-value export wraps every attribute in a type tag
(``{"S": text}``, ``{"N": number}``, ``{"BOOL": flag}``), and an attribute may
be missing. The listing functions keep duplicates, as the loads receive them;
``enrolled_ids`` gives the de-duplicated set a load filters on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enrolled_tenants(registry: DataFrame) -> DataFrame:
    """Ids whose flag is true, one row per registration, untouched (no trimming, no de-duplication)."""
    return registry.where(F.col("is_enrolled")).select("model_id")


def enrolled_ids(registry: DataFrame) -> DataFrame:
    """Distinct enrolled ids of the relational registry, as column ``modelid``.

    An empty id can never match a line item, so it is dropped here; that also
    gives the optimizer a filter it can use for dynamic partition pruning.
    """
    return (
        registry.where(F.col("is_enrolled") & (F.col("model_id") > ""))
        .select(F.col("model_id").alias("modelid"))
        .distinct()
    )


def _kv_text_id() -> F.Column:
    return F.col("item.model_id.S")


def _with_count(ids: DataFrame) -> DataFrame:
    """Attach the number of rows to every row.

    The count is a distributed aggregate returned as one number, so no task
    ever holds the whole id list.
    """
    return ids.withColumn("id_count", F.lit(ids.count()).cast("bigint"))


def _kv_text_ids(items: DataFrame, enrolled_only: bool) -> DataFrame:
    cond = _kv_text_id().isNotNull() & (_kv_text_id() != "")
    if enrolled_only:
        cond = cond & F.coalesce(F.col("item.is_enrolled.BOOL"), F.lit(False))
    return items.where(cond).select(_kv_text_id().alias("model_id"))


def kv_all_tenants(items: DataFrame) -> DataFrame:
    """Every text id of the key-value export (missing, empty and numeric ids dropped), with their count."""
    return _with_count(_kv_text_ids(items, enrolled_only=False))


def kv_enrolled_tenants(items: DataFrame) -> DataFrame:
    """Text ids of the key-value export whose flag is true, with their count."""
    return _with_count(_kv_text_ids(items, enrolled_only=True))


def kv_enrolled_ids(items: DataFrame) -> DataFrame:
    """Distinct enrolled text ids of the key-value export, as column ``modelid``."""
    return _kv_text_ids(items, enrolled_only=True).select(F.col("model_id").alias("modelid")).distinct()


def migration_differences(registry: DataFrame, export: DataFrame, items: DataFrame) -> DataFrame:
    """Tenants enrolled in only one of the two registries, with their line items and cost."""
    text_id = _kv_text_id()
    sides = [
        registry.select(F.col("model_id").alias("modelid"), F.lit("relational").alias("side"), F.col("is_enrolled").alias("enrolled")),
        export.select(text_id.alias("modelid"), F.lit("key-value").alias("side"), F.col("item.is_enrolled.BOOL").alias("enrolled")),
    ]
    known, enrolled = {}, {}
    for side in ("relational", "key-value"):
        here = F.col("side") == side
        known[side] = F.coalesce(F.max(here), F.lit(False))
        enrolled[side] = F.coalesce(F.max(here & F.col("enrolled")), F.lit(False))
    ids = sides[0].union(sides[1]).where("modelid != ''").groupBy("modelid").agg(
        enrolled["relational"].alias("relational"),
        enrolled["key-value"].alias("key_value"),
        (known["relational"] & known["key-value"]).alias("in_both"),
    )
    different = ids.where(F.col("relational") != F.col("key_value"))
    cost = items.groupBy("modelid").agg(F.count(F.lit(1)).alias("line_items"), F.sum("lineitem_unblendedcost").alias("unblended_cost"))
    return different.join(cost, "modelid", "left").select(
        "modelid",
        F.when(F.col("relational"), "relational").otherwise("key-value").alias("enrolled_in"),
        F.when(F.col("in_both"), "not enrolled").otherwise("missing").alias("other_registry"),
        F.coalesce("line_items", F.lit(0)).alias("line_items"),
        F.coalesce("unblended_cost", F.lit(0.0)).alias("unblended_cost"),
    )


def peek(items: DataFrame) -> DataFrame:
    """One raw item of the export, to check that it can be read."""
    return items.select("export_seq", "item").limit(1)


def read_relational(spark, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """The relational registry over JDBC (``model_id``, ``is_enrolled``); the database's driver must be on the classpath."""
    return spark.read.jdbc(url, table, properties=properties or {}).select("model_id", "is_enrolled")


def read_kv_export(spark, path: str) -> DataFrame:
    """A key-value export in JSON lines, one ``{"Item": {...}}`` object per line, as ``export_seq``, ``item``.

    Attributes keep their type tags; a missing attribute reads as NULL. The
    sequence number follows the export's file and line order.
    """
    from pyspark.sql.types import StructField, StructType

    from cloudtally.schemas import REGISTRY_ITEM

    raw = spark.read.schema(StructType([StructField("Item", REGISTRY_ITEM)])).json(path)
    return raw.select(F.monotonically_increasing_id().alias("export_seq"), F.col("Item").alias("item"))
