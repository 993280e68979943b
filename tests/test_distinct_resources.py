"""Distinct resources are counted exactly, in small and large groups alike."""

from __future__ import annotations

from pyspark.sql import functions as F

from cloudtally.plans.quality import approx_distinct_resources
from tests.builders import line_items


def test_counts_distinct_ids_exactly(spark):
    # Made-up resource ids; case and spaces make them different.
    ids = ["i-1", "i-1", "I-1", "i-1 ", "", None]
    rows = [{"lineitem_resourceid": i} for i in ids] + [{"lineitem_resourceid": "i-1", "modelid": "t2"}, {"modelid": "t3"}]
    got = {r.modelid: r.resource_count for r in approx_distinct_resources(line_items(spark, rows)).collect()}
    assert got == {"t1": 3.0, "t2": 1.0}


def test_large_group(spark):
    # Generated ids: one tenant-month with 250,000 distinct resources, each seen three times.
    ids = spark.range(750_000).select(
        F.lit("t1").alias("modelid"),
        F.lit("202505").alias("yearmonth"),
        F.concat(F.lit("i-"), (F.col("id") % 250_000).cast("string")).alias("lineitem_resourceid"),
    )
    (counted,) = approx_distinct_resources(ids).collect()
    assert counted.resource_count == 250_000
