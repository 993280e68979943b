"""When resources ran: unbroken periods and the pauses between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cloudtally.functions.calendar import usage_day

RESOURCE = ["modelid", "lineitem_resourceid"]
RUNNING = ("BoxUsage:", "SpotUsage:", "HeavyUsage:")
MICROSECONDS_PER_HOUR = 3_600_000_000


def moment(name: str) -> Column:
    """A stored time as microseconds, without any time zone's clock changes."""
    at = F.col(name)
    minutes = (F.unix_date(F.to_date(at)).cast("long") * 24 + F.hour(at)) * 60 + F.minute(at)
    return minutes * 60_000_000 + (F.expr(f"extract(SECOND FROM {name})") * 1_000_000).cast("long")


def merged(periods: DataFrame, keys: list[str]) -> DataFrame:
    """Join periods (``run_start`` to ``run_end``) of the same keys that overlap or touch."""
    in_order = Window.partitionBy(*keys).orderBy("run_start", "run_end")
    before = F.max("run_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("run_start") <= F.col("ended"), 0).otherwise(1)
    return (
        periods.withColumn("ended", before)
        .withColumn("run", F.sum(starts).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*keys, "run")
        .agg(F.min("run_start").alias("run_start"), F.max("run_end").alias("run_end"))
        .drop("run")
    )


def resource_run_periods(items: DataFrame) -> DataFrame:
    """One row per unbroken run of an instance, with its length and the pause before it in hours.

    Rows are merged within the day they start on first. What is left of a
    resource with very many rows is then a few periods per day, and those are
    merged across days.
    """
    usage = F.col("lineitem_usagetype")
    running = usage.contains(RUNNING[0]) | usage.contains(RUNNING[1]) | usage.contains(RUNNING[2])
    periods = items.where(
        running & (F.col("lineitem_resourceid") != "") & (F.col("lineitem_usageenddate") > F.col("lineitem_usagestartdate"))
    ).select(
        *RESOURCE,
        usage_day().alias("day"),
        F.col("lineitem_usagestartdate").alias("run_start"),
        F.col("lineitem_usageenddate").alias("run_end"),
    )
    # Deliveries repeat rows, and an hour may be billed in parts.
    runs = merged(merged(periods.distinct(), [*RESOURCE, "day"]), RESOURCE)
    before = F.lag("run_end").over(Window.partitionBy(*RESOURCE).orderBy("run_start"))
    return runs.withColumn("ended", before).select(
        *RESOURCE,
        "run_start",
        "run_end",
        ((moment("run_end") - moment("run_start")) / MICROSECONDS_PER_HOUR).alias("run_hours"),
        ((moment("run_start") - moment("ended")) / MICROSECONDS_PER_HOUR).alias("pause_hours"),
    )
