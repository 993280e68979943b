"""Data-quality checks: late-billed rows, rollup reconciliation, distinct resources."""

from __future__ import annotations

import datetime as dt
import functools
import operator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudtally import schemas
from cloudtally.functions.calendar import month_key, usage_day


def late_billed(items: DataFrame) -> DataFrame:
    """Count and cost of rows billed in another month than their usage month, per tenant and month pair.

    The daily loads skip these rows, so this shows what daily tables leave out.
    """
    rows = items.withColumn("usage_month", month_key(usage_day())).where(F.col("yearmonth") != F.col("usage_month"))
    return rows.groupBy("modelid", "yearmonth", "usage_month").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("lineitem_unblendedcost").alias("unblended_cost"),
    )


def reconcile_daily(stored: DataFrame, rebuilt: DataFrame, start: dt.date, end: dt.date, tolerance: float = 1e-6) -> DataFrame:
    """Tenant-days of a range where a stored rollup and a fresh rebuild disagree.

    ``rebuilt`` may be the rebuilt rollup or, cheaper, the rows it would sum:
    a tenant-day total is the same either way. Both sides are first reduced to
    one total per tenant and day, so the full outer join only sees small,
    unique keys on each side.
    """

    def totals(df: DataFrame, name: str) -> DataFrame:
        in_range = df.where(F.col("lineitem_usagedate").between(F.lit(start), F.lit(end)))
        return in_range.groupBy("modelid", "lineitem_usagedate").agg(F.sum("lineitem_unblendedcost").alias(name))

    joined = totals(stored, "stored_unblended_cost").join(
        totals(rebuilt, "rebuilt_unblended_cost"), on=["modelid", "lineitem_usagedate"], how="full_outer"
    )
    s, r = F.col("stored_unblended_cost"), F.col("rebuilt_unblended_cost")
    differs = (s.isNull() != r.isNull()) | (s.isNotNull() & r.isNotNull() & (F.abs(r - s) > tolerance))
    return joined.where(differs).select(
        "modelid", "lineitem_usagedate", "stored_unblended_cost", "rebuilt_unblended_cost", (r - s).alias("diff")
    )


def approx_distinct_resources(items: DataFrame) -> DataFrame:
    """Number of distinct resource ids per tenant and billing month, as a double.

    Ids are made distinct first and then counted. Both steps combine rows per
    task before their shuffle, so one scan is enough, no task holds all ids of
    a large tenant, and the count is exact for groups of every size.
    """
    keys = ["modelid", "yearmonth"]
    used = items.where(F.col("lineitem_resourceid") != "").select(*keys, "lineitem_resourceid").distinct()
    return used.groupBy(*keys).agg(F.count(F.lit(1)).cast("double").alias("resource_count"))


def refresh_changes(stored: DataFrame, refreshed: DataFrame, start: dt.date, end: dt.date, tolerance: float = 1e-6) -> DataFrame:
    """Per day of a window: rollup rows and cost that a refresh adds, removes and changes.

    Both sides have the daily coverage columns. Rows match on everything but
    the measures, NULL equal to NULL; rows with equal keys count as one. A
    grouped union compares both sides without a join.
    """
    keys = [c for c in schemas.DAILY_COVERAGE.fieldNames() if c not in schemas.MEASURES]
    sides = {"old": stored, "new": refreshed}
    rows = [
        df.where(F.col("lineitem_usagedate").between(F.lit(start), F.lit(end))).select(
            *keys,
            *[(F.coalesce(m, F.lit(0.0)) if side == name else F.lit(0.0)).alias(f"{name}_{m}") for name in sides for m in schemas.MEASURES],
            *[F.lit(side == name).alias(f"in_{name}") for name in sides],
        )
        for side, df in sides.items()
    ]
    both = rows[0].union(rows[1]).groupBy(*keys).agg(
        *[F.sum(f"{name}_{m}").alias(f"{name}_{m}") for name in sides for m in schemas.MEASURES],
        *[F.max(f"in_{name}").alias(f"in_{name}") for name in sides],
    )
    added, removed = ~F.col("in_old"), ~F.col("in_new")
    differs = [F.abs(F.col(f"new_{m}") - F.col(f"old_{m}")) > tolerance for m in schemas.MEASURES]
    changed = ~added & ~removed & functools.reduce(operator.or_, differs)
    old, new = F.col("old_lineitem_unblendedcost"), F.col("new_lineitem_unblendedcost")
    figures = {
        "rows_added": (F.count, added, F.lit(1)),
        "added_cost": (F.sum, added, new),
        "rows_removed": (F.count, removed, F.lit(1)),
        "removed_cost": (F.sum, removed, old),
        "rows_changed": (F.count, changed, F.lit(1)),
        "cost_change": (F.sum, changed, new - old),
    }
    daily = both.groupBy("lineitem_usagedate").agg(*[total(F.when(cond, value)).alias(n) for n, (total, cond, value) in figures.items()])
    days = stored.sparkSession.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("lineitem_usagedate"))
    return days.join(daily, "lineitem_usagedate", "left").na.fill(0)


def restated_line_items(items: DataFrame) -> DataFrame:
    """Per tenant and billing month: ids delivered more than once, ids restated, and what restatement changed.

    A restated id arrives again with a different billed cost and a later
    ``ingested_at``; a plain repeated delivery copies the row. Reports that
    count every row include both, so this shows how much of a month's cost
    comes from re-deliveries. Ids are grouped first (one small group per id),
    then summed per tenant and month, so no group holds a tenant's rows.
    """
    per_id = items.groupBy("modelid", "yearmonth", "identity_lineitemid").agg(
        F.count(F.lit(1)).alias("copies"),
        # Two or more distinct costs, without a distinct aggregate: the extremes differ.
        (F.min("lineitem_unblendedcost") != F.max("lineitem_unblendedcost")).alias("restated"),
        # Costs delivered at the same instant are put in order by amount, so row order never matters.
        F.max_by("lineitem_unblendedcost", F.struct("ingested_at", "lineitem_unblendedcost")).alias("latest_cost"),
        F.min_by("lineitem_unblendedcost", F.struct("ingested_at", "lineitem_unblendedcost")).alias("first_cost"),
    )
    repeated = per_id.where(F.col("copies") > 1)
    restated = F.coalesce(F.col("restated"), F.lit(False))
    return repeated.groupBy("modelid", "yearmonth").agg(
        F.count(F.lit(1)).alias("repeated_ids"),
        F.sum(F.col("copies") - 1).alias("extra_rows"),
        F.count(F.when(restated, 1)).alias("restated_ids"),
        F.sum(F.when(restated, F.col("latest_cost") - F.col("first_cost"))).alias("restated_cost_change"),
    )


def current_line_items(items: DataFrame) -> DataFrame:
    """The current state of each line item: its latest delivery by ``ingested_at``.

    An id is unique only within a tenant's billing month, so these three name a line item.
    Repeated deliveries are exact copies, and a restated row replaces its
    id's earlier cost, so reports over this view count every charge once at
    its latest cost. The latest row is picked with ``max`` over a struct in a
    grouped aggregate rather than a window over each id: the aggregate is combined
    per task before the shuffle, so an id delivered very many times costs one
    row per task, not one task holding all of its copies.
    """
    columns = items.columns
    # Largest (ingested_at, whole row): the latest delivery, and among deliveries of the same instant the
    # greatest row, so the pick never depends on the order rows arrive in.
    latest = items.groupBy("modelid", "yearmonth", "identity_lineitemid").agg(
        F.max(F.struct(F.col("ingested_at").alias("_delivered"), *[F.col(c) for c in columns])).alias("row")
    )
    return latest.select(*[F.col("row").getField(c).alias(c) for c in columns])
