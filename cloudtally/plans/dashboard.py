"""Dashboard breakdowns of first-party compute cost.

Every chart is one general breakdown: filter the compute rows of a year and a
tenant scope, derive the chart's dimensions as columns, group and sum. The
dimensions are built-in expressions (labels, calendar buckets, JSON tag
lookups), so the whole breakdown stays in generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloudtally.functions.calendar import month_start, usage_day, week_end
from cloudtally.functions.coverage import coverage_dashboard
from cloudtally.functions.labels import instance_family, reservation_type
from cloudtally.functions.predicates import is_instance_usage
from cloudtally.functions.tags import vpc
from cloudtally.plans.reports import compute_rows_of_year

COST_SUMS = [
    ("unblended_cost", "lineitem_unblendedcost"),
    ("blended_cost", "lineitem_blendedcost"),
    ("list_price", "list_price"),
    ("effective_cost", "effective_cost"),
]


def breakdown(rows: DataFrame, dims: Sequence[tuple[str, Column]], sums=COST_SUMS) -> DataFrame:
    """Group ``rows`` by tenant and the named dimension expressions and sum the cost columns."""
    keyed = rows.select(
        "modelid", *[expr.alias(name) for name, expr in dims], *{src for _, src in sums}
    )
    return keyed.groupBy("modelid", *[n for n, _ in dims]).agg(*[F.sum(src).alias(n) for n, src in sums])


def cost_over_time(rows: DataFrame, interval: str = "week") -> DataFrame:
    """Cost per tenant per usage day, week (ending Sunday) or usage month (its first day)."""
    day = usage_day()
    buckets = {"day": day, "week": week_end(day), "month": month_start(day)}
    if interval not in buckets:
        raise ValueError(f"interval must be one of {sorted(buckets)}, got {interval!r}")
    return breakdown(rows, [("period", buckets[interval])])


def breakdowns(rows: DataFrame) -> DataFrame:
    """Every stacked chart at once: cost per billing account, interval, period, kind of breakdown and its value.

    Rows are summed per day first, so repeating them for each breakdown works on
    few rows. The daily sums of a value, no more than there are days, are then
    brought together once, and its intervals are summed in place.
    """
    kinds = {
        "coverage": coverage_dashboard(),
        "account": F.col("lineitem_usageaccountid"),
        "zone": F.col("lineitem_availabilityzone"),
        "instance_type": F.col("product_instancetype"),
        "instance_family": F.when(is_instance_usage(), instance_family()),
        "reservation_type": reservation_type(),
        "tenancy": F.col("product_tenancy"),
        "vpc": vpc(),
    }
    sums = [(name, name) for name, _ in COST_SUMS]
    account = ("bill_payeraccountid", F.col("bill_payeraccountid"))
    daily = breakdown(rows, [account, ("day", usage_day()), *kinds.items()])
    split = daily.withColumn("part", F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("value")) for k in kinds])))
    days = breakdown(split, [account, ("day", F.col("day")), ("breakdown", F.col("part.kind")), ("value", F.col("part.value"))], sums)
    days = days.repartition("modelid", "bill_payeraccountid", "breakdown", "value")
    day = F.col("day")
    intervals = {"day": day, "week": week_end(day), "month": month_start(day)}
    spread = days.withColumn("at", F.explode(F.array(*[F.struct(F.lit(k).alias("interval"), v.alias("period")) for k, v in intervals.items()])))
    dims = [account, ("interval", F.col("at.interval")), ("period", F.col("at.period"))]
    return breakdown(spread, [*dims, ("breakdown", F.col("breakdown")), ("value", F.col("value"))], sums)


def filter_costs(
    rows: DataFrame,
    accounts: Sequence[str] | None = None,
    zones: Sequence[str] | None = None,
    coverage: Sequence[str] | None = None,
    instance_types: Sequence[str] | None = None,
    reservation_types: Sequence[str] | None = None,
    tenancies: Sequence[str] | None = None,
    vpcs: Sequence[str] | None = None,
) -> DataFrame:
    """Apply the dashboard's optional list filters; an unset filter keeps every row, NULLs included."""
    filters = [
        (accounts, F.col("lineitem_usageaccountid")),
        (zones, F.col("lineitem_availabilityzone")),
        (coverage, coverage_dashboard()),
        (instance_types, F.col("product_instancetype")),
        (reservation_types, reservation_type()),
        (tenancies, F.col("product_tenancy")),
        (vpcs, vpc()),
    ]
    for values, expr in filters:
        if values is not None:
            rows = rows.where(expr.isin(list(values)))
    return rows


def filtered_daily_costs(rows: DataFrame, **filters) -> DataFrame:
    """Daily cost per tenant after the dashboard's filters."""
    return breakdown(filter_costs(rows, **filters), [("usage_day", usage_day())])


def cost_by_account(rows: DataFrame) -> DataFrame:
    return breakdown(
        rows,
        [("bill_payeraccountid", F.col("bill_payeraccountid")), ("lineitem_usageaccountid", F.col("lineitem_usageaccountid"))],
    )


def cost_by_reservation_type(rows: DataFrame) -> DataFrame:
    return breakdown(rows, [("reservation_type", reservation_type())])


def cost_by_vpc(rows: DataFrame) -> DataFrame:
    """Cost per VPC tag; rows without a usable VPC tag are left out."""
    tagged = rows.withColumn("_vpc", vpc()).where(F.col("_vpc").isNotNull())
    return breakdown(tagged, [("vpc", F.col("_vpc"))])


def cost_by_region_and_zone(rows: DataFrame) -> DataFrame:
    return breakdown(
        rows,
        [("product_region", F.col("product_region")), ("lineitem_availabilityzone", F.col("lineitem_availabilityzone"))],
    )


def cost_by_instance_family(rows: DataFrame) -> DataFrame:
    """One row per instance family cut from the usage type, whatever the region or size."""
    return breakdown(rows.where(is_instance_usage()), [("instance_family", instance_family())])


def cost_matrix(rows: DataFrame, axis: str = "day", category: str = "coverage") -> DataFrame:
    """Long-form data for a stacked chart: an axis split by a category, unblended cost only."""
    axes = {
        "day": F.date_format(usage_day(), "yyyy-MM-dd"),
        "account": F.col("lineitem_usageaccountid"),
        "zone": F.col("lineitem_availabilityzone"),
    }
    categories = {"coverage": coverage_dashboard(), "entity": F.col("bill_billingentity")}
    if axis not in axes or category not in categories:
        raise ValueError(f"axis must be one of {sorted(axes)} and category one of {sorted(categories)}")
    return breakdown(
        rows,
        [("axis_value", axes[axis]), ("category_value", categories[category])],
        sums=[("unblended_cost", "lineitem_unblendedcost")],
    )


def pivot_matrix(matrix: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Wide form of ``cost_matrix`` with one column per listed category (listed, so no extra pass)."""
    return matrix.groupBy("modelid", "axis_value").pivot("category_value", list(categories)).agg(F.sum("unblended_cost"))


__all__ = [
    "compute_rows_of_year",
    "breakdown",
    "cost_over_time",
    "breakdowns",
    "filter_costs",
    "filtered_daily_costs",
    "cost_by_account",
    "cost_by_reservation_type",
    "cost_by_vpc",
    "cost_by_region_and_zone",
    "cost_by_instance_family",
    "cost_matrix",
    "pivot_matrix",
]
