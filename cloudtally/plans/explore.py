"""Exploration queries: distinct values, sample rows and Spot operation codes.

These are what an analyst runs before trusting a report: which operations,
charge types, usage types and operating systems occur, a bounded sample of
rows per coverage case, and which operation codes Spot usage carries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudtally.functions import predicates as P

# Columns of the sample-row probes.
PROBE_COLUMNS = [
    "yearmonth",
    "modelid",
    "product_productname",
    "product_region",
    "lineitem_lineitemtype",
    "lineitem_operation",
    "lineitem_usagetype",
    "reservation_reservationarn",
    "savingsplan_savingsplanarn",
    "lineitem_usageaccountid",
    "lineitem_resourceid",
    "lineitem_blendedcost",
    "lineitem_unblendedcost",
    "lineitem_usageamount",
]

# Number of rows a probe returns at most.
PROBE_ROWS = 100


def _compute(items: DataFrame) -> DataFrame:
    return items.where(P.is_compute_product())


def distinct_operations(items: DataFrame) -> DataFrame:
    return _compute(items).select("lineitem_operation").distinct()


def distinct_charge_types(items: DataFrame) -> DataFrame:
    return _compute(items).select("lineitem_lineitemtype").distinct()


def distinct_usage_types(items: DataFrame, year_prefix: str) -> DataFrame:
    rows = _compute(items).where(P.in_period(year_prefix) & F.col("lineitem_usagetype").contains("Usage"))
    return rows.select("lineitem_usagetype").distinct()


def distinct_operating_systems(items: DataFrame, year_prefix: str) -> DataFrame:
    rows = _compute(items).where(P.in_period(year_prefix) & P.is_instance_usage())
    return rows.select(F.col("product_operatingsystem").alias("operating_system")).distinct()


def _probe(items: DataFrame, month: str, condition, columns=PROBE_COLUMNS) -> DataFrame:
    """Up to ``PROBE_ROWS`` candidate rows; Spark stops scanning once enough rows are found."""
    return _compute(items).where(P.in_period(month) & condition).select(*columns).limit(PROBE_ROWS)


def probe_spot(items: DataFrame, month: str) -> DataFrame:
    return _probe(items, month, F.col("lineitem_usagetype").contains("Spot"))


def probe_on_demand(items: DataFrame, month: str) -> DataFrame:
    usage = F.col("lineitem_usagetype")
    cond = (
        ~P.has_savings_plan()
        & ~P.has_reservation()
        & (F.col("lineitem_lineitemtype") == "Usage")
        & usage.contains("BoxUsage")
        & ~usage.contains("Spot")
    )
    return _probe(items, month, cond)


def _probe_ri(items: DataFrame, month: str, offering_class: str) -> DataFrame:
    cond = (
        P.has_reservation()
        & (F.col("lineitem_lineitemtype") == "DiscountedUsage")
        & (F.col("pricing_offeringclass") == offering_class)
    )
    return _probe(items, month, cond)


def probe_standard_ri(items: DataFrame, month: str) -> DataFrame:
    return _probe_ri(items, month, "standard")


def probe_convertible_ri(items: DataFrame, month: str) -> DataFrame:
    return _probe_ri(items, month, "convertible")


def probe_compute_plan(items: DataFrame, month: str) -> DataFrame:
    cond = (
        P.has_savings_plan()
        & (F.col("savingsplan_offeringtype") == "ComputeSavingsPlans")
        & F.col("lineitem_lineitemtype").startswith("SavingsPlan")
    )
    return _probe(items, month, cond, PROBE_COLUMNS[:9] + ["savingsplan_offeringtype"] + PROBE_COLUMNS[9:])


def spot_operation_codes(items: DataFrame) -> DataFrame:
    """Operation codes of Spot usage with row counts and cost.

    Shows how much Spot cost a filter on exact operation names (as the monthly
    coverage report uses) would miss.
    """
    rows = _compute(items).where(F.col("lineitem_usagetype").contains("SpotUsage"))
    return rows.groupBy("lineitem_operation").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("lineitem_unblendedcost").alias("unblended_cost"),
    )
