"""Coverage labels: how a line item's usage was paid for.

Four rule sets are in use and they disagree on purpose; each report keeps the
one it was defined with. Within a rule set the first true condition wins and a
NULL condition counts as false (``when`` skips it).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cloudtally.functions.predicates import has_reservation, has_savings_plan



def _usage() -> Column:
    return F.col("lineitem_usagetype")


def _charge() -> Column:
    return F.col("lineitem_lineitemtype")


def _sp_type() -> Column:
    return F.col("savingsplan_offeringtype")


def _ri_class() -> Column:
    return F.col("pricing_offeringclass")


def coverage_monthly() -> Column:
    """Five labels from charge type and operation; commitment ids play no part."""
    return (
        F.when(_usage().contains("SpotUsage"), "Spot")
        .when(_charge().isin("DiscountedUsage", "RIFee"), "Reserved")
        .when(_charge().isin("SavingsPlanCoveredUsage", "SavingsPlanNegation"), "SavingsPlan")
        .when((_charge() == "Usage") & (F.col("lineitem_operation") == "RunInstances"), "OnDemand")
        .otherwise("Other")
    )


def coverage_dashboard() -> Column:
    """Eight labels; a savings-plan or reservation id wins whatever the charge type."""
    sp, ri = has_savings_plan(), has_reservation()
    return (
        F.when(sp & (_sp_type() == "ComputeSavingsPlans"), "Compute Savings Plan")
        .when(sp & (_sp_type() == "EC2InstanceSavingsPlans"), "EC2 Savings Plan")
        .when(sp, "Savings Plan")
        .when(ri & (_ri_class() == "standard"), "Standard RI")
        .when(ri & (_ri_class() == "convertible"), "Convertible RI")
        .when(_usage().contains("SpotUsage"), "Spot")
        .when(
            ~sp & ~ri & (_charge() == "Usage") & _usage().contains("BoxUsage") & ~_usage().contains("Spot"),
            "On Demand",
        )
        .otherwise("Other EC2 costs")
    )


def coverage_curated() -> Column:
    """Seven labels stored in the daily coverage table; id and charge type must agree; default ``NA``."""
    sp, ri = has_savings_plan(), has_reservation()
    sp_charge = sp & _charge().startswith("SavingsPlan")
    ri_charge = ri & (_charge() == "DiscountedUsage")
    return (
        F.when(sp_charge & (_sp_type() == "ComputeSavingsPlans"), "Compute Savings Plan")
        .when(sp_charge & (_sp_type() == "EC2InstanceSavingsPlans"), "EC2 Instance Savings Plan")
        .when(ri_charge & (_ri_class() == "standard"), "Standard RI")
        .when(ri_charge & (_ri_class() == "convertible"), "Convertible RI")
        .when(_usage().contains("Spot"), "Spot")
        .when(~sp & ~ri & (_charge() == "Usage") & _usage().contains("BoxUsage"), "On Demand")
        .otherwise("NA")
    )


def coverage_spot_first() -> Column:
    """Spot tested before commitments, then the curated label, with ``NA`` shown as ``Other``."""
    curated = coverage_curated()
    return F.when(_usage().contains("Spot"), "Spot").when(curated != "NA", curated).otherwise("Other")
