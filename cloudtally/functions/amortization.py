"""Amortized cost: each line item's share of its commitment instead of its billed cost.

No operand is coalesced: a sum or difference with a NULL side is NULL, and a
NULL row drops out of an amortized total just as it would in SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cloudtally.functions.predicates import has_reservation



def _charge() -> Column:
    return F.col("lineitem_lineitemtype")


def amortized_cost() -> Column:
    return (
        F.when(_charge() == "SavingsPlanCoveredUsage", F.col("savingsplan_savingsplaneffectivecost"))
        .when(
            _charge() == "SavingsPlanRecurringFee",
            F.col("savingsplan_totalcommitmenttodate") - F.col("savingsplan_usedcommitment"),
        )
        .when(_charge().isin("SavingsPlanNegation", "SavingsPlanUpfrontFee"), F.lit(0.0))
        .when(_charge() == "DiscountedUsage", F.col("reservation_effectivecost"))
        .when(
            _charge() == "RIFee",
            F.col("reservation_unusedamortizedupfrontfeeforbillingperiod") + F.col("reservation_unusedrecurringfee"),
        )
        .when((_charge() == "Fee") & has_reservation(), F.lit(0.0))
        .otherwise(F.col("lineitem_unblendedcost"))
    )


def upfront_fee() -> Column:
    """Billed cost of upfront savings-plan and reservation payments, else 0."""
    upfront = (_charge() == "SavingsPlanUpfrontFee") | ((_charge() == "Fee") & has_reservation())
    return F.when(upfront, F.col("lineitem_unblendedcost")).otherwise(F.lit(0.0))
