"""Row filters of the billing queries.

All tests are exact and case-sensitive. Under SQL three-valued logic a test on
NULL is not true, so ``where`` drops such rows; ``has_commitment`` is the one
test that never yields NULL.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Product name and billing entity that mark first-party compute rows.
COMPUTE_PRODUCT_NAME = "Amazon Elastic Compute Cloud"
FIRST_PARTY_ENTITY = "AWS"
MARKETPLACE_ENTITY = "AWS Marketplace"
COMPUTE_PRODUCT_CODE = "AmazonEC2"

# Charge types that the compute extracts and the amortization report keep.
COMPUTE_CHARGE_TYPES = (
    "Usage",
    "DiscountedUsage",
    "RIFee",
    "Fee",
    "SavingsPlanCoveredUsage",
    "SavingsPlanNegation",
    "SavingsPlanRecurringFee",
    "SavingsPlanUpfrontFee",
)

# Operations that the monthly coverage report counts as instance operations.
INSTANCE_OPERATIONS = (
    "RunInstances",
    "SpotUsage",
    "SavingsPlanCoveredUsage",
    "ReservedInstances",
    "DedicatedHostUsage",
)

# Usage-type markers of instance hours, colon included.
INSTANCE_USAGE_MARKERS = ("BoxUsage:", "SpotUsage:", "HeavyUsage:")

# Tenancy values the tenancy report accepts.
TENANCIES = ("Shared", "Dedicated", "Host")


def in_period(month_or_prefix: str) -> Column:
    """Billing period ``yearmonth`` starts with a year or month prefix."""
    return F.col("yearmonth").startswith(month_or_prefix)


def in_month(month: str) -> Column:
    """Billing period equals one ``yyyyMM`` month."""
    return F.col("yearmonth") == F.lit(month)


def for_tenants(tenants: Iterable[str]) -> Column:
    """Tenant id is one of a literal list (a pushed-down ``In`` filter)."""
    return F.col("modelid").isin(list(tenants))


def is_compute_product() -> Column:
    """First-party compute rows, by product name and billing entity."""
    return (F.col("product_productname") == COMPUTE_PRODUCT_NAME) & (
        F.col("bill_billingentity") == FIRST_PARTY_ENTITY
    )


def is_compute_charge() -> Column:
    """Compute product code, a known usage type other than domains, one of the compute charge types."""
    return (
        (F.col("lineitem_productcode") == COMPUTE_PRODUCT_CODE)
        & (F.col("lineitem_usagetype") != "Route53-Domains")
        & F.col("lineitem_lineitemtype").isin(*COMPUTE_CHARGE_TYPES)
    )


def is_customer_cost() -> Column:
    """Cost borne by the customer."""
    return F.col("cost_allocation") == "Customer"


def is_instance_usage() -> Column:
    """Usage type names instance hours (on-demand, spot or reserved)."""
    usage = F.col("lineitem_usagetype")
    return usage.contains(INSTANCE_USAGE_MARKERS[0]) | usage.contains(INSTANCE_USAGE_MARKERS[1]) | usage.contains(
        INSTANCE_USAGE_MARKERS[2]
    )


def is_instance_operation() -> Column:
    """Operation is exactly one of the instance operations; suffixed codes do not match."""
    return F.col("lineitem_operation").isin(*INSTANCE_OPERATIONS)


def has_commitment(col_name: str) -> Column:
    """A commitment id is present: neither NULL nor empty. Never NULL itself."""
    return F.coalesce(F.col(col_name), F.lit("")) != ""


def has_savings_plan() -> Column:
    return has_commitment("savingsplan_savingsplanarn")


def has_reservation() -> Column:
    return has_commitment("reservation_reservationarn")


def sold_by_known_entity() -> Column:
    """Billed by the provider itself or by its marketplace."""
    return F.col("bill_billingentity").isin(FIRST_PARTY_ENTITY, MARKETPLACE_ENTITY)


def for_product(code: str | None) -> Column | None:
    """Filter on one product code; an empty or missing code means no filter."""
    if not code:
        return None
    return F.col("lineitem_productcode") == code


def in_programme(name: str) -> Column:
    """Discount programme applied to the row."""
    return F.col("discount_applied") == name


def has_tenancy() -> Column:
    return F.col("product_tenancy").isin(*TENANCIES)


def where_all(df, *conditions):
    """Apply every non-None condition as one conjunctive filter."""
    conds = [c for c in conditions if c is not None]
    if not conds:
        return df
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    return df.where(cond)
