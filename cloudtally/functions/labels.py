"""Purchase option, operating-system groups, instance type and service labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cloudtally.functions.coverage import coverage_dashboard
from cloudtally.functions.predicates import has_reservation, has_savings_plan


def purchase_option() -> Column:
    """``SavingsPlan``, ``Reserved``, ``Spot`` or ``OnDemand``; the charge type plays no part."""
    return (
        F.when(has_savings_plan(), "SavingsPlan")
        .when(has_reservation(), "Reserved")
        .when(F.col("lineitem_usagetype").contains("Spot"), "Spot")
        .otherwise("OnDemand")
    )


def os_group(os_col: str = "product_operatingsystem") -> Column:
    """Five groups; Linux and Ubuntu Pro merge into ``Linux/UNIX``."""
    os = F.col(os_col)
    return (
        F.when(os.isin("Linux", "Ubuntu Pro"), "Linux/UNIX")
        .when(os.isin("RHEL", "Red Hat Enterprise Linux with HA"), "RHEL")
        .when(os.isin("SUSE", "Windows"), os)
        .otherwise("Unknown/Other")
    )


def os_group_detailed(os_col: str = "product_operatingsystem") -> Column:
    """Six groups: as ``os_group`` but Linux and Ubuntu Pro stay apart."""
    os = F.col(os_col)
    return F.when(os.isin("Linux", "Ubuntu Pro"), os).otherwise(os_group(os_col))


def split_field(col: Column, sep: str, n: int) -> Column:
    """The ``n``-th field (1-based) of ``col`` split on a literal one-character separator; NULL past the end."""
    return F.try_element_at(F.split(col, "\\" + sep if sep in ".^$|?*+()[]{}\\" else sep), F.lit(n))


def instance_type(usage_col: str = "lineitem_usagetype") -> Column:
    """Second ``:`` field of the usage type: ``USW2-BoxUsage:m5.large`` gives ``m5.large``."""
    return split_field(F.col(usage_col), ":", 2)


def instance_family(usage_col: str = "lineitem_usagetype") -> Column:
    """Instance type up to its first dot (all of it without a dot); NULL without an instance type."""
    return F.substring_index(instance_type(usage_col), ".", 1)


def spot_aware_instance_type() -> Column:
    """Instance type cut from the usage type for Spot rows, else the product's instance type."""
    return F.when(F.col("lineitem_usagetype").contains("SpotUsage"), instance_type()).otherwise(
        F.col("product_instancetype")
    )


def service() -> Column:
    """Vendor product name for marketplace rows, product code for first-party rows, else NULL."""
    entity = F.col("bill_billingentity")
    return F.when(
        (entity == "AWS Marketplace") & ~F.col("lineitem_lineitemtype").contains("Discount"),
        F.col("product_productname"),
    ).when(entity == "AWS", F.col("lineitem_productcode"))


def ri_offering_label() -> Column:
    """Reservation offering class with NULL shown as ``N/A``; an empty string stays empty."""
    return F.coalesce(F.col("pricing_offeringclass"), F.lit("N/A"))


def sp_offering_label() -> Column:
    """Savings-plan offering type with NULL shown as ``N/A``; an empty string stays empty."""
    return F.coalesce(F.col("savingsplan_offeringtype"), F.lit("N/A"))


def reservation_type() -> Column:
    """Payment model for the dashboard: the purchase option when set, else Spot or On Demand, else Other."""
    option = F.col("pricing_purchaseoption")
    label = coverage_dashboard()
    return (
        F.when(option.isNotNull() & (option != ""), option)
        .when(label.isin("Spot", "On Demand"), label)
        .otherwise("Other")
    )
