"""Cost reports over line items and stored rollups.

Monthly reports group first-party compute cost of a year by billing month,
tenant, product and one dimension; daily reports group it by tenant, usage
day and one dimension. The amortization report swaps billed cost for each
row's share of its commitment. The discount reports sum list price,
effective cost and savings exactly and round to cents.

All of them are one filter, one partial-then-final hash aggregate and a sort,
so the scan reads only the columns and row groups the report needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloudtally.functions import predicates as P
from cloudtally.functions.amortization import amortized_cost, upfront_fee
from cloudtally.functions.calendar import billing_month, billing_year, usage_day
from cloudtally.functions.coverage import coverage_dashboard, coverage_monthly
from cloudtally.functions.labels import (
    instance_family,
    instance_type,
    os_group,
    purchase_option,
    ri_offering_label,
    service,
    sp_offering_label,
)
from cloudtally.functions.money import rounded_sum
from cloudtally.operators import periods, tenants as tenant_scope


def _nulls_last(*names: str) -> list[Column]:
    return [F.col(n).asc_nulls_last() for n in names]


# ---------------------------------------------------------------- monthly


def compute_rows_of_year(items: DataFrame, year_prefix: str, tenants) -> DataFrame:
    """First-party compute rows whose billing period starts with ``year_prefix``, for a tenant scope."""
    return tenant_scope.restrict(items.where(P.in_period(year_prefix) & P.is_compute_product()), tenants)


def _monthly(rows: DataFrame, dims: list[tuple[str, Column]]) -> DataFrame:
    keyed = rows.select(
        "yearmonth",
        "modelid",
        "product_productname",
        *[expr.alias(name) for name, expr in dims],
        "lineitem_unblendedcost",
        "lineitem_blendedcost",
        "list_price",
        "effective_cost",
    )
    out = keyed.groupBy("yearmonth", "modelid", "product_productname", *[n for n, _ in dims]).agg(
        F.sum("lineitem_unblendedcost").alias("UnblendedCost"),
        F.sum("lineitem_blendedcost").alias("BlendedCost"),
        F.sum("list_price").alias("ListPrice"),
        F.sum("effective_cost").alias("EffectiveCost"),
    )
    return out.orderBy(*_nulls_last("yearmonth", dims[0][0]))


def monthly_by_coverage(items: DataFrame, year_prefix: str, tenants) -> DataFrame:
    """Monthly cost by five-way coverage type over the exact instance operations.

    Operations are matched exactly, so suffixed codes such as Spot's
    ``RunInstances:SV001`` are not counted here (see ``spot_operation_codes``).
    """
    rows = compute_rows_of_year(items, year_prefix, tenants).where(P.is_instance_operation())
    return _monthly(rows, [("coverage_type", coverage_monthly())])


def monthly_by_usage_type_and_family(items: DataFrame, year_prefix: str, tenants) -> DataFrame:
    """Monthly instance cost by usage type and the family cut from it (one family spans several usage types)."""
    rows = compute_rows_of_year(items, year_prefix, tenants).where(P.is_instance_usage())
    return _monthly(rows, [("lineitem_usagetype", F.col("lineitem_usagetype")), ("instance_family", instance_family())])


def monthly_by_instance_type(items: DataFrame, year_prefix: str, tenants) -> DataFrame:
    """Monthly instance cost by the instance type cut from the usage type (regions merge)."""
    rows = compute_rows_of_year(items, year_prefix, tenants).where(P.is_instance_usage())
    return _monthly(rows, [("instance_type", instance_type())])


def monthly_by_os_group(items: DataFrame, year_prefix: str, tenants) -> DataFrame:
    """Monthly instance cost by operating-system group."""
    rows = compute_rows_of_year(items, year_prefix, tenants).where(P.is_instance_usage())
    return _monthly(rows, [("os_group", os_group())])


# ---------------------------------------------------------------- daily


def _daily(rows: DataFrame, dim: str, expr: Column) -> DataFrame:
    keyed = rows.select(
        "modelid",
        usage_day().alias("usage_day"),
        expr.alias(dim),
        "lineitem_blendedcost",
        "lineitem_unblendedcost",
    )
    out = keyed.groupBy("modelid", "usage_day", dim).agg(
        F.sum("lineitem_blendedcost").alias("total_blended_cost"),
        F.sum("lineitem_unblendedcost").alias("total_unblended_cost"),
    )
    return out.orderBy(*_nulls_last("modelid", "usage_day"))


def daily_by_coverage(dataset: DataFrame, year_prefix: str, tenants=None) -> DataFrame:
    """Daily compute cost by eight-way dashboard coverage type."""
    return _daily(compute_rows_of_year(dataset, year_prefix, tenants), "ec2_coverage_type", coverage_dashboard())


def daily_by_instance_type(dataset: DataFrame, year_prefix: str, tenants=None) -> DataFrame:
    """Daily compute cost by the product's instance type; NULL types are left out, '' is a group."""
    rows = compute_rows_of_year(dataset, year_prefix, tenants).where(F.col("product_instancetype").isNotNull())
    return _daily(rows, "product_instancetype", F.col("product_instancetype"))


def daily_by_zone(dataset: DataFrame, year_prefix: str, tenants=None) -> DataFrame:
    """Daily compute cost by availability zone, for rows with a zone and an instance type."""
    rows = compute_rows_of_year(dataset, year_prefix, tenants).where(
        F.col("lineitem_availabilityzone").isNotNull() & F.col("product_instancetype").isNotNull()
    )
    return _daily(rows, "lineitem_availabilityzone", F.col("lineitem_availabilityzone"))


def daily_by_tenancy(dataset: DataFrame, year_prefix: str, tenants=None) -> DataFrame:
    """Daily compute cost by tenancy (Shared, Dedicated, Host), for rows with an instance type."""
    rows = compute_rows_of_year(dataset, year_prefix, tenants).where(
        P.has_tenancy() & F.col("product_instancetype").isNotNull()
    )
    return _daily(rows, "product_tenancy", F.col("product_tenancy"))


# ---------------------------------------------------------------- amortization

AMORTIZATION_KEYS = [
    "bill_billingentity",
    "bill_payeraccountid",
    "lineitem_usageaccountid",
    "lineitem_usagedate",
    "Service",
    "product_instancetype",
    "product_instancefamily",
    "case_purchase_option",
    "RI_CoverageType",
    "SP_CoverageType",
]


def amortization(items: DataFrame, month: str, tenants) -> DataFrame:
    """Amortized compute cost, true-up and upfront fees of one billing month.

    The true-up is the difference of two sums, not the sum of differences, so
    a row whose amortized cost is NULL still counts in the billed total.
    Every billing entity counts; the tenant is a filter, not a key.
    """
    rows = tenant_scope.restrict(
        items.where(P.in_month(month) & P.is_compute_charge() & P.is_customer_cost()), tenants
    )
    keyed = rows.select(
        "bill_billingentity",
        "bill_payeraccountid",
        "lineitem_usageaccountid",
        usage_day().alias("lineitem_usagedate"),
        service().alias("Service"),
        "product_instancetype",
        "product_instancefamily",
        purchase_option().alias("case_purchase_option"),
        ri_offering_label().alias("RI_CoverageType"),
        sp_offering_label().alias("SP_CoverageType"),
        "lineitem_usageamount",
        "lineitem_unblendedcost",
        amortized_cost().alias("amortized"),
        upfront_fee().alias("upfront"),
    )
    out = keyed.groupBy(*AMORTIZATION_KEYS).agg(
        F.sum("lineitem_usageamount").alias("sum_line_item_usage_amount"),
        F.sum("lineitem_unblendedcost").alias("sum_line_item_unblended_cost"),
        F.sum("amortized").alias("amortized_cost"),
        F.sum("upfront").alias("ri_sp_upfront_fees"),
    )
    out = out.select(
        *AMORTIZATION_KEYS,
        "sum_line_item_usage_amount",
        "sum_line_item_unblended_cost",
        "amortized_cost",
        (F.col("sum_line_item_unblended_cost") - F.col("amortized_cost")).alias("ri_sp_trueup"),
        "ri_sp_upfront_fees",
    )
    return out.orderBy(
        *_nulls_last(
            "bill_billingentity", "lineitem_usagedate", "bill_payeraccountid", "case_purchase_option",
            "product_instancefamily",
        ),
        F.col("sum_line_item_unblended_cost").desc_nulls_last(),
    )


# ---------------------------------------------------------------- discounts


def resolve_end_date(end: str | None, today: dt.date) -> dt.date:
    """An empty or missing end of a report range means today."""
    return dt.date.fromisoformat(end) if end else today


def daily_discounts(
    items: DataFrame,
    start: str,
    end: str | None,
    tenants,
    product: str | None,
    today: dt.date,
) -> DataFrame:
    """Daily list price, effective cost and discount per tenant and product code, exact to the cent.

    Reads line items as the daily rollup holds them: billed in their usage
    month, customer-borne, for the listed tenants and (unless ``product`` is
    empty) one product code. Pass ``items`` of enrolled tenants only, as the
    rollup does.
    """
    first, last = dt.date.fromisoformat(start), resolve_end_date(end, today)
    rows = periods.daily_scope(items, first, last).where(P.is_customer_cost())
    rows = P.where_all(rows, P.for_product(product))
    rows = tenant_scope.restrict(rows, tenants)
    out = (
        rows.withColumn("date", usage_day())
        .groupBy("modelid", "date", "lineitem_productcode")
        .agg(
            rounded_sum("list_price").alias("list_price"),
            rounded_sum("effective_cost").alias("effective_cost"),
            rounded_sum("savings").alias("discount"),
        )
    )
    return out.orderBy(F.col("date").asc_nulls_last())


def monthly_discounts(summary: DataFrame, months: str, tenants: str, programme: str) -> DataFrame:
    """Monthly list price, effective cost and discount of one programme from the stored monthly summary."""
    month_list = tenant_scope.split_list(months)
    rows = summary.where(
        F.col("yearmonth").isin(month_list) & P.is_customer_cost() & P.in_programme(programme)
    )
    rows = tenant_scope.keep_listed(rows, tenants)
    out = rows.groupBy("modelid", "yearmonth", "lineitem_productcode", "product_operatingsystem").agg(
        rounded_sum("sum_list_price").alias("list_price"),
        rounded_sum("sum_effective_cost").alias("effective_cost"),
        rounded_sum("sum_savings").alias("discount"),
    )
    out = out.select(
        "modelid",
        "yearmonth",
        "lineitem_productcode",
        "product_operatingsystem",
        billing_year().alias("Year"),
        billing_month().alias("Month"),
        "list_price",
        "effective_cost",
        "discount",
    )
    return out.orderBy(F.col("yearmonth").asc_nulls_last())


# ---------------------------------------------------------------- coverage rate

# Charge types of compute usage hours (fees, taxes and negations are not usage).
USAGE_CHARGES = ("Usage", "DiscountedUsage", "SavingsPlanCoveredUsage")


def commitment_coverage(items: DataFrame, year_prefix: str, tenants) -> DataFrame:
    """Share of instance usage, at public on-demand prices, covered by reservations and savings plans.

    Storage, data transfer and other usage that no commitment can cover is left out.

    Per tenant and billing month of a year: the on-demand-equivalent cost of
    usage covered by a reservation (``DiscountedUsage``), by a savings plan
    (``SavingsPlanCoveredUsage``), run as Spot, and run on demand, plus the
    covered share. A month without priced usage has a NULL rate.
    """
    rows = compute_rows_of_year(items, year_prefix, tenants).where(
        F.col("lineitem_lineitemtype").isin(*USAGE_CHARGES) & P.is_instance_usage()
    )
    charge, usage = F.col("lineitem_lineitemtype"), F.col("lineitem_usagetype")
    price = F.col("pricing_publicondemandcost")
    bucket = (
        F.when(charge == "DiscountedUsage", "reserved")
        .when(charge == "SavingsPlanCoveredUsage", "savings_plan")
        .when(usage.contains("SpotUsage"), "spot")
        .otherwise("on_demand")
    )
    keyed = rows.select("modelid", "yearmonth", bucket.alias("bucket"), price.alias("price"))
    out = keyed.groupBy("modelid", "yearmonth").agg(
        *[
            F.coalesce(F.sum(F.when(F.col("bucket") == b, F.col("price"))), F.lit(0.0)).alias(f"{b}_cost")
            for b in ("reserved", "savings_plan", "spot", "on_demand")
        ]
    )
    total = F.col("reserved_cost") + F.col("savings_plan_cost") + F.col("spot_cost") + F.col("on_demand_cost")
    covered = F.col("reserved_cost") + F.col("savings_plan_cost")
    return out.withColumn("coverage_rate", F.when(total != 0, covered / total)).orderBy(
        *_nulls_last("modelid", "yearmonth")
    )


def daily_discounts_from_rollup(
    daily_wide: DataFrame,
    start: str,
    end: str | None,
    tenants,
    product: str | None,
    today: dt.date,
) -> DataFrame:
    """``daily_discounts`` over the resource-level daily rollup table instead of raw line items.

    The rollup is partitioned by month, day and tenant, so the range and
    tenant filters prune whole partitions and the sums read pre-aggregated
    rows. It holds enrolled tenants only, billed in their usage month.
    """
    first, last = dt.date.fromisoformat(start), resolve_end_date(end, today)
    rows = daily_wide.where(
        F.col("lineitem_usagedate").between(F.lit(first), F.lit(last))
        & F.col("yearmonth").isin(periods.months_between(first, last))
        & P.is_customer_cost()
    )
    rows = tenant_scope.restrict(P.where_all(rows, P.for_product(product)), tenants)
    out = rows.groupBy("modelid", F.col("lineitem_usagedate").alias("date"), "lineitem_productcode").agg(
        rounded_sum("sum_list_price").alias("list_price"),
        rounded_sum("sum_effective_cost").alias("effective_cost"),
        rounded_sum("sum_savings").alias("discount"),
    )
    return out.orderBy(F.col("date").asc_nulls_last())


# ---------------------------------------------------------------- utilization


def commitment_utilization(items: DataFrame, year_prefix: str, tenants) -> DataFrame:
    """How much of each reservation and savings plan was used, per tenant, billing month and commitment id.

    Used cost is the effective cost of the usage a commitment covered
    (``DiscountedUsage`` for reservations, ``SavingsPlanCoveredUsage`` for
    savings plans). Unused cost is what the commitment's fee rows report as
    not used: unused amortized upfront plus unused recurring fee on ``RIFee``
    rows, total commitment minus used commitment on
    ``SavingsPlanRecurringFee`` rows. Sums skip NULL amounts; utilization is
    used / (used + unused), NULL when both are zero or missing. A row with
    both ids counts for its savings plan, as in the purchase-option label.
    """
    charge = F.col("lineitem_lineitemtype")
    sp, ri = P.has_savings_plan(), P.has_reservation()
    kind = F.when(sp, "SavingsPlan").when(ri, "Reserved")
    commitment = F.when(sp, F.col("savingsplan_savingsplanarn")).when(ri, F.col("reservation_reservationarn"))
    used = (
        F.when(sp & (charge == "SavingsPlanCoveredUsage"), F.col("savingsplan_savingsplaneffectivecost"))
        .when(~sp & ri & (charge == "DiscountedUsage"), F.col("reservation_effectivecost"))
    )
    unused_ri = F.coalesce(F.col("reservation_unusedamortizedupfrontfeeforbillingperiod"), F.lit(0.0)) + F.coalesce(
        F.col("reservation_unusedrecurringfee"), F.lit(0.0)
    )
    unused_sp = F.col("savingsplan_totalcommitmenttodate") - F.col("savingsplan_usedcommitment")
    unused = F.when(sp & (charge == "SavingsPlanRecurringFee"), unused_sp).when(
        ~sp & ri & (charge == "RIFee"), unused_ri
    )
    rows = tenant_scope.restrict(items.where(P.in_period(year_prefix) & (sp | ri)), tenants)
    keyed = rows.select(
        "modelid",
        "yearmonth",
        kind.alias("commitment_type"),
        commitment.alias("commitment_id"),
        used.alias("used"),
        unused.alias("unused"),
    )
    out = keyed.groupBy("modelid", "yearmonth", "commitment_type", "commitment_id").agg(
        F.coalesce(F.sum("used"), F.lit(0.0)).alias("used_cost"),
        F.coalesce(F.sum("unused"), F.lit(0.0)).alias("unused_cost"),
    )
    total = F.col("used_cost") + F.col("unused_cost")
    return out.withColumn("utilization", F.when(total != 0, F.col("used_cost") / total)).orderBy(
        *_nulls_last("modelid", "yearmonth", "commitment_type", "commitment_id")
    )
