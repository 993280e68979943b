"""Per-row labels of every line item, for inspection and downstream joins.

Each plan is a narrow projection: one output row per input row, repeated rows
kept, identified by ``identity_lineitemid``, ``yearmonth`` and ``modelid``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cloudtally.functions import amortization, calendar, coverage, labels

ID_COLUMNS = ["identity_lineitemid", "yearmonth", "modelid"]


def coverage_monthly(items: DataFrame) -> DataFrame:
    return items.select(*ID_COLUMNS, coverage.coverage_monthly().alias("coverage_type"))


def coverage_dashboard(items: DataFrame) -> DataFrame:
    return items.select(*ID_COLUMNS, coverage.coverage_dashboard().alias("ec2_coverage_type"))


def coverage_curated(items: DataFrame) -> DataFrame:
    return items.select(*ID_COLUMNS, coverage.coverage_curated().alias("coverage_type"))


def coverage_spot_first(items: DataFrame) -> DataFrame:
    return items.select(*ID_COLUMNS, coverage.coverage_spot_first().alias("coverage_type"))


def purchase_option(items: DataFrame) -> DataFrame:
    return items.select(*ID_COLUMNS, labels.purchase_option().alias("case_purchase_option"))


def os_groups(items: DataFrame) -> DataFrame:
    return items.select(
        *ID_COLUMNS,
        "product_operatingsystem",
        labels.os_group().alias("os_group"),
        labels.os_group_detailed().alias("os_group_detailed"),
    )


def instance_type_and_family(items: DataFrame) -> DataFrame:
    return items.select(
        *ID_COLUMNS,
        "lineitem_usagetype",
        "product_instancetype",
        labels.instance_type().alias("instance_type"),
        labels.instance_family().alias("instance_family"),
        labels.spot_aware_instance_type().alias("spot_aware_instance_type"),
    )


def service_and_offering(items: DataFrame) -> DataFrame:
    return items.select(
        *ID_COLUMNS,
        labels.service().alias("Service"),
        labels.ri_offering_label().alias("RI_CoverageType"),
        labels.sp_offering_label().alias("SP_CoverageType"),
    )


def amortize(items: DataFrame) -> DataFrame:
    return items.select(
        *ID_COLUMNS,
        "lineitem_lineitemtype",
        "lineitem_unblendedcost",
        amortization.amortized_cost().alias("amortized_cost"),
        amortization.upfront_fee().alias("upfront_fee"),
    )


def calendar_fields(items: DataFrame) -> DataFrame:
    day = calendar.usage_day()
    return items.select(
        *ID_COLUMNS,
        "lineitem_usagestartdate",
        day.alias("lineitem_usagedate"),
        calendar.week_end(day).alias("week_end_date"),
        calendar.billing_year().alias("year"),
        calendar.billing_month().alias("month"),
    )
