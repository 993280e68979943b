"""Job entry points: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the tables as ``<name>.parquet``. Every job reads the whole
tables it needs and applies the standard parameters below; the library
functions they call take those parameters as arguments for other uses.
Jobs that maintain tables lay the stored snapshot out as a partitioned table
in the session's work folder, run the maintenance on it and return the
table's rows afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudtally import schemas, session
from cloudtally.functions.predicates import is_compute_product
from cloudtally.operators import extracts, rollups
from cloudtally.operators.tenants import keep_listed, keep_registered
from cloudtally.plans import commitments, dashboard, explore, labels, nightly, quality, refresh, reports, restatements, spending, statements, trends, usage, windows
from cloudtally.sources import catalog, registry, tables
from cloudtally.streaming import coverage_upsert, spend

# Standard parameters of the jobs.
YEAR = "2025"
TENANTS = ["mh0000000001", "mh0000000003", "m00000000005"]
PROBE_MONTH = "202501"
MONTH = "202504"
DAY = dt.date(2025, 5, 14)
TODAY = dt.date(2025, 6, 10)
MONTHLY_COMPUTE_TENANTS = "mh0000000001,mh0000000003, m00000000005,,mh0000000001"
SUMMARY_APPEND_TENANTS = "mh0000000001,mh0000000002, m00000000005"
DISCOUNT_MONTHS = "202501,202502,202503"
DISCOUNT_TENANTS = "mh0000000001,mh0000000002,m00000000005"
PROGRAMME = "PARTNER"
DISCOUNT_START, DISCOUNT_END, DISCOUNT_PRODUCT = "2025-05-01", "2025-05-31", "AmazonEC2"
RECONCILE_START, RECONCILE_END = dt.date(2025, 5, 1), dt.date(2025, 5, 31)
SIMULATION_FIRST, SIMULATION_LAST = dt.date(2024, 12, 1), dt.date(2025, 6, 30)
FIRST_DELIVERY_BATCH = dt.date(2025, 2, 1)
TERM_FIRST, TERM_LAST = "202412", "202506"
DASHBOARD_FILTERS = {"zones": ["us-east-1a", "us-west-2b"], "coverage": ["On Demand", "Spot"], "tenancies": ["Shared"]}


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.line_items(spark, data_dir)


def _enrolled(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.enrolled_ids(tables.tenant_registry(spark, data_dir))


def _dashboard_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.compute_rows_of_year(_items(spark, data_dir), YEAR, TENANTS)


# ---------------------------------------------------------------- labels


def label_coverage_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line item with its five-way monthly coverage type (Spot, Reserved, SavingsPlan, OnDemand, Other)."""
    return labels.coverage_monthly(_items(spark, data_dir))


def label_coverage_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line item with its eight-way dashboard coverage type; a commitment id wins over the charge type."""
    return labels.coverage_dashboard(_items(spark, data_dir))


def label_coverage_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line item with the curated coverage type stored in the daily table; default NA."""
    return labels.coverage_curated(_items(spark, data_dir))


def label_coverage_spot_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line item with the spot-first coverage type: Spot before commitments, default Other."""
    return labels.coverage_spot_first(_items(spark, data_dir))


def label_purchase_option(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line item with its purchase option: SavingsPlan, Reserved, Spot or OnDemand."""
    return labels.purchase_option(_items(spark, data_dir))


def label_os_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line item's operating system in five groups and in the six-group detailed variant."""
    return labels.os_groups(_items(spark, data_dir))


def derive_instance_type_and_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instance type and family cut from every usage type, plus the spot-aware instance type."""
    return labels.instance_type_and_family(_items(spark, data_dir))


def label_service_and_offering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line item's service name and reservation and savings-plan offering labels."""
    return labels.service_and_offering(_items(spark, data_dir))


def amortize_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line item's amortized cost (its share of commitment cost) and upfront commitment fee."""
    return labels.amortize(_items(spark, data_dir))


def usage_calendar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line item's usage day, the Sunday ending its week, and its billing year and month."""
    return labels.calendar_fields(_items(spark, data_dir))


# ---------------------------------------------------------------- reports


def monthly_cost_by_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly compute cost per tenant by five-way coverage type, for exact instance operations."""
    return reports.monthly_by_coverage(_items(spark, data_dir), YEAR, TENANTS)


def monthly_cost_by_usage_type_and_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly instance cost per tenant by usage type and the family cut from it."""
    return reports.monthly_by_usage_type_and_family(_items(spark, data_dir), YEAR, TENANTS)


def monthly_cost_by_instance_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly instance cost per tenant by the instance type cut from the usage type."""
    return reports.monthly_by_instance_type(_items(spark, data_dir), YEAR, TENANTS)


def monthly_cost_by_os_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly instance cost per tenant by operating-system group."""
    return reports.monthly_by_os_group(_items(spark, data_dir), YEAR, TENANTS)


def daily_cost_by_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily compute cost per tenant by dashboard coverage type."""
    return reports.daily_by_coverage(_items(spark, data_dir), YEAR, TENANTS)


def daily_cost_by_instance_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily compute cost per tenant by the product's instance type."""
    return reports.daily_by_instance_type(_items(spark, data_dir), YEAR, TENANTS)


def daily_cost_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily compute cost per tenant by availability zone."""
    return reports.daily_by_zone(_items(spark, data_dir), YEAR, TENANTS)


def daily_cost_by_tenancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily compute cost per tenant by tenancy (Shared, Dedicated, Host)."""
    return reports.daily_by_tenancy(_items(spark, data_dir), YEAR, TENANTS)


def amortization_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amortized compute cost, true-up and upfront fees of one month, by account, day and purchase option."""
    return reports.amortization(_items(spark, data_dir), MONTH, TENANTS)


def daily_discount_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily list price, effective cost and discount per tenant and product, exact to the cent."""
    return reports.daily_discounts(
        keep_registered(_items(spark, data_dir), _enrolled(spark, data_dir)), DISCOUNT_START, DISCOUNT_END, TENANTS, DISCOUNT_PRODUCT, TODAY
    )


def daily_discount_report_from_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily discount report read from a resource-level daily table, built for the report's tenants and range."""
    items, enrolled = keep_listed(_items(spark, data_dir), TENANTS), _enrolled(spark, data_dir)
    table = _new_table(spark, "daily_wide")
    refresh.refresh_days(
        spark, table, lambda a, b: rollups.daily_wide(items, enrolled, a, b), DISCOUNT_START, DISCOUNT_END, TODAY
    )
    return reports.daily_discounts_from_rollup(
        spark.table(table), DISCOUNT_START, DISCOUNT_END, TENANTS, DISCOUNT_PRODUCT, TODAY
    )


def monthly_discount_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly list price, effective cost and discount of one programme, from the stored monthly summary."""
    summary = tables.stored_monthly_summary(spark, data_dir)
    return reports.monthly_discounts(summary, DISCOUNT_MONTHS, DISCOUNT_TENANTS, PROGRAMME)


# ---------------------------------------------------------------- rollups


def daily_coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One day's daily coverage rollup for enrolled tenants (customer-borne compute cost)."""
    return rollups.daily_coverage(_items(spark, data_dir), _enrolled(spark, data_dir), DAY, DAY)


def daily_wide_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One day's resource-level daily rollup for enrolled tenants (customer-borne cost, all products)."""
    return rollups.daily_wide(_items(spark, data_dir), _enrolled(spark, data_dir), DAY, DAY)


def cost_history_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One billing month's daily cost history for enrolled tenants, with week end dates."""
    return rollups.cost_history(_items(spark, data_dir), _enrolled(spark, data_dir), [MONTH])


def monthly_summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One billing month's summary by account, charge, cost bearer and operating system for enrolled tenants."""
    return rollups.monthly_summary(_items(spark, data_dir), _enrolled(spark, data_dir), [MONTH])


# ---------------------------------------------------------------- dashboard


def cost_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly compute cost per tenant for the dashboard."""
    return dashboard.cost_over_time(_dashboard_rows(spark, data_dir), "week")


def filtered_compute_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily compute cost per tenant after the dashboard's zone, coverage and tenancy filters."""
    return dashboard.filtered_daily_costs(_dashboard_rows(spark, data_dir), **DASHBOARD_FILTERS)


def cost_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost per tenant, payer account and usage account."""
    return dashboard.cost_by_account(_dashboard_rows(spark, data_dir))


def cost_by_reservation_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost per tenant by payment model: upfront option, Spot, On Demand or Other."""
    return dashboard.cost_by_reservation_type(_dashboard_rows(spark, data_dir))


def cost_by_vpc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost per tenant and VPC tag."""
    return dashboard.cost_by_vpc(_dashboard_rows(spark, data_dir))


def cost_by_region_and_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost per tenant, region and availability zone."""
    return dashboard.cost_by_region_and_zone(_dashboard_rows(spark, data_dir))


def cost_by_instance_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute instance cost per tenant and instance family."""
    return dashboard.cost_by_instance_family(_dashboard_rows(spark, data_dir))


def cost_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form stacked-chart data: compute cost per tenant, usage day and coverage type."""
    return dashboard.cost_matrix(_dashboard_rows(spark, data_dir), "day", "coverage")


def dashboard_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data for every stacked cost chart: daily, weekly and monthly, per billing account, for all tenants."""
    return dashboard.breakdowns(_items(spark, data_dir).where(is_compute_product()))


# ---------------------------------------------------------------- spending


def team_chargeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cost per team, with each tenant's untagged cost spread over its teams."""
    return spending.team_chargeback(_items(spark, data_dir))


def daily_cost_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a tenant's cost for a service jumps far above its previous four weeks."""
    return spending.cost_anomalies(_items(spark, data_dir))


def commitment_term_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committed and used cost in every month of each commitment's term, idle months included."""
    purchases = tables.commitment_purchases(spark, data_dir)
    return spending.commitment_terms(purchases, _items(spark, data_dir), TERM_FIRST, TERM_LAST)


def month_close_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tenant's statement as known when the month closed, later changes booked as adjustments."""
    return statements.month_close_statements(_items(spark, data_dir))


def savings_plan_simulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost and savings of savings plans of ten sizes on past on-demand usage, per tenant and shared by all."""
    return commitments.simulate_savings_plans(_items(spark, data_dir), SIMULATION_FIRST, SIMULATION_LAST)


def unused_commitment_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-demand usage that idle reservations of the same tenant could have covered, and its cost."""
    return commitments.unused_commitment_matches(_items(spark, data_dir))


def spot_savings_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past on-demand instance usage at the Spot prices paid at the time, per tenant, region and instance type."""
    return commitments.estimate_spot_savings(_items(spark, data_dir))


def resource_run_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken periods in which each instance ran, and the pauses between them."""
    return usage.resource_run_periods(_items(spark, data_dir))


def cost_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The few accounts, services and regions behind each tenant's month-to-month cost change."""
    return trends.cost_change_drivers(_items(spark, data_dir))


def unit_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which the unit price of a usage type changed for good."""
    return trends.unit_price_changes(_items(spark, data_dir))


def month_end_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected cost per tenant and service at the end of the running month, with the error of past forecasts."""
    return trends.month_end_forecast(_items(spark, data_dir), TODAY)


# ---------------------------------------------------------------- exploration


def distinct_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct operations of compute charges over all periods."""
    return explore.distinct_operations(_items(spark, data_dir))


def distinct_charge_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct charge types of compute charges over all periods."""
    return explore.distinct_charge_types(_items(spark, data_dir))


def distinct_usage_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct compute usage types of the year that mention Usage."""
    return explore.distinct_usage_types(_items(spark, data_dir), YEAR)


def distinct_operating_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct operating systems of compute instance usage in the year."""
    return explore.distinct_operating_systems(_items(spark, data_dir), YEAR)


def probe_spot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 100 sample compute rows of a month whose usage type mentions Spot."""
    return explore.probe_spot(_items(spark, data_dir), PROBE_MONTH)


def probe_on_demand_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 100 sample compute rows of a month that look like on-demand usage."""
    return explore.probe_on_demand(_items(spark, data_dir), PROBE_MONTH)


def probe_standard_ri_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 100 sample compute rows of a month covered by standard reservations."""
    return explore.probe_standard_ri(_items(spark, data_dir), PROBE_MONTH)


def probe_convertible_ri_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 100 sample compute rows of a month covered by convertible reservations."""
    return explore.probe_convertible_ri(_items(spark, data_dir), PROBE_MONTH)


def probe_compute_plan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 100 sample compute rows of a month tied to compute savings plans."""
    return explore.probe_compute_plan(_items(spark, data_dir), PROBE_MONTH)


def spot_operation_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operation codes of Spot usage with row counts and cost, to see what exact-operation filters miss."""
    return explore.spot_operation_codes(_items(spark, data_dir))


# ---------------------------------------------------------------- registry


def enrolled_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrolled tenant ids of the relational registry, one per registration, as loads receive them."""
    return registry.enrolled_tenants(tables.tenant_registry(spark, data_dir))


def registry_all_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """All text tenant ids of the key-value registry export, with their count."""
    return registry.kv_all_tenants(tables.registry_items(spark, data_dir))


def registry_enrolled_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrolled text tenant ids of the key-value registry export, with their count."""
    return registry.kv_enrolled_tenants(tables.registry_items(spark, data_dir))


def registry_migration_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenants that loads would lose or gain by switching to the key-value registry."""
    return registry.migration_differences(
        tables.tenant_registry(spark, data_dir), tables.registry_items(spark, data_dir), _items(spark, data_dir)
    )


def registry_peek(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw item of the key-value registry export, to check that it can be read."""
    return registry.peek(tables.registry_items(spark, data_dir))


# ---------------------------------------------------------------- quality


def late_billed_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and cost of line items billed in another month than their usage, per tenant and month pair."""
    return quality.late_billed(_items(spark, data_dir))


def reconcile_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenant-days of May 2025 where the stored daily coverage and a fresh rebuild disagree."""
    rebuilt = rollups.daily_coverage_rows(_items(spark, data_dir), _enrolled(spark, data_dir), RECONCILE_START, RECONCILE_END)
    stored = tables.stored_daily_coverage(spark, data_dir)
    return quality.reconcile_daily(stored, rebuilt, RECONCILE_START, RECONCILE_END)


def daily_coverage_refresh_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and cost that a refresh of the default window adds to, removes from and changes in the daily coverage table."""
    first, last = windows.day_window(None, None, TODAY)
    refreshed = rollups.daily_coverage(_items(spark, data_dir), _enrolled(spark, data_dir), first, last)
    return quality.refresh_changes(tables.stored_daily_coverage(spark, data_dir), refreshed, first, last)


def approx_distinct_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct resources per tenant and billing month."""
    return quality.approx_distinct_resources(_items(spark, data_dir))


def restated_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-delivered and restated line-item ids per tenant and billing month, with the cost change."""
    return quality.restated_line_items(_items(spark, data_dir))


def current_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tenant, billing month and line-item id: its latest delivery, so restated and repeated rows count once."""
    return quality.current_line_items(_items(spark, data_dir))


def commitment_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Used and unused cost and utilization of each reservation and savings plan, per tenant and month."""
    return reports.commitment_utilization(_items(spark, data_dir), YEAR, TENANTS)


def commitment_coverage_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of compute usage covered by reservations and savings plans, per tenant and month."""
    return reports.commitment_coverage(_items(spark, data_dir), YEAR, TENANTS)


# ---------------------------------------------------------------- tables


def _new_table(spark: SparkSession, kind: str, seed: DataFrame | None = None, by_tenant: bool = True) -> str:
    """A job-owned table of one kind in the work folder, optionally seeded with a stored snapshot.

    Without ``by_tenant`` a period is one folder for all tenants. Jobs that
    handle whole periods then work on as many folders as there are periods,
    however many tenants there are.
    """
    schema, parts = catalog.TABLE_KINDS[kind]
    if not by_tenant:
        parts = [p for p in parts if p != catalog.TENANT]
    name = session.unique_name(kind)
    catalog.create_table(spark, name, schema, parts, session.scratch_path(spark, "tables", name))
    if seed is not None:
        catalog.append(spark, seed, name)
    return name


def create_rollup_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare the four rollup tables in the work folder and load the stored daily and monthly snapshots.

    Returns one row per table: kind, name, location, partition columns and the
    number of rows the table holds, counted by Spark over the table.
    """
    kinds = ("daily_coverage", "cost_history", "monthly_summary", "monthly_compute")
    locations = {k: session.scratch_path(spark, "tables", k) for k in kinds}
    names = catalog.create_rollup_tables(spark, locations, prefix=session.unique_name("rollup") + "_")
    catalog.append(spark, tables.stored_daily_coverage(spark, data_dir), names["daily_coverage"])
    catalog.append(spark, tables.stored_monthly_summary(spark, data_dir), names["monthly_summary"])
    summaries = [
        spark.table(names[k]).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(k).alias("kind"),
            F.lit(names[k]).alias("table_name"),
            F.lit(locations[k]).alias("location"),
            F.lit(",".join(catalog.TABLE_KINDS[k][1])).alias("partition_columns"),
            "row_count",
        )
        for k in kinds
    ]
    out = summaries[0]
    for more in summaries[1:]:
        out = out.unionByName(more)
    return out


def build_dashboard_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the compute dashboard dataset, partitioned by month and tenant."""
    name = session.unique_name("dashboard_dataset")
    rows = extracts.dashboard_rows(_items(spark, data_dir), YEAR, TENANTS)
    (
        rows.hint("rebalance", "yearmonth", "modelid")
        .write.partitionBy("yearmonth", "modelid")
        .option("compression", "snappy")
        .format("parquet")
        .saveAsTable(name, path=session.scratch_path(spark, "tables", name))
    )
    return spark.table(name).select(*schemas.DASHBOARD_COLUMNS)


def build_compute_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the compute extract with amortization inputs, partitioned by month and tenant."""
    name = session.unique_name("compute_extract")
    rows = extracts.compute_extract_rows(_items(spark, data_dir))
    (
        rows.hint("rebalance", "yearmonth", "modelid")
        .write.partitionBy("yearmonth", "modelid")
        .option("compression", "snappy")
        .format("parquet")
        .saveAsTable(name, path=session.scratch_path(spark, "tables", name))
    )
    return spark.table(name).select(*schemas.COMPUTE_EXTRACT_COLUMNS)


def monthly_compute_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one billing month of compute rows for a comma-separated tenant list to a new table."""
    table = _new_table(spark, "monthly_compute")
    catalog.append(spark, extracts.monthly_compute_rows(_items(spark, data_dir), [MONTH], MONTHLY_COMPUTE_TENANTS), table)
    return spark.table(table)


def refresh_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the default 16-day window of the stored daily coverage table for enrolled tenants."""
    items, enrolled = _items(spark, data_dir), _enrolled(spark, data_dir)
    table = _new_table(spark, "daily_coverage", tables.stored_daily_coverage(spark, data_dir))
    refresh.refresh_days(spark, table, lambda a, b: rollups.daily_coverage(items, enrolled, a, b), today=TODAY)
    return spark.table(table)


def refresh_daily_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the default 16-day window of a resource-level daily table; returns the window's rows."""
    items, enrolled = _items(spark, data_dir), _enrolled(spark, data_dir)
    table = _new_table(spark, "daily_wide")
    first, last = refresh.refresh_days(spark, table, lambda a, b: rollups.daily_wide(items, enrolled, a, b), today=TODAY)
    return spark.table(table).where(F.col("lineitem_usagedate").between(F.lit(first), F.lit(last)))


def refresh_cost_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the default month window of a daily cost history table; returns the window's rows."""
    items, enrolled = _items(spark, data_dir), _enrolled(spark, data_dir)
    table = _new_table(spark, "cost_history")
    months = refresh.refresh_months(spark, table, lambda m: rollups.cost_history(items, enrolled, m), today=TODAY)
    return spark.table(table).where(F.col("yearmonth").isin(months))


def refresh_monthly_compute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the default month window of a monthly compute table for enrolled tenants."""
    items, enrolled = _items(spark, data_dir), _enrolled(spark, data_dir)
    table = _new_table(spark, "monthly_compute")
    months = refresh.refresh_months(spark, table, lambda m: extracts.monthly_compute_rows(items, m, enrolled), today=TODAY)
    return spark.table(table).where(F.col("yearmonth").isin(months))


def refresh_monthly_compute_kv_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the default month window of a monthly compute table for tenants of the key-value export."""
    items = _items(spark, data_dir)
    enrolled = registry.kv_enrolled_ids(tables.registry_items(spark, data_dir))
    table = _new_table(spark, "monthly_compute")
    months = refresh.refresh_months(spark, table, lambda m: extracts.monthly_compute_rows(items, m, enrolled), today=TODAY)
    return spark.table(table).where(F.col("yearmonth").isin(months))


def refresh_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the default month window of the stored monthly summary for enrolled tenants."""
    items, enrolled = _items(spark, data_dir), _enrolled(spark, data_dir)
    table = _new_table(spark, "monthly_summary", tables.stored_monthly_summary(spark, data_dir))
    refresh.refresh_months(spark, table, lambda m: rollups.monthly_summary(items, enrolled, m), today=TODAY)
    return spark.table(table)


def nightly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all five rollup tables for their default windows and report what each period holds."""
    stored = {"daily_coverage": tables.stored_daily_coverage, "monthly_summary": tables.stored_monthly_summary}
    kinds = [*nightly.DAILY, *nightly.MONTHLY]
    targets = {k: _new_table(spark, k, stored[k](spark, data_dir) if k in stored else None) for k in kinds}
    return nightly.nightly_load(_items(spark, data_dir), _enrolled(spark, data_dir), targets, TODAY)


def apply_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a cost rollup per tenant, product and day right by booking each day's deliveries as they arrived."""
    store = session.scratch_path(spark, "tables", "delivered_costs")
    return restatements.follow_deliveries(spark, store, _items(spark, data_dir), FIRST_DELIVERY_BATCH)


def append_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the default 16-day window into the stored daily coverage table without clearing it."""
    items, enrolled = _items(spark, data_dir), _enrolled(spark, data_dir)
    table = _new_table(spark, "daily_coverage", tables.stored_daily_coverage(spark, data_dir), by_tenant=False)
    refresh.append_days(spark, table, lambda a, b: rollups.daily_coverage(items, enrolled, a, b), today=TODAY)
    return spark.table(table).select(*schemas.DAILY_COVERAGE.fieldNames())


def append_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert one month of the monthly summary for a tenant list into the stored summary without clearing it."""
    items = _items(spark, data_dir)
    table = _new_table(spark, "monthly_summary", tables.stored_monthly_summary(spark, data_dir), by_tenant=False)
    catalog.append(spark, rollups.monthly_summary(items, SUMMARY_APPEND_TENANTS, [MONTH]), table)
    return spark.table(table).select(*schemas.MONTHLY_SUMMARY.fieldNames())


def purge_daily_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the default 16-day window from the stored daily coverage table, for all tenants."""
    table = _new_table(spark, "daily_coverage", tables.stored_daily_coverage(spark, data_dir), by_tenant=False)
    refresh.purge_days(spark, table, today=TODAY)
    return spark.table(table).select(*schemas.DAILY_COVERAGE.fieldNames())


def purge_monthly_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the default month window from the stored monthly summary, for all tenants."""
    table = _new_table(spark, "monthly_summary", tables.stored_monthly_summary(spark, data_dir), by_tenant=False)
    refresh.purge_months(spark, table, today=TODAY)
    return spark.table(table).select(*schemas.MONTHLY_SUMMARY.fieldNames())


# ---------------------------------------------------------------- streaming


def _stream_source(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Folder and file pattern of the line-item files: the table's own folder, or its single file in ``data_dir``."""
    path = tables.table_path(data_dir, tables.LINE_ITEMS)
    if session.is_dir(spark, path):
        return path, "*.parquet"
    return data_dir, f"{tables.LINE_ITEMS}*.parquet"


def stream_daily_tenant_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the line-item files of the folder into running daily spend per tenant."""
    return spend.run_to_completion(spark, *_stream_source(spark, data_dir))


def stream_daily_coverage_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the line-item files of the folder into a daily coverage table kept equal to the rollup."""
    source, pattern = _stream_source(spark, data_dir)
    return coverage_upsert.run_to_completion(spark, source, _enrolled(spark, data_dir), pattern)
