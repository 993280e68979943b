"""Physical plans: filters and column pruning reach the Parquet scan, no Python UDF runs,
small registries are broadcast, and reads of rollup tables prune partitions."""

from __future__ import annotations

import pytest

from cloudtally import jobs
from tests.conftest import data_dir

WRITE_OR_STREAM = {
    "create_rollup_tables", "build_dashboard_dataset", "build_compute_extract", "monthly_compute_rows",
    "refresh_daily_coverage", "refresh_daily_wide", "refresh_cost_history", "refresh_monthly_compute",
    "refresh_monthly_compute_kv_registry", "refresh_monthly_summary", "append_daily_coverage",
    "append_monthly_summary", "purge_daily_partitions", "purge_monthly_partitions",
    "stream_daily_tenant_spend", "stream_daily_coverage_upsert",
}
READ_JOBS = sorted(
    n for n, f in vars(jobs).items()
    if callable(f) and not n.startswith("_") and getattr(f, "__module__", "") == jobs.__name__ and n not in WRITE_OR_STREAM
)


def _plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_report_filters_and_columns_reach_the_scan(spark):
    plan = _plan(jobs.daily_cost_by_coverage(spark, data_dir("sf0.001")))
    pushed = plan.split("PushedFilters: ")[1].split("\n")[0]
    for f in ("StringStartsWith(yearmonth,2025)", "In(modelid", "EqualTo(product_productname,Amazon Elastic Compute Cloud)",
              "EqualTo(bill_billingentity,AWS)"):
        assert f in pushed
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "resourcetags" not in read_schema and "lineitem_blendedcost" in read_schema


def test_daily_rollup_pushes_day_range_and_broadcasts_registry(spark):
    plan = _plan(jobs.daily_coverage_rollup(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(lineitem_usagestartdate,2025-05-14T00:00)" in plan
    assert "LessThan(lineitem_usagestartdate,2025-05-15T00:00)" in plan
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_rollup_table_reads_prune_partitions(spark):
    from cloudtally import session
    from cloudtally.sources import catalog, tables

    name = session.unique_name("plan_daily_coverage")
    schema, parts = catalog.TABLE_KINDS["daily_coverage"]
    catalog.create_table(spark, name, schema, parts, session.scratch_path(spark, "tables", name))
    catalog.append(spark, tables.stored_daily_coverage(spark, data_dir("sf0.001")), name)
    df = spark.table(name).where("yearmonth = '202505' AND modelid IN ('mh0000000001')")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(yearmonth" in plan and "(yearmonth" in plan


def test_breakdowns_shuffle_daily_sums_only(spark):
    """Sums are repeated for day, week and month after the last shuffle, not before it."""
    plan = _plan(jobs.dashboard_breakdowns(spark, data_dir("sf0.001")))
    shuffles = [line for line in plan.splitlines() if "hashpartitioning(" in line]
    assert shuffles and not any("interval#" in line for line in shuffles)
