"""Reports that read a rollup table agree with the same report over line items."""

from __future__ import annotations

import datetime as dt

from cloudtally import jobs
from cloudtally.plans import reports
from cloudtally.sources import tables
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def test_reports_over_materialized_dataset_match_and_prune(spark):
    from cloudtally.plans import dashboard

    path = data_dir("sf0.01")
    dataset = jobs.build_dashboard_dataset(spark, path)
    items = tables.line_items(spark, path)
    pairs = [
        (reports.daily_by_coverage(dataset, jobs.YEAR, jobs.TENANTS), reports.daily_by_coverage(items, jobs.YEAR, jobs.TENANTS)),
        (reports.monthly_by_os_group(dataset, jobs.YEAR, jobs.TENANTS), reports.monthly_by_os_group(items, jobs.YEAR, jobs.TENANTS)),
        (dashboard.cost_by_vpc(reports.compute_rows_of_year(dataset, jobs.YEAR, jobs.TENANTS)), jobs.cost_by_vpc(spark, path)),
    ]
    for from_dataset, from_items in pairs:
        expected = [tuple(r) for r in from_items.collect()]
        assert expected
        assert_same_rows([tuple(r) for r in from_dataset.collect()], expected, "dataset")
    plan = pairs[0][0]._sc._jvm.PythonSQLUtils.explainString(pairs[0][0]._jdf.queryExecution(), "formatted")
    partition_filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "yearmonth" in partition_filters and "modelid" in partition_filters
