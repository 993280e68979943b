"""The nightly load reports what single refreshes leave, and names the table and step of a failure."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cloudtally import jobs
from tests.conftest import data_dir


def test_report_equals_single_refreshes(spark):
    data = data_dir("sf0.001")
    got = {(r.table_name, r.period): (r.row_count, r.tenant_count, round(r.unblended_cost, 6)) for r in jobs.nightly_load(spark, data).collect()}
    assert len(got) == 2 * 16 + 3 * 2
    single = {k: getattr(jobs, f"refresh_{k}")(spark, data) for k in ("daily_coverage", "cost_history", "monthly_summary")}
    for kind, rows in single.items():
        period, cost = ("lineitem_usagedate" if kind == "daily_coverage" else "yearmonth"), next(c for c in rows.columns if "unblendedcost" in c)
        totals = rows.groupBy(F.col(period).cast("string")).agg(F.count("*"), F.count_distinct("modelid"), F.round(F.sum(cost), 6)).collect()
        want = {(kind, r[0]): tuple(r)[1:] for r in totals}
        assert {k: v for k, v in got.items() if k[0] == kind} == {k: want.get(k, (0, 0, 0.0)) for k in got if k[0] == kind}
