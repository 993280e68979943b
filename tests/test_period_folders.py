"""Jobs that handle whole periods keep one folder per period, however many tenants there are.

Tenant ids and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from cloudtally import jobs, schemas
from tests.builders import line_items, registry

TENANTS = [f"t{i}" for i in range(12)]
DAYS = [dt.date(2025, 4, 30), dt.date(2025, 5, 1), dt.date(2025, 6, 1)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Stored rollups with a row for every tenant and day, and a day of line items."""
    path = str(tmp_path_factory.mktemp("tables"))

    def stored(schema, periods):
        rows = [tuple({"modelid": t, "lineitem_unblendedcost": 1.0, **p}.get(c) for c in schema.fieldNames()) for t in TENANTS for p in periods]
        return spark.createDataFrame(rows, schema)

    months = [{"yearmonth": f"{d:%Y%m}"} for d in DAYS]
    stored(schemas.DAILY_COVERAGE, [{**m, "lineitem_usagedate": d} for m, d in zip(months, DAYS)]).write.parquet(f"{path}/stored_daily_coverage.parquet")
    stored(schemas.MONTHLY_SUMMARY, months).write.parquet(f"{path}/stored_monthly_summary.parquet")
    start = dt.datetime(2025, 6, 1, 3)
    items = [{"modelid": t, "yearmonth": "202506", "lineitem_usagestartdate": start} for t in TENANTS]
    items += [{"modelid": t, "yearmonth": jobs.MONTH} for t in jobs.SUMMARY_APPEND_TENANTS.split(", ")[0].split(",")]
    line_items(spark, items).write.parquet(f"{path}/cur_line_items.parquet")
    registry(spark, [(t, True) for t in TENANTS]).write.parquet(f"{path}/tenant_registry.parquet")
    return path


def counts(df, period):
    return {str(r[0]): r[1] for r in df.groupBy(period).count().collect()}


def folders(df):
    return {f.rsplit("/", 1)[0] for f in df.inputFiles()}


def test_purge_days(spark, folder):
    left = jobs.purge_daily_partitions(spark, folder)
    assert counts(left, "lineitem_usagedate") == {"2025-04-30": 12, "2025-05-01": 12}
    assert left.columns == schemas.DAILY_COVERAGE.fieldNames() and len(folders(left)) == 2


def test_append_days(spark, folder):
    held = jobs.append_daily_coverage(spark, folder)
    assert counts(held, "lineitem_usagedate") == {"2025-04-30": 12, "2025-05-01": 12, "2025-06-01": 24}
    assert held.columns == schemas.DAILY_COVERAGE.fieldNames() and len(folders(held)) == 3


def test_purge_months(spark, folder):
    left = jobs.purge_monthly_partitions(spark, folder)
    assert counts(left, "yearmonth") == {"202504": 12}
    assert left.columns == schemas.MONTHLY_SUMMARY.fieldNames() and len(folders(left)) == 1


def test_append_month(spark, folder):
    held = jobs.append_monthly_summary(spark, folder)
    assert counts(held, "yearmonth") == {"202504": 14, "202505": 12, "202506": 12}
    assert held.columns == schemas.MONTHLY_SUMMARY.fieldNames() and len(folders(held)) == 3
