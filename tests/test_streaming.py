"""Streaming rollups: results equal the batch computation over everything received,
across several micro-batches, a stop and restart, late rows and a replayed batch.

Tenant ids and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

import pytest

from cloudtally import session
from cloudtally.sources import catalog
from cloudtally.streaming import spend
from tests.builders import line_items
from tests.compare import assert_same_rows


def _row(day, tenant, cost, hour=3, **kw):
    start = dt.datetime.combine(day, dt.time(hour))
    return {"modelid": tenant, "yearmonth": kw.pop("yearmonth", day.strftime("%Y%m")),
            "lineitem_usagestartdate": start, "lineitem_usageenddate": start + dt.timedelta(hours=1),
            "lineitem_unblendedcost": cost, "effective_cost": cost, "list_price": cost,
            "lineitem_usagetype": "BoxUsage:m5.large", **kw}


BATCHES = [
    [_row(dt.date(2025, 5, 1), "t1", 1.0), _row(dt.date(2025, 5, 1), "t2", 2.0)],
    [_row(dt.date(2025, 5, 2), "t1", 4.0), _row(dt.date(2025, 5, 1), "t1", None)],
    # arrives after a restart: late rows for days already seen, a repeated row, a late-billed row
    [_row(dt.date(2025, 5, 1), "t1", 8.0), _row(dt.date(2025, 5, 2), "t1", 4.0),
     _row(dt.date(2025, 4, 30), "t2", 16.0, yearmonth="202505")],
    [_row(dt.date(2025, 5, 3), "t3", 32.0, lineitem_lineitemtype="SavingsPlanCoveredUsage",
          savingsplan_savingsplanarn="sp-1", savingsplan_offeringtype="ComputeSavingsPlans")],
]


def _local(path: str) -> str:
    return path.removeprefix("file:")


def _drop_files(spark, source_dir, batches, start_index):
    """Write each batch as one Parquet file in the source folder."""
    for i, rows in enumerate(batches, start_index):
        tmp = session.scratch_path(spark, "test-files", f"batch{i}")
        line_items(spark, rows).coalesce(1).write.parquet(tmp)
        (part,) = glob.glob(os.path.join(_local(tmp), "part-*.parquet"))
        shutil.move(part, os.path.join(_local(source_dir), f"items-{i:03d}.parquet"))


def _source_dir(spark):
    path = session.scratch_path(spark, "test-source", "items")
    os.makedirs(_local(path))
    return path


def test_daily_spend_survives_restart(spark):
    source = _source_dir(spark)
    name = session.unique_name("test_spend")
    spend.create_spend_table(spark, name, session.scratch_path(spark, "tables", name))
    checkpoint = session.scratch_path(spark, "streams", name)
    _drop_files(spark, source, BATCHES[:2], 0)
    spend.start(spark, source, name, checkpoint, bytes_per_batch=1).awaitTermination()
    _drop_files(spark, source, BATCHES[2:], 2)
    spend.start(spark, source, name, checkpoint, bytes_per_batch=1).awaitTermination()

    everything = line_items(spark, [r for b in BATCHES for r in b])
    expected = [tuple(r) for r in spend.partial_spend(everything).select("modelid", "usage_day", *spend.SUMS).collect()]
    actual = [tuple(r) for r in spark.table(name).select("modelid", "usage_day", *spend.SUMS).collect()]
    assert_same_rows(actual, expected, "daily spend")
    assert sum(r[2] for r in actual) == sum(len(b) for b in BATCHES)


def test_stream_job_reads_a_table_folder(spark):
    """The job accepts a data folder whose line-item table is a folder of part files."""
    from cloudtally import jobs

    folder = session.scratch_path(spark, "test-folder-table", "data")
    everything = line_items(spark, [r for b in BATCHES for r in b])
    everything.repartition(3).write.parquet(f"{folder}/cur_line_items.parquet")
    got = [tuple(r) for r in jobs.stream_daily_tenant_spend(spark, folder).collect()]
    expected = [tuple(r) for r in spend.partial_spend(everything).select("modelid", "usage_day", *spend.SUMS).collect()]
    assert_same_rows(got, expected, "folder table")
