"""Invariants over the shared tables: rollups conserve totals, a window equals the union of its
periods, and refreshing twice changes nothing."""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import functions as F

from cloudtally import jobs
from cloudtally.operators import periods
from cloudtally.sources import tables
from tests.conftest import data_dir

FIRST, LAST = dt.date(2025, 5, 26), dt.date(2025, 6, 10)


def _total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0.0


def test_current_line_items_brute_force(spark):
    from cloudtally.plans.quality import current_line_items
    from tests.builders import line_items

    # Made-up deliveries: one id delivered many times and restated, a tie at the latest delivery, a single row.
    t0 = dt.datetime(2025, 5, 2)
    rows = [{"identity_lineitemid": "hot", "ingested_at": t0, "lineitem_unblendedcost": 1.0} for _ in range(50)]
    rows += [{"identity_lineitemid": "hot", "ingested_at": t0 + dt.timedelta(days=3), "lineitem_unblendedcost": 1.5}]
    rows += [{"identity_lineitemid": "tie", "ingested_at": t0, "lineitem_unblendedcost": c} for c in (2.0, 3.0, None)]
    rows += [{"identity_lineitemid": "one", "ingested_at": None, "lineitem_unblendedcost": 4.0}]
    got = {r.identity_lineitemid: r.lineitem_unblendedcost for r in current_line_items(line_items(spark, rows)).collect()}
    assert got == {"hot": 1.5, "tie": 3.0, "one": 4.0}


def test_current_line_items_keep_equal_ids_of_other_tenants_and_months(spark):
    from cloudtally.plans.quality import current_line_items
    from tests.builders import line_items

    rows = [{"identity_lineitemid": "a", "modelid": t, "yearmonth": m} for t in ("t1", "t2") for m in ("202504", "202505")]
    assert current_line_items(line_items(spark, rows * 2)).count() == 4


def test_spot_operation_counts_add_up(spark):
    from pyspark.sql import functions as F

    from cloudtally.functions.predicates import is_compute_product

    for folder in ("sf0.01", "odd"):
        path = data_dir(folder)
        codes = jobs.spot_operation_codes(spark, path)
        spot_rows = tables.line_items(spark, path).where(
            is_compute_product() & F.col("lineitem_usagetype").contains("SpotUsage")
        )
        assert codes.agg(F.sum("line_count")).first()[0] == spot_rows.count() > 0


def test_late_billed_rows_complete_the_daily_scope(spark):
    from pyspark.sql import functions as F

    from cloudtally.functions.calendar import billed_in_usage_month

    for folder in ("sf0.01", "odd"):
        path = data_dir(folder)
        items = tables.line_items(spark, path)
        late = jobs.late_billed_line_items(spark, path).agg(F.sum("line_count")).first()[0]
        on_time = items.where(billed_in_usage_month()).count()
        assert late > 0 and on_time + late == items.count()
