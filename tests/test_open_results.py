"""Jobs whose exact rows are left open: sample probes, the registry peek, table declarations.

Probes are checked against a brute-force filter of the raw rows in Python.
"""

from __future__ import annotations

import collections
import os

import pyarrow.parquet as pq
import pytest

from cloudtally import jobs
from cloudtally.plans.explore import PROBE_COLUMNS, PROBE_ROWS
from cloudtally.sources import catalog
from tests.conftest import data_dir


def _has(v):
    return v is not None and v != ""


def _contains(v, s):
    return v is not None and s in v


PROBES = {
    "probe_spot_rows": lambda r: _contains(r["lineitem_usagetype"], "Spot"),
    "probe_on_demand_rows": lambda r: not _has(r["savingsplan_savingsplanarn"]) and not _has(r["reservation_reservationarn"])
    and r["lineitem_lineitemtype"] == "Usage" and _contains(r["lineitem_usagetype"], "BoxUsage")
    and not _contains(r["lineitem_usagetype"], "Spot"),
    "probe_standard_ri_rows": lambda r: _has(r["reservation_reservationarn"]) and r["lineitem_lineitemtype"] == "DiscountedUsage"
    and r["pricing_offeringclass"] == "standard",
    "probe_convertible_ri_rows": lambda r: _has(r["reservation_reservationarn"])
    and r["lineitem_lineitemtype"] == "DiscountedUsage" and r["pricing_offeringclass"] == "convertible",
    "probe_compute_plan_rows": lambda r: _has(r["savingsplan_savingsplanarn"])
    and r["savingsplan_offeringtype"] == "ComputeSavingsPlans"
    and (r["lineitem_lineitemtype"] or "").startswith("SavingsPlan"),
}


def _candidates(folder, cond, columns):
    rows = pq.read_table(os.path.join(data_dir(folder), "cur_line_items.parquet")).to_pylist()
    out = []
    for r in rows:
        if (
            (r["yearmonth"] or "").startswith("202501")
            and r["product_productname"] == "Amazon Elastic Compute Cloud"
            and r["bill_billingentity"] == "AWS"
            and cond(r)
        ):
            out.append(tuple(r[c] for c in columns))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PROBES))
def test_probe_returns_bounded_sample_of_candidates(spark, name, folder):
    df = getattr(jobs, name)(spark, data_dir(folder))
    columns = df.columns
    expected_cols = PROBE_COLUMNS[:9] + ["savingsplan_offeringtype"] + PROBE_COLUMNS[9:] if name == "probe_compute_plan_rows" else PROBE_COLUMNS
    assert columns == expected_cols
    got = [tuple(r) for r in df.collect()]
    candidates = collections.Counter(_candidates(folder, PROBES[name], columns))
    assert len(got) == min(PROBE_ROWS, sum(candidates.values()))
    for row, n in collections.Counter(got).items():
        assert n <= candidates[row], f"{name}: {row} returned {n} times, occurs {candidates[row]} times"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_registry_peek_returns_one_item(spark, folder):
    got = jobs.registry_peek(spark, data_dir(folder)).collect()
    items = pq.read_table(os.path.join(data_dir(folder), "registry_items.parquet")).to_pylist()
    assert len(got) == 1
    row = got[0].asDict(recursive=True)
    assert any(row == item for item in items)


def test_create_rollup_tables_declares_four_partitioned_tables(spark):
    rows = {r.kind: r for r in jobs.create_rollup_tables(spark, data_dir("sf0.001")).collect()}
    assert set(rows) == {"daily_coverage", "cost_history", "monthly_summary", "monthly_compute"}
    for kind, row in rows.items():
        schema, parts = catalog.TABLE_KINDS[kind]
        assert spark.table(row.table_name).schema == schema
        declared = [c.name for c in spark.catalog.listColumns(row.table_name) if c.isPartition]
        assert declared == parts and row.partition_columns == ",".join(parts)
    stored = {
        "daily_coverage": pq.read_metadata(os.path.join(data_dir("sf0.001"), "stored_daily_coverage.parquet")).num_rows,
        "monthly_summary": pq.read_metadata(os.path.join(data_dir("sf0.001"), "stored_monthly_summary.parquet")).num_rows,
        "cost_history": 0,
        "monthly_compute": 0,
    }
    assert {k: r.row_count for k, r in rows.items()} == stored
