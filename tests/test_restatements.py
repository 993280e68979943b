"""The rollup that follows deliveries equals a rebuild, whatever the order, size and failures of its batches.

All tenants, ids and amounts of the small tables are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cloudtally import session
from cloudtally.plans import restatements
from cloudtally.plans.restatements_sql import APPLY_RESTATEMENTS
from cloudtally.sources import tables
from tests.builders import line_items
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_dir


def delivery(charge, arrived_day, cost, product="AmazonEC2", tenant="t1"):
    return {"identity_lineitemid": charge, "ingested_at": dt.datetime(2025, 5, arrived_day), "lineitem_unblendedcost": cost,
            "lineitem_productcode": product, "modelid": tenant}


def rollup(spark, store):
    return {(r.modelid, r.lineitem_productcode): (r.charge_count, r.unblended_cost) for r in restatements.read_rollup(spark, store).collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_batches_in_any_order_equal_a_rebuild(spark, folder):
    path, store = data_dir(folder), session.scratch_path(spark, "tables", "rollup")
    items = tables.line_items(spark, path)
    batch = F.pmod(F.xxhash64("ingested_at", "identity_lineitemid"), F.lit(3))
    for number in (2, 0, 1):
        assert restatements.apply_deliveries(spark, store, str(number), items.where(batch == number))
    assert restatements.apply_deliveries(spark, store, "again", items.where(batch == 0))
    _, expected = duckdb_rows(path, APPLY_RESTATEMENTS)
    assert_same_rows([tuple(r) for r in restatements.read_rollup(spark, store).collect()], expected)


def test_restated_charge_leaves_its_old_group(spark):
    items = line_items(spark, [
        delivery("a", 1, 10.0), delivery("b", 1, 1.0), delivery("b", 1, 2.0),  # the highest of a moment counts
        delivery("a", 3, 7.0, "AmazonS3"), delivery("a", 3, 7.0, "AmazonS3"),
        delivery("a", 4, 7.0, "AmazonS3", tenant="t2"),  # the same id of another tenant is another charge
    ])
    store = session.scratch_path(spark, "tables", "rollup")
    got = restatements.follow_deliveries(spark, store, items, dt.date(2025, 5, 2))
    assert got.columns == ["modelid", "lineitem_productcode", "usage_day", "charge_count", "unblended_cost"]
    assert rollup(spark, store) == {("t1", "AmazonEC2"): (1, 2.0), ("t1", "AmazonS3"): (1, 7.0), ("t2", "AmazonS3"): (1, 7.0)}
    assert not restatements.apply_deliveries(spark, store, "2025-05-03", items)
    older = line_items(spark, [delivery("a", 2, 99.0)])
    assert restatements.apply_deliveries(spark, store, "late", older)
    assert rollup(spark, store)["t1", "AmazonS3"] == (1, 7.0) and rollup(spark, store)["t1", "AmazonEC2"] == (1, 2.0)


def test_failed_batch_changes_nothing(spark, monkeypatch):
    store = session.scratch_path(spark, "tables", "rollup")
    restatements.apply_deliveries(spark, store, "1", line_items(spark, [delivery("a", 1, 10.0)]))
    change = line_items(spark, [delivery("a", 2, 4.0)])

    def refuse(*_):
        raise OSError("refused")

    with monkeypatch.context() as patch:
        patch.setattr(session, "move_path", refuse)
        with pytest.raises(OSError, match="refused"):
            restatements.apply_deliveries(spark, store, "2", change)
    assert rollup(spark, store) == {("t1", "AmazonEC2"): (1, 10.0)}
    assert restatements.apply_deliveries(spark, store, "2", change)
    assert rollup(spark, store) == {("t1", "AmazonEC2"): (1, 4.0)}
