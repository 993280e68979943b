"""Refresh, append and purge of partitioned rollup tables, on small hand-built rows.

Tenant ids and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from cloudtally import schemas, session
from cloudtally.sources import catalog, registry
from tests.builders import line_items, registry as make_registry

TODAY = dt.date(2025, 6, 10)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _table(spark, kind, seed=None):
    schema, parts = catalog.TABLE_KINDS[kind]
    name = session.unique_name(f"test_{kind}")
    catalog.create_table(spark, name, schema, parts, session.scratch_path(spark, "tables", name))
    if seed is not None:
        catalog.append(spark, seed, name)
    return name


def _items(spark):
    def at(day, tenant, cost, **kw):
        start = dt.datetime.combine(day, dt.time(5))
        return {
            "modelid": tenant,
            "yearmonth": kw.pop("yearmonth", day.strftime("%Y%m")),
            "lineitem_usagestartdate": start,
            "lineitem_usageenddate": start + dt.timedelta(hours=1),
            "lineitem_unblendedcost": cost,
            "list_price": cost,
            "lineitem_usagetype": "BoxUsage:m5.large",
            **kw,
        }

    rows = [
        at(dt.date(2025, 6, 1), "t1", 1.0),
        at(dt.date(2025, 6, 1), "t1", 2.0),  # same key: summed
        at(dt.date(2025, 6, 2), "t2", 4.0),
        at(dt.date(2025, 5, 31), "t1", 8.0, yearmonth="202506"),  # late-billed: not in daily tables
        at(dt.date(2025, 5, 10), "t1", 16.0),  # outside the default window
        at(dt.date(2025, 6, 3), "t3", 32.0),  # tenant not enrolled
        at(dt.date(2025, 6, 3), "t1", 64.0, cost_allocation="Provider"),
        at(dt.date(2025, 6, 4), "t1", None, lineitem_blendedcost=None),
    ]
    return line_items(spark, rows)


def _enrolled(spark):
    reg = make_registry(spark, [("t1", True), ("t2", True), ("t2", True), ("t3", False), ("t4", None), ("", True)])
    return registry.enrolled_ids(reg)


def _seed(spark):
    """A stale daily coverage snapshot: rows inside and outside the window, enrolled or not."""
    base = {c: None for c in schemas.DAILY_COVERAGE.fieldNames()}

    def row(day, tenant, cost):
        return {**base, "bill_payeraccountid": "p", "bill_billingentity": "AWS", "lineitem_usageaccountid": "u",
                "lineitem_productcode": "AmazonEC2", "product_productname": "x", "coverage_type": "NA",
                "lineitem_unblendedcost": cost, "yearmonth": day.strftime("%Y%m"), "lineitem_usagedate": day,
                "modelid": tenant}

    data = [row(dt.date(2025, 6, 1), "t3", 100.0), row(dt.date(2025, 6, 5), "t1", 200.0),
            row(dt.date(2025, 5, 1), "t3", 300.0), row(dt.date(2025, 6, 11), "t1", 400.0)]
    names = schemas.DAILY_COVERAGE.fieldNames()
    return spark.createDataFrame([tuple(d[n] for n in names) for d in data], schemas.DAILY_COVERAGE)


def test_next_run_restores_what_an_interrupted_one_left_aside(spark):
    table = _table(spark, "daily_coverage", _seed(spark))
    before = _rows(spark.table(table))
    root = catalog.location(spark, table)
    period = "yearmonth=202506/lineitem_usagedate=2025-06-05"
    session.move_path(spark, f"{root}/{period}", f"{root}/_replaced-x/{period}")
    spark.catalog.refreshTable(table)
    assert spark.table(table).count() == len(before) - 1
    assert catalog.restore_replaced(spark, table)
    assert _rows(spark.table(table)) == before
    assert not catalog.restore_replaced(spark, table)


def test_partition_listing_decodes_escaped_values(spark):
    # Made-up tenant ids with characters that partition folders escape.
    odd_ids = ["a/b", "c=d", "e%f", "g+h", "i j"]
    base = {c: None for c in schemas.DAILY_COVERAGE.fieldNames()}
    names = schemas.DAILY_COVERAGE.fieldNames()
    rows = [{**base, "yearmonth": "202506", "lineitem_usagedate": dt.date(2025, 6, 1), "modelid": t} for t in odd_ids]
    df = spark.createDataFrame([tuple(r[n] for n in names) for r in rows], schemas.DAILY_COVERAGE)
    table = _table(spark, "daily_coverage", df)
    listed = sorted(r.modelid for r in catalog.partitions(spark, table, ["202506"]).collect())
    assert listed == sorted(odd_ids)
    assert sorted(r.modelid for r in spark.table(table).collect()) == sorted(odd_ids)


def test_partition_listing_without_catalog_tracking(spark):
    """Tables whose partitions the catalog does not track are listed from their files."""
    key = "spark.sql.hive.manageFilesourcePartitions"
    previous = spark.conf.get(key, "true")
    spark.conf.set(key, "false")
    try:
        table = _table(spark, "daily_coverage", _seed(spark))
        listed = sorted((r.yearmonth, r.lineitem_usagedate, r.modelid) for r in catalog.partitions(spark, table, ["202506"]).collect())
        assert listed == [("202506", dt.date(2025, 6, 1), "t3"), ("202506", dt.date(2025, 6, 5), "t1"),
                          ("202506", dt.date(2025, 6, 11), "t1")]
    finally:
        spark.conf.set(key, previous)
