"""Dashboard breakdowns with non-default options, checked against brute-force Python over hand-built rows.

All rows are made up for the test.
"""

from __future__ import annotations

import collections
import datetime as dt

import pytest

from cloudtally.operators.periods import backfill_scope
from cloudtally.plans import dashboard
from cloudtally.sources import tables
from tests.builders import line_items
from tests.conftest import data_dir


def _rows():
    out = []
    for i, day in enumerate([dt.date(2025, 1, 5), dt.date(2025, 1, 6), dt.date(2025, 2, 1), dt.date(2025, 2, 28)]):
        for zone, tenancy, tags in [("us-east-1a", "Shared", '{"user_vpc":"vpc-1"}'), (None, None, None),
                                    ("", "Dedicated", "{}"), ("us-west-2b", "Host", '{"user_vpc":"vpc-2"}')]:
            out.append({
                "lineitem_usagestartdate": dt.datetime.combine(day, dt.time(i)),
                "yearmonth": day.strftime("%Y%m"),
                "lineitem_availabilityzone": zone,
                "product_tenancy": tenancy,
                "resourcetags": tags,
                "lineitem_usageaccountid": f"acct-{i % 2}",
                "bill_billingentity": "AWS",
                "lineitem_usagetype": "BoxUsage:m5.large" if i % 2 else "SpotUsage:c5.large",
                "lineitem_unblendedcost": float(i + 1),
            })
    return out


def _sums(df, key_cols):
    return {tuple(r[c] for c in key_cols): r["unblended_cost"] for r in df.collect()}


@pytest.mark.parametrize("interval", ["day", "week", "month"])
def test_cost_over_time_intervals(spark, interval):
    rows = _rows()
    got = _sums(dashboard.cost_over_time(line_items(spark, rows), interval), ["modelid", "period"])
    expected = collections.Counter()
    for r in rows:
        d = r["lineitem_usagestartdate"].date()
        period = {"day": d, "week": d + dt.timedelta(days=6 - d.weekday()), "month": d.replace(day=1)}[interval]
        expected[("t1", period)] += r["lineitem_unblendedcost"]
    assert got == dict(expected)


@pytest.mark.parametrize("axis, category", [("account", "entity"), ("zone", "coverage"), ("day", "entity")])
def test_cost_matrix_axes(spark, axis, category):
    rows = _rows()
    got = _sums(dashboard.cost_matrix(line_items(spark, rows), axis, category), ["modelid", "axis_value", "category_value"])
    expected = collections.Counter()
    for r in rows:
        a = {"account": r["lineitem_usageaccountid"], "zone": r["lineitem_availabilityzone"],
             "day": r["lineitem_usagestartdate"].date().isoformat()}[axis]
        c = r["bill_billingentity"] if category == "entity" else ("Spot" if "SpotUsage" in r["lineitem_usagetype"] else "On Demand")
        expected[("t1", a, c)] += r["lineitem_unblendedcost"]
    assert got == dict(expected)
    with pytest.raises(ValueError):
        dashboard.cost_matrix(line_items(spark, rows), "region", "coverage")


def test_filters_unset_keep_nulls_and_set_filters_match_exactly(spark):
    df = line_items(spark, _rows())
    assert dashboard.filter_costs(df).count() == 16
    assert dashboard.filter_costs(df, tenancies=["Shared", "Host"]).count() == 8
    assert dashboard.filter_costs(df, vpcs=["vpc-2"], accounts=["acct-1"]).count() == 2
    assert dashboard.filter_costs(df, zones=[""]).count() == 4
    assert dashboard.filter_costs(df, reservation_types=["Spot"]).count() == 8


def test_pivot_matrix_has_one_column_per_category(spark):
    matrix = dashboard.cost_matrix(line_items(spark, _rows()), "account", "coverage")
    wide = dashboard.pivot_matrix(matrix, ["Spot", "On Demand"])
    assert wide.columns == ["modelid", "axis_value", "Spot", "On Demand"]
    assert {r.axis_value: (r.Spot, r["On Demand"]) for r in wide.collect()} == {"acct-0": (16.0, None), "acct-1": (None, 24.0)}


def test_backfill_scope_day_and_month_grain(spark):
    items = tables.line_items(spark, data_dir("sf0.01"))
    first, last = dt.date(2025, 5, 26), dt.date(2025, 6, 10)
    day_rows = backfill_scope(items, ["mh0000000001"], first, last, "day").collect()
    assert day_rows and all(
        first <= r.lineitem_usagestartdate.date() <= last and r.yearmonth == r.lineitem_usagestartdate.strftime("%Y%m")
        for r in day_rows
    )
    month_rows = backfill_scope(items, None, first, last, "month")
    assert {r.yearmonth for r in month_rows.select("yearmonth").distinct().collect()} == {"202505", "202506"}


def test_views_for_sql_users(spark):
    names = tables.register_views(spark, data_dir("sf0.001"))
    assert "cur_line_items" in names
    n = spark.sql("SELECT count(*) AS n FROM cur_line_items WHERE yearmonth = :m", args={"m": "202505"}).first().n
    assert n > 0
