"""Monthly statements, savings plan simulation, idle commitments and run periods, against plain loops.

All tenants, ids and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from cloudtally.plans import commitments, statements, usage
from tests.builders import line_items

ON_DEMAND = {"lineitem_usagetype": "BoxUsage:m5.large", "product_region": "r1", "product_operatingsystem": "Linux"}


def test_statements_book_late_and_restated_charges_later(spark):
    def delivery(charge, month, arrived, cost):
        return {"identity_lineitemid": charge, "yearmonth": month, "ingested_at": arrived, "lineitem_unblendedcost": cost}

    items = line_items(spark, [
        delivery("a", "202501", dt.datetime(2025, 1, 9), 10.0),
        delivery("a", "202501", dt.datetime(2025, 1, 9), 10.0),  # an exact copy
        delivery("a", "202501", dt.datetime(2025, 2, 5, 23, 59), 12.0),  # just before the close
        delivery("a", "202501", dt.datetime(2025, 2, 6), 15.0),  # just after it
        delivery("b", "202501", dt.datetime(2025, 4, 1), 4.0),  # first seen two statements later
        delivery("c", "202502", dt.datetime(2025, 1, 2), 1.0),  # known before its own month
        delivery("c", "202502", dt.datetime(2025, 3, 7), 0.5),
        delivery("c", "202502", dt.datetime(2025, 3, 7), 1.0),  # the highest of a moment counts: nothing changes
    ])
    got = {r.statement_month: (r.charges, r.adjustments, r.total) for r in statements.month_close_statements(items).collect()}
    assert got == {"202501": (12.0, 0.0, 12.0), "202502": (1.0, 3.0, 4.0), "202503": (0.0, 4.0, 4.0)}


def test_simulated_plan_equals_a_loop_over_hours(spark):
    rng, first, last = random.Random(4), dt.date(2025, 3, 29), dt.date(2025, 3, 31)
    begin = dt.datetime(2025, 3, 29)
    used = {t: [0.0] * 72 for t in ("t1", "t2", "idle")}
    rows = []
    for _ in range(120):
        tenant, hour, price = rng.choice(["t1", "t2"]), rng.randrange(72), rng.choice([0.5, 1.0, 8.0])
        used[tenant][hour] += price
        rows.append(ON_DEMAND | {"modelid": tenant, "list_price": price, "lineitem_usagestartdate": begin + dt.timedelta(hours=hour, minutes=rng.randrange(60))})
    rows += [ON_DEMAND | {"modelid": "idle", "list_price": None, "lineitem_usagestartdate": begin},
             ON_DEMAND | {"modelid": "t1", "list_price": 99.0, "lineitem_usagestartdate": begin - dt.timedelta(seconds=1)}]
    used[None] = [sum(h) for h in zip(*used.values(), strict=True)]
    want = {}
    for tenant, hours in used.items():
        for level in range(10, 101, 10) if sum(hours) else ():
            capacity = sum(hours) / 72 * level / 100
            cost = sum(capacity * 0.7 + max(h - capacity, 0) for h in hours)
            want[tenant, level] = (capacity * 0.7, cost, sum(hours) - cost, sum(min(h, capacity) for h in hours) / (72 * capacity))
    got = commitments.simulate_savings_plans(line_items(spark, rows), first, last, discount=0.3).collect()
    assert {(r.modelid, r.level_percent): (r.hourly_commitment, r.total_cost, r.savings, r.utilization) for r in got} == {
        k: pytest.approx(v) for k, v in want.items()
    }
    for tenant in (None, "t1", "t2"):
        best = max((v[2], -level) for (t, level), v in want.items() if t == tenant)
        assert [r.level_percent for r in got if r.modelid == tenant and r.recommended] == ([-best[1]] if best[0] > 0 else [])


def test_idle_hours_are_used_up_in_turn(spark):
    rng = random.Random(8)

    def charge(i, tenant, **values):
        return ON_DEMAND | {"identity_lineitemid": f"{i:04}", "modelid": tenant, "ingested_at": dt.datetime(2025, 6, 1)} | values

    idle = [charge(i, rng.choice("ab"), lineitem_lineitemtype="RIFee", reservation_unusedquantity=float(rng.randint(1, 40)), lineitem_usagetype="HeavyUsage:m5.large")
            for i in range(12)]
    demand = [charge(100 + i, rng.choice("abc"), lineitem_usageamount=float(rng.randint(1, 9)), lineitem_unblendedcost=2.0,
                     lineitem_usagestartdate=dt.datetime(2025, 5, rng.randint(1, 31))) for i in range(60)]
    others = [charge(900, "a", lineitem_usageamount=50.0, product_region=None), charge(901, "a", lineitem_usageamount=50.0, product_operatingsystem=""),
              charge(902, "a", lineitem_usageamount=50.0, lineitem_usagestartdate=dt.datetime(2025, 6, 1))]
    left = {r["identity_lineitemid"]: r["reservation_unusedquantity"] for r in idle}
    want = {}
    for need in sorted(demand, key=lambda r: (r["lineitem_usagestartdate"], r["identity_lineitemid"])):
        hours = need["lineitem_usageamount"]
        for source in idle:
            given = min(hours, left[source["identity_lineitemid"]]) if source["modelid"] == need["modelid"] else 0
            if given:
                want[source["identity_lineitemid"], need["identity_lineitemid"]] = (given, 2.0 * given / need["lineitem_usageamount"])
                left[source["identity_lineitemid"]] -= given
                hours -= given
    # A second delivery replaces the first one's hours.
    stale = [r | {"lineitem_usageamount": 500.0, "ingested_at": dt.datetime(2025, 5, 1)} for r in demand[:20]]
    found = commitments.unused_commitment_matches(line_items(spark, idle + demand + stale + others)).collect()
    assert {(r.idle_lineitemid, r.usage_lineitemid): (r.covered_hours, r.avoidable_cost) for r in found} == {k: pytest.approx(v) for k, v in want.items()}


def test_runs_equal_a_minute_by_minute_loop(spark):
    rng, begin = random.Random(3), dt.datetime(2025, 3, 29, 12)
    rows, busy = [], {"i-1": set(), "I-1": set()}
    for _ in range(90):
        name, start, length = rng.choice(list(busy)), rng.randrange(5000), rng.choice([1, 60, 60, 240])
        busy[name] |= set(range(start, start + length))
        rows.append(ON_DEMAND | {"lineitem_resourceid": name, "lineitem_usagestartdate": begin + dt.timedelta(minutes=start),
                                 "lineitem_usageenddate": begin + dt.timedelta(minutes=start + length)})
    odd = [rows[0] | {"lineitem_usageenddate": rows[0]["lineitem_usagestartdate"]}, rows[0] | {"lineitem_resourceid": ""},
           rows[0] | {"lineitem_usagetype": None}, rows[0] | {"lineitem_resourceid": None}]
    want = set()
    for name, minutes in busy.items():
        ended = None
        for start in sorted(m for m in minutes if m - 1 not in minutes):
            end = next(m for m in range(start, 9999) if m not in minutes)
            want.add((name, begin + dt.timedelta(minutes=start), round((end - start) / 60, 9), None if ended is None else round((start - ended) / 60, 9)))
            ended = end
    got = usage.resource_run_periods(line_items(spark, rows + rows[:9] + odd)).collect()
    assert {(r.lineitem_resourceid, r.run_start, round(r.run_hours, 9), r.pause_hours and round(r.pause_hours, 9)) for r in got} == want


def test_spot_price_is_the_last_one_paid_before(spark):
    def used(hour, cost, hours=1.0, **more):
        start = dt.datetime(2025, 5, 14, hour)
        return ON_DEMAND | {"lineitem_usagestartdate": start, "lineitem_unblendedcost": cost, "lineitem_usageamount": hours} | more

    spot = {"lineitem_usagetype": "SpotUsage:m5.large", "lineitem_operation": "RunInstances:SV001", "modelid": "t2"}
    items = line_items(spark, [
        used(1, 8.0),  # before any Spot price
        used(2, 2.0, 2.0, **spot), used(2, 3.0, **spot),  # the highest price of a moment counts
        used(2, 10.0, 2.0), used(5, 5.0),
        used(6, 1.0, **spot), used(7, 5.0, product_operatingsystem=None), used(7, 5.0, 0.0),
    ])
    got = [tuple(r) for r in commitments.estimate_spot_savings(items).collect()]
    assert got == [("t1", "r1", "m5.large", 5.0, 28.0, 15.0, 9.0, 6.0)]
