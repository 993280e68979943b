"""Change drivers, lasting price changes and forecasts, on made-up rows with results worked out by plain loops."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np

from cloudtally.plans import trends
from tests.builders import line_items

TODAY = dt.date(2025, 5, 31)


def test_narrow_groups_explain_first(spark):
    def row(month, account, service, region, cost):
        return {"yearmonth": month, "lineitem_usageaccountid": account, "lineitem_productcode": service, "product_region": region, "lineitem_unblendedcost": cost}

    rows = [row("202501", "a", "ec2", "r1", 5.0), row("202502", "a", "ec2", "r1", 65.0)]  # one combination: +60
    rows += [row("202502", "b", f"s{i}", None, 2.0) for i in range(10)]  # an account in ten services: +20
    rows += [row("202501", f"c{i}", "s3", f"q{i}", 1.5) for i in range(10)]  # a service in ten accounts: -15
    rows += [row("202502", f"d{i}", f"t{i}", f"u{i}", 1.0) for i in range(5)]  # the rest: +5
    got = {tuple(r)[1:5]: r.cost_change for r in trends.cost_change_drivers(line_items(spark, rows)).collect()}
    # The account's cells all lie in its one unnamed region, which is the narrower group.
    assert got == {
        ("202502", "a", "ec2", "r1"): 60.0,
        ("202502", "b", None, ""): 20.0,
        ("202502", None, "s3", None): -15.0,
        ("202502", None, None, None): 5.0,
    }


def every_split(n: int, least: int):
    for count in range(n // least):
        for splits in itertools.combinations(range(least, n - least + 1), count):
            if all(b - a >= least for a, b in itertools.pairwise((0, *splits, n))):
                yield list(splits)


def test_periods_are_the_cheapest_of_all_splits():
    rng = random.Random(5)
    for case in range(40):
        prices = np.array([rng.choice([1.0, 1.0, 2.0, 3.0, 9.0]) for _ in range(rng.randint(6, 13))])

        def total(splits):
            parts = np.split(np.log(prices), splits)
            return round(sum(np.abs(p - np.median(p)).sum() for p in parts) + 0.5 * len(splits), 9)

        want = min(every_split(len(prices), 3), key=lambda s: (total(s), len(s), s))
        assert trends.price_periods(prices, 3, 0.5) == want, (case, prices)


def test_lasting_changes_are_found_and_odd_days_are_not(spark):
    def day(n, price, operation, amount=2.0):
        at = dt.datetime(2025, 1, 1, 5) + dt.timedelta(days=n)
        return {"lineitem_usagestartdate": at, "lineitem_unblendedcost": price * amount, "lineitem_usageamount": amount, "lineitem_operation": operation}

    rows = [day(n, 1.0 if n < 20 else 0.5, "cut") for n in range(0, 40, 2)]
    rows += [day(n, 8.0 if n == 9 else 1.0, None) for n in range(40)]
    rows += [day(4, 700.0, "cut", 0.0), day(4, 99.0, "cut") | {"lineitem_lineitemtype": "Fee"}]
    (found,) = trends.unit_price_changes(line_items(spark, rows)).collect()
    assert (found.lineitem_operation, found.change_day, found.old_price, found.new_price) == ("cut", dt.date(2025, 1, 21), 1.0, 0.5)


def test_forecast_uses_only_what_was_known(spark):
    rng, rows = random.Random(2), []
    for _ in range(400):
        used = dt.datetime(2024, 9, 1) + dt.timedelta(hours=rng.randrange(24 * 280))
        rows.append({"lineitem_usagestartdate": used, "ingested_at": used + dt.timedelta(days=rng.choice([0, 1, 20])), "lineitem_unblendedcost": float(rng.randint(1, 50))})

    def known(back, day):
        month = trends.same_day(TODAY, back)
        return sum(r["lineitem_unblendedcost"] for r in rows
                   if (r["lineitem_usagestartdate"].year, r["lineitem_usagestartdate"].month) == (month.year, month.month) and r["ingested_at"].date() < day)

    days = [trends.same_day(TODAY, back) for back in range(8)]
    assert days[1:4] == [dt.date(2025, 4, 30), dt.date(2025, 3, 31), dt.date(2025, 2, 28)]
    guess = [known(k, days[k]) + sorted(known(b, days[k]) - known(b, days[b]) for b in range(k + 1, k + 4))[1] for k in range(5)]
    (row,) = trends.month_end_forecast(line_items(spark, rows), TODAY).collect()
    assert (row.cost_to_date, row.forecast_cost) == (known(0, TODAY), guess[0])
    assert row.forecast_error == sum(abs(guess[k] - known(k, TODAY)) for k in range(1, 5))
    assert row.naive_error == sum(abs(known(k + 1, days[k]) - known(k, TODAY)) for k in range(1, 5))
