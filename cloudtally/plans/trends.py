"""Why costs change and where they are heading: change drivers, lasting price changes, month-end forecasts."""

from __future__ import annotations

import datetime as dt
from bisect import insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cloudtally.functions.calendar import month_key, usage_day
from cloudtally.plans.windows import same_day

ACCOUNT, SERVICE, REGION = "lineitem_usageaccountid", "lineitem_productcode", "product_region"
# A change is explained by its narrowest groups first.
GROUPINGS = [(ACCOUNT, SERVICE, REGION), (ACCOUNT, SERVICE), (ACCOUNT, REGION), (SERVICE, REGION), (ACCOUNT,), (SERVICE,), (REGION,)]
NO_CHANGE = 1e-6


def cost_change_drivers(items: DataFrame, least_share: float = 0.1) -> DataFrame:
    """The accounts, services, regions or combinations of them behind each tenant's month-to-month cost change.

    A group is a driver if its change is at least ``least_share`` of all
    changes of the tenant's month, ups and downs both counted. What a driver
    explains plays no part in wider groups. Rows without any of the three hold
    the rest, so a tenant's month adds up.

    Line items are summed per combination first. After that, one shuffle
    brings a tenant's month together, and all groupings are worked out in place.
    """
    dims = [ACCOUNT, SERVICE, REGION]
    month = ["modelid", "yearmonth"]
    costs = (
        items.withColumn(REGION, F.coalesce(REGION, F.lit("")))
        .groupBy(*month, *dims)
        .agg(F.sum("lineitem_unblendedcost").alias("cost"))
    )
    # A month's cost counts for the month itself and against the next one.
    following = month_key(F.add_months(F.to_date("yearmonth", "yyyyMM"), 1))
    sides = F.array(F.struct("yearmonth", F.col("cost").alias("change")), F.struct(following.alias("yearmonth"), (-F.col("cost")).alias("change")))
    months = items.select("yearmonth").distinct()
    compared = months.join(months.agg(F.min("yearmonth").alias("first")), F.col("yearmonth") > F.col("first")).select("yearmonth")
    cells = (
        costs.select("modelid", *dims, F.inline(sides))
        .join(compared, "yearmonth", "left_semi")
        .groupBy(*month, *dims)
        .agg(F.sum("change").alias("change"))
        .repartition(*month)
        .withColumn("all_changes", F.sum(F.abs("change")).over(Window.partitionBy(*month)))
        .withColumn("driver", F.lit(None).cast("int"))
    )
    for number, grouping in enumerate(GROUPINGS):
        open_change = F.when(F.col("driver").isNull(), F.col("change"))
        moved = F.abs(F.sum(open_change).over(Window.partitionBy(*month, *grouping)))
        # Rounding must not decide whether a group that holds exactly the least share counts.
        drives = (moved > NO_CHANGE) & (moved * (1 + 1e-9) >= F.col("all_changes") * least_share)
        cells = cells.withColumn("driver", F.when(F.col("driver").isNull() & drives, number).otherwise(F.col("driver")))

    def named(dim: str):
        return F.when(F.col("driver").isin([n for n, g in enumerate(GROUPINGS) if dim in g]), F.col(dim)).alias(dim)

    rest = F.struct(*[F.lit(None).cast("string").alias(d) for d in dims], F.lit(0.0).alias("change"))
    booked = F.array(F.struct(*[named(d) for d in dims], F.col("change")), rest)
    return cells.select(*month, F.inline(booked)).groupBy(*month, *dims).agg(F.sum("change").alias("cost_change"))


def price_periods(prices: np.ndarray, least_days: int, penalty: float) -> list[int]:
    """Where to split a series of prices so that each period stays close to its own median, in logarithms.

    Every split costs ``penalty``. Equal totals take fewer splits, then earlier
    ones. Works from the end: the best way to go on from each day is known
    before the days ahead of it are looked at.
    """
    logs = np.log(prices).tolist()
    n = len(logs)
    # From each day on: total at nine decimals, number of splits, the splits, and the exact total.
    best: dict[int, tuple[float, int, tuple[int, ...], float]] = {n: (0.0, 0, (), 0.0)}
    for start in range(n - least_days, -1, -1):
        ordered: list[float] = []
        distance = 0.0
        options = []
        for end in range(start + 1, n + 1):
            value, size = logs[end - 1], len(ordered)
            # A further day adds its distance from the median, or from the two middle values if there are two.
            if size:
                distance += max(0.0, ordered[(size - 1) // 2] - value, value - ordered[size // 2])
            insort(ordered, value)
            if end - start >= least_days and end in best:
                _, splits, later, total = best[end]
                more = end < n
                total += distance + penalty * more
                options.append((round(total, 9), splits + more, (end, *later) if more else (), total))
        best[start] = min(options)
    return list(best[0][2])


def unit_price_changes(items: DataFrame, least_days: int = 7, penalty: float = 0.5) -> DataFrame:
    """Days on which the unit price of a usage type changed for good; single odd days do not count.

    Prices are reduced to one median per series and day, in Spark. A series
    is then no longer than the calendar, and is split into periods by itself.
    """
    series = ["lineitem_productcode", "lineitem_usagetype", "lineitem_operation"]
    priced = items.where((F.col("lineitem_lineitemtype") == "Usage") & (F.col("lineitem_usageamount") > 0) & (F.col("lineitem_unblendedcost") > 0))
    daily = priced.groupBy(*series, usage_day().alias("day")).agg(
        F.median(F.col("lineitem_unblendedcost") / F.col("lineitem_usageamount")).alias("price")
    )
    days = F.array_sort(F.collect_list(F.struct("day", "price")))
    # Shorter series have no room for two periods.
    long = daily.groupBy(*series).agg(days.alias("days")).where(F.size("days") >= 2 * least_days)

    @F.pandas_udf("array<struct<first:int, old_price:double, new_price:double>>")
    def changes(all_prices: pd.Series) -> pd.Series:
        found = []
        for prices in all_prices:
            prices = np.asarray(prices)
            splits = price_periods(prices, least_days, penalty)
            medians = [float(np.median(p)) for p in np.split(prices, splits)]
            found.append(list(zip(splits, medians, medians[1:])))
        return pd.Series(found)

    return long.select(*series, "days", F.inline(changes("days.price"))).select(
        *series, F.col("days")[F.col("first")]["day"].alias("change_day"), "old_price", "new_price"
    )


# Months that tell what a month still adds after today's day; an odd number, of which the middle one counts.
HISTORY_MONTHS = 3
TESTED_MONTHS = 4


def month_end_forecast(items: DataFrame, today: dt.date) -> DataFrame:
    """Each tenant's expected cost per service in the whole of today's month, and how well the method did before.

    A month is expected to add, after today's day, the median of what the last
    three months added after the same day, so that a single large charge is not
    expected again. What a month added is its cost as known now less what had
    been delivered by that day. The error is that of the same forecast made on
    the same day of the four months before.

    Costs by month and day of knowledge are conditional sums of one aggregate,
    so the line items are read and shuffled once.
    """
    cost, zero = F.col("lineitem_unblendedcost"), F.lit(0.0)
    day_of = [same_day(today, back) for back in range(TESTED_MONTHS + HISTORY_MONTHS + 1)]
    used = F.trunc(usage_day(), "month")

    def name(month: int, known: int) -> str:
        return f"month_{month}_known_{known}"

    # The cost of the month so many months back, as known on today's day of another month.
    wanted = {(m, k) for k in range(TESTED_MONTHS + 1) for m in range(k, k + HISTORY_MONTHS + 1)}
    wanted |= {(m, m) for m in range(len(day_of))} | {(m, 0) for m in range(TESTED_MONTHS + 1)}
    sums = [
        F.sum(F.when((used == F.lit(day_of[m].replace(day=1))) & (F.col("ingested_at") < F.lit(day_of[k])), cost).otherwise(zero)).alias(name(m, k))
        for m, k in sorted(wanted)
    ]
    known = items.where(F.col("ingested_at") < F.lit(today)).groupBy("modelid", "lineitem_productcode").agg(*sums)

    def forecast(k: int):
        """The forecast for the month ``k`` months back, made on its own day."""
        added = [F.col(name(back, k)) - F.col(name(back, back)) for back in range(k + 1, k + 1 + HISTORY_MONTHS)]
        return F.col(name(k, k)) + F.sort_array(F.array(*added))[HISTORY_MONTHS // 2]

    def error(guess):
        return sum((F.abs(guess(k) - F.col(name(k, 0))) for k in range(1, TESTED_MONTHS + 1)), zero)

    return known.select(
        "modelid",
        "lineitem_productcode",
        F.col(name(0, 0)).alias("cost_to_date"),
        forecast(0).alias("forecast_cost"),
        error(forecast).alias("forecast_error"),
        error(lambda k: F.col(name(k + 1, k))).alias("naive_error"),
    )
