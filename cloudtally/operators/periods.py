"""Filters on usage days and billing months that reach the Parquet scan.

A usage-day window is written as a half-open range on the raw timestamp, which
is compared without a conversion per row, plus the list of billing months it
can touch, which prunes ``yearmonth`` partitions when the source is partitioned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloudtally.functions.calendar import billed_in_usage_month


def _ntz(day: dt.date) -> Column:
    return F.lit(day.strftime("%Y-%m-%d 00:00:00")).cast("timestamp_ntz")


def months_between(start: dt.date, end: dt.date) -> list[str]:
    """``yyyyMM`` of every month touched by an inclusive day range."""
    months, y, m = [], start.year, start.month
    while (y, m) <= (end.year, end.month):
        months.append(f"{y:04d}{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return months


def usage_between(start: dt.date, end: dt.date, ts_col: str = "lineitem_usagestartdate") -> Column:
    """Usage start falls on a day of the inclusive range."""
    ts = F.col(ts_col)
    return (ts >= _ntz(start)) & (ts < _ntz(end + dt.timedelta(days=1)))


def daily_scope(items: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Rows of a day window that the daily tables hold: billed in their usage month."""
    return items.where(
        usage_between(start, end)
        & F.col("yearmonth").isin(months_between(start, end))
        & billed_in_usage_month()
    )


def monthly_scope(items: DataFrame, months: list[str]) -> DataFrame:
    """Rows billed in one of the listed months, late-billed rows included."""
    return items.where(F.col("yearmonth").isin(list(months)))


def backfill_scope(items: DataFrame, tenants, first: dt.date, last: dt.date, grain: str = "day") -> DataFrame:
    """Rows a backfill of a window covers: every period of the window for every tenant in scope.

    At day grain the billing month must equal the usage month (daily tables
    leave late-billed rows out); at month grain the window's billing months are
    taken whole. One range filter and one semi-join replace a statement per
    period and tenant batch.
    """
    from cloudtally.operators import tenants as tenant_scope

    if grain == "day":
        rows = daily_scope(items, first, last)
    elif grain == "month":
        rows = monthly_scope(items, months_between(first, last))
    else:
        raise ValueError(f"grain must be 'day' or 'month', got {grain!r}")
    return tenant_scope.restrict(rows, tenants)
