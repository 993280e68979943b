"""Calendar fields of a line item: usage day, week end, billing year and month."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def usage_day(ts_col: str = "lineitem_usagestartdate") -> Column:
    """Calendar date of the usage start, as stored (no time-zone shift for TIMESTAMP_NTZ)."""
    return F.to_date(F.col(ts_col))


def week_end(day: Column) -> Column:
    """Sunday ending the Monday-to-Sunday week holding ``day``; a Sunday maps to itself."""
    return F.date_add(F.trunc(day, "week"), 6)


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def month_key(day: Column) -> Column:
    """``yyyyMM`` text of a date, the form of the billing period."""
    return F.date_format(day, "yyyyMM")


def billing_year(yearmonth_col: str = "yearmonth") -> Column:
    return F.substring(F.col(yearmonth_col), 1, 4)


def billing_month(yearmonth_col: str = "yearmonth") -> Column:
    return F.substring(F.col(yearmonth_col), 5, 2)


def billed_in_usage_month() -> Column:
    """The billing period equals the usage month; false for late-billed rows."""
    return F.col("yearmonth") == month_key(usage_day())
