"""Daily discount report parameters: an empty or missing end means today, an empty product code means every
product, and sums are exact before rounding to cents. Rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from cloudtally.plans import reports
from tests.builders import line_items

TODAY = dt.date(2025, 6, 3)


def _rows(spark):
    def at(day, code, price, savings):
        start = dt.datetime.combine(day, dt.time(1))
        return {"lineitem_usagestartdate": start, "yearmonth": day.strftime("%Y%m"), "lineitem_productcode": code,
                "list_price": price, "effective_cost": price - savings, "savings": savings}

    return line_items(spark, [
        at(dt.date(2025, 6, 1), "AmazonEC2", 0.005, 0.0),
        at(dt.date(2025, 6, 1), "AmazonEC2", 0.01, 0.0025),
        at(dt.date(2025, 6, 3), "AmazonS3", 1.0, 0.5),
        at(dt.date(2025, 6, 4), "AmazonEC2", 9.0, 1.0),  # after today: outside an open-ended range
    ])


@pytest.mark.parametrize("end", [None, ""])
def test_open_end_means_today_and_empty_product_means_all(spark, end):
    df = reports.daily_discounts(_rows(spark), "2025-06-01", end, ["t1"], "", TODAY)
    got = [(r.date, r.lineitem_productcode, r.list_price, r.discount) for r in df.collect()]
    assert got == [(dt.date(2025, 6, 1), "AmazonEC2", 0.02, 0.0), (dt.date(2025, 6, 3), "AmazonS3", 1.0, 0.5)]


def test_product_filter_and_explicit_end(spark):
    df = reports.daily_discounts(_rows(spark), "2025-06-01", "2025-06-04", ["t1"], "AmazonEC2", TODAY)
    got = [(r.date, r.list_price, r.effective_cost, r.discount) for r in df.collect()]
    # 0.005 + 0.01 = 0.015 exactly, which rounds half away from zero to 0.02.
    assert got == [(dt.date(2025, 6, 1), 0.02, 0.01, 0.0), (dt.date(2025, 6, 4), 9.0, 8.0, 1.0)]


def test_monthly_discount_lists_are_split_without_trimming(spark):
    from cloudtally import schemas

    names = schemas.MONTHLY_SUMMARY.fieldNames()

    def row(tenant, month, os, price):
        base = {n: None for n in names}
        base.update({"modelid": tenant, "yearmonth": month, "lineitem_productcode": "AmazonEC2", "cost_allocation": "Customer",
                     "discount_applied": "PARTNER", "product_operatingsystem": os, "sum_list_price": price,
                     "sum_effective_cost": price, "sum_savings": 0.0})
        return tuple(base[n] for n in names)

    summary = spark.createDataFrame(
        [row("a", "202501", None, 1.0), row("a", "202501", None, 2.0), row("b", "202501", "Linux", 4.0),
         row("a", "202502", "Linux", 8.0)],
        schemas.MONTHLY_SUMMARY,
    )
    df = reports.monthly_discounts(summary, "202501,,202501", "a, b,,a", "PARTNER")
    got = [(r.modelid, r.yearmonth, r.product_operatingsystem, r.Year, r.Month, r.list_price) for r in df.collect()]
    # ' b' matches nothing, '' matches nothing, repeats add nothing; NULL operating systems form one group.
    assert got == [("a", "202501", None, "2025", "01", 3.0)]
