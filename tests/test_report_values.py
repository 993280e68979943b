"""Reports, rollups and listings on a few made-up line items, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from cloudtally.plans import dashboard, explore, quality, reports
from tests.builders import line_items

BOX = {"lineitem_usagetype": "BoxUsage:m5.large", "lineitem_operation": "RunInstances", "product_instancetype": "m5.large"}


def test_amortization(spark):
    plan = BOX | {"savingsplan_savingsplanarn": "sp"}
    rows = [
        BOX | {"lineitem_unblendedcost": 2.0},
        BOX | {"lineitem_unblendedcost": 3.0, "lineitem_usagestartdate": dt.datetime(2025, 4, 30, 23)},  # late-billed, still of this month's bill
        plan | {"lineitem_lineitemtype": "SavingsPlanCoveredUsage", "lineitem_unblendedcost": 10.0, "savingsplan_savingsplaneffectivecost": 6.0},
        plan | {"lineitem_lineitemtype": "SavingsPlanNegation", "lineitem_unblendedcost": -10.0},
        # Half of a difference is missing: no amortized cost, but the billed cost counts.
        plan | {"lineitem_lineitemtype": "SavingsPlanRecurringFee", "lineitem_unblendedcost": 5.0, "savingsplan_totalcommitmenttodate": 5.0},
        plan | {"lineitem_lineitemtype": "SavingsPlanUpfrontFee", "lineitem_unblendedcost": 100.0},
        BOX | {"bill_billingentity": "AWS Marketplace", "product_productname": "Vendor", "lineitem_unblendedcost": 7.0},
        BOX | {"lineitem_lineitemtype": "Tax", "lineitem_unblendedcost": 99.0},
        BOX | {"cost_allocation": "Provider", "lineitem_unblendedcost": 99.0},
        BOX | {"yearmonth": "202506", "lineitem_unblendedcost": 99.0},
    ]
    got = [
        (r.Service, r.lineitem_usagedate.day, r.case_purchase_option, r.sum_line_item_usage_amount, r.sum_line_item_unblended_cost,
         r.amortized_cost, r.ri_sp_trueup, r.ri_sp_upfront_fees)
        for r in reports.amortization(line_items(spark, rows), "202505", ["t1"]).collect()
    ]
    assert got == [
        ("AmazonEC2", 30, "OnDemand", 1.0, 3.0, 3.0, 0.0, 0.0),
        ("AmazonEC2", 14, "OnDemand", 1.0, 2.0, 2.0, 0.0, 0.0),
        ("AmazonEC2", 14, "SavingsPlan", 4.0, 105.0, 6.0, 99.0, 100.0),
        ("Vendor", 14, "OnDemand", 1.0, 7.0, 7.0, 0.0, 0.0),
    ]


def _report_rows(spark):
    return line_items(spark, [
        BOX | {"lineitem_unblendedcost": 1.0, "product_operatingsystem": "Linux", "product_tenancy": "Shared", "lineitem_availabilityzone": "a"},
        BOX | {"lineitem_unblendedcost": 2.0, "lineitem_usagetype": "USW2-BoxUsage:m5.large", "product_operatingsystem": "Windows"},
        BOX | {"lineitem_unblendedcost": 4.0, "lineitem_usagetype": "SpotUsage:c5.xlarge", "lineitem_operation": "RunInstances:SV001",
               "product_instancetype": "c5.xlarge", "product_tenancy": "Dedicated", "lineitem_availabilityzone": "a"},
        BOX | {"lineitem_unblendedcost": 8.0, "lineitem_usagetype": "EBS:VolumeUsage", "lineitem_operation": "CreateVolume-Gp3", "product_instancetype": None},
        BOX | {"lineitem_unblendedcost": 16.0, "modelid": "t2"},
        BOX | {"lineitem_unblendedcost": 32.0, "yearmonth": "202405"},
        BOX | {"lineitem_unblendedcost": 64.0, "bill_billingentity": "AWS Marketplace"},
    ])


def _by(df, *names, cost="UnblendedCost"):
    return {tuple(r[n] for n in names): r[cost] for r in df.collect()}


def test_monthly_reports(spark):
    items, scope = _report_rows(spark), ("2025", ["t1"])
    assert _by(reports.monthly_by_coverage(items, *scope), "yearmonth", "coverage_type") == {("202505", "OnDemand"): 3.0}
    assert _by(reports.monthly_by_usage_type_and_family(items, *scope), "lineitem_usagetype", "instance_family") == {
        ("BoxUsage:m5.large", "m5"): 1.0, ("USW2-BoxUsage:m5.large", "m5"): 2.0, ("SpotUsage:c5.xlarge", "c5"): 4.0}
    assert _by(reports.monthly_by_instance_type(items, *scope), "instance_type") == {("m5.large",): 3.0, ("c5.xlarge",): 4.0}
    assert sorted(_by(reports.monthly_by_os_group(items, *scope), "os_group").values()) == [1.0, 2.0, 4.0]


def test_daily_reports(spark):
    items, scope, cost = _report_rows(spark), ("2025", ["t1"]), "total_unblended_cost"
    assert _by(reports.daily_by_instance_type(items, *scope), "product_instancetype", cost=cost) == {("m5.large",): 3.0, ("c5.xlarge",): 4.0}
    assert _by(reports.daily_by_zone(items, *scope), "usage_day", "lineitem_availabilityzone", cost=cost) == {(dt.date(2025, 5, 14), "a"): 5.0}
    assert _by(reports.daily_by_tenancy(items, *scope), "product_tenancy", cost=cost) == {("Shared",): 1.0, ("Dedicated",): 4.0}
    assert sum(_by(reports.daily_by_coverage(items, *scope), "ec2_coverage_type", cost=cost).values()) == 15.0


def test_dashboard_costs(spark):
    rows = reports.compute_rows_of_year(_report_rows(spark), "2025", ["t1", "t2"])
    cost = "unblended_cost"
    assert _by(dashboard.cost_by_account(rows), "modelid", "bill_payeraccountid", cost=cost) == {("t1", "111111111111"): 15.0, ("t2", "111111111111"): 16.0}
    assert _by(dashboard.cost_by_region_and_zone(rows), "modelid", "lineitem_availabilityzone", cost=cost) == {("t1", "a"): 5.0, ("t1", None): 10.0, ("t2", None): 16.0}
    assert _by(dashboard.cost_by_instance_family(rows), "modelid", "instance_family", cost=cost) == {("t1", "m5"): 3.0, ("t1", "c5"): 4.0, ("t2", "m5"): 16.0}


def test_distinct_listings(spark):
    items = _report_rows(spark)
    assert {r[0] for r in explore.distinct_operations(items).collect()} == {"RunInstances", "RunInstances:SV001", "CreateVolume-Gp3"}
    assert {r[0] for r in explore.distinct_charge_types(items).collect()} == {"Usage"}
    assert {r[0] for r in explore.distinct_usage_types(items, "2025").collect()} >= {"BoxUsage:m5.large", "SpotUsage:c5.xlarge"}
    assert {"Linux", "Windows"} <= {r[0] for r in explore.distinct_operating_systems(items, "2025").collect()}


def test_restated_costs_do_not_depend_on_row_order(spark):
    first, last = dt.datetime(2025, 5, 15), dt.datetime(2025, 5, 20)
    rows = [{"ingested_at": t, "lineitem_unblendedcost": c} for t, c in ((first, 3.0), (last, 4.0), (last, 9.0), (first, 2.0))]
    for order in (rows, rows[::-1]):
        (r,) = quality.restated_line_items(line_items(spark, order)).collect()
        assert (r.repeated_ids, r.extra_rows, r.restated_ids, r.restated_cost_change) == (1, 3, 1, 7.0)
