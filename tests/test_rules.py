"""Label, amortization and calendar rules on one hand-built row per billing scenario."""

from __future__ import annotations

import datetime as dt

import pytest

from cloudtally.functions import amortization, calendar, coverage, labels, tags
from tests.builders import line_items

CSP, ISP = "Compute Savings Plan", "EC2 Instance Savings Plan"

# (scenario, charge, usage type, operation, ri id, ri class, sp id, sp type)
SCENARIOS = [
    (0, "Usage", "BoxUsage:m5.large", "RunInstances", "", None, "", None),
    (1, "Usage", "USE2-BoxUsage:m5.large", "RunInstances:0002", None, None, None, None),
    (2, "Usage", "SpotUsage:m5.large", "RunInstances:SV001", "", "", "", ""),
    (3, "Usage", "SpotUsage:m5.large", "RunInstances", None, None, None, None),
    (4, "DiscountedUsage", "BoxUsage:m5.large", "RunInstances", "ri-1", "standard", "", None),
    (5, "DiscountedUsage", "BoxUsage:m5.large", "RunInstances", "ri-2", "convertible", None, None),
    (6, "DiscountedUsage", "BoxUsage:m5.large", "RunInstances", "ri-3", "", "", None),
    (7, "RIFee", "HeavyUsage:m5.large", "RunInstances", "ri-1", "standard", "", None),
    (8, "Fee", "HeavyUsage:m5.large", "ReservedInstances", "ri-2", "convertible", "", None),
    (9, "Fee", "Support", "", None, None, "", None),
    (10, "SavingsPlanCoveredUsage", "BoxUsage:m5.large", "RunInstances", "", None, "sp-1", "ComputeSavingsPlans"),
    (11, "SavingsPlanCoveredUsage", "BoxUsage:m5.large", "RunInstances", "", None, "sp-2", "EC2InstanceSavingsPlans"),
    (12, "SavingsPlanCoveredUsage", "BoxUsage:m5.large", "RunInstances", None, None, "sp-3", "OtherSavingsPlans"),
    (13, "SavingsPlanNegation", "BoxUsage:m5.large", "RunInstances", "", None, "sp-1", "ComputeSavingsPlans"),
    (14, "SavingsPlanRecurringFee", "ComputeSP", "", "", None, "sp-1", "ComputeSavingsPlans"),
    (15, "SavingsPlanUpfrontFee", "ComputeSP", "", "", None, "sp-1", "ComputeSavingsPlans"),
    (16, "SavingsPlanCoveredUsage", "SpotUsage:m5.large", "RunInstances", "", None, "sp-1", "ComputeSavingsPlans"),
    (17, "Usage", "Spot-BoxUsage:m5.large", "RunInstances", "", None, "", None),
    (18, "Usage", "BoxUsage", "RunInstances", "", None, "", None),
    (19, "Usage", None, "RunInstances", "", None, "", None),
    (20, "Usage", "Route53-Domains", "Register", "", None, "", None),
    (21, "Tax", "", "", "", None, "", None),
    (22, "Usage", "EBS:VolumeUsage.gp3", "CreateVolume", "", None, "", None),
]

# scenario -> (monthly, dashboard, curated, spot-first, purchase option, amortized, upfront fee)
# Billed cost 1.0, plan effective cost 2.0, reservation effective cost 3.0,
# unused upfront 0.5 + unused recurring 0.25, commitment 10 - used 8.
EXPECTED = {
    0: ("OnDemand", "On Demand", "On Demand", "On Demand", "OnDemand", 1.0, 0.0),
    1: ("Other", "On Demand", "On Demand", "On Demand", "OnDemand", 1.0, 0.0),
    2: ("Spot", "Spot", "Spot", "Spot", "Spot", 1.0, 0.0),
    3: ("Spot", "Spot", "Spot", "Spot", "Spot", 1.0, 0.0),
    4: ("Reserved", "Standard RI", "Standard RI", "Standard RI", "Reserved", 3.0, 0.0),
    5: ("Reserved", "Convertible RI", "Convertible RI", "Convertible RI", "Reserved", 3.0, 0.0),
    6: ("Reserved", "Other EC2 costs", "NA", "Other", "Reserved", 3.0, 0.0),
    7: ("Reserved", "Standard RI", "NA", "Other", "Reserved", 0.75, 0.0),
    8: ("Other", "Convertible RI", "NA", "Other", "Reserved", 0.0, 1.0),
    9: ("Other", "Other EC2 costs", "NA", "Other", "OnDemand", 1.0, 0.0),
    10: ("SavingsPlan", CSP, CSP, CSP, "SavingsPlan", 2.0, 0.0),
    11: ("SavingsPlan", "EC2 Savings Plan", ISP, ISP, "SavingsPlan", 2.0, 0.0),
    12: ("SavingsPlan", "Savings Plan", "NA", "Other", "SavingsPlan", 2.0, 0.0),
    13: ("SavingsPlan", CSP, CSP, CSP, "SavingsPlan", 0.0, 0.0),
    14: ("Other", CSP, CSP, CSP, "SavingsPlan", 2.0, 0.0),
    15: ("Other", CSP, CSP, CSP, "SavingsPlan", 0.0, 1.0),
    16: ("Spot", CSP, CSP, "Spot", "SavingsPlan", 2.0, 0.0),
    17: ("OnDemand", "Other EC2 costs", "Spot", "Spot", "Spot", 1.0, 0.0),
    18: ("OnDemand", "On Demand", "On Demand", "On Demand", "OnDemand", 1.0, 0.0),
    19: ("OnDemand", "Other EC2 costs", "NA", "Other", "OnDemand", 1.0, 0.0),
    20: ("Other", "Other EC2 costs", "NA", "Other", "OnDemand", 1.0, 0.0),
    21: ("Other", "Other EC2 costs", "NA", "Other", "OnDemand", 1.0, 0.0),
    22: ("Other", "Other EC2 costs", "NA", "Other", "OnDemand", 1.0, 0.0),
}


def _scenario_rows(spark):
    rows = []
    for s, charge, usage, op, ri, ri_class, sp, sp_type in SCENARIOS:
        rows.append(
            {
                "identity_lineitemid": str(s),
                "lineitem_lineitemtype": charge,
                "lineitem_usagetype": usage,
                "lineitem_operation": op,
                "reservation_reservationarn": ri,
                "pricing_offeringclass": ri_class,
                "savingsplan_savingsplanarn": sp,
                "savingsplan_offeringtype": sp_type,
                "lineitem_unblendedcost": 1.0,
                "savingsplan_savingsplaneffectivecost": 2.0 if sp else None,
                "reservation_effectivecost": 3.0 if ri else None,
                "reservation_unusedamortizedupfrontfeeforbillingperiod": 0.5 if s == 7 else None,
                "reservation_unusedrecurringfee": 0.25 if s == 7 else None,
                "savingsplan_totalcommitmenttodate": 10.0 if s == 14 else None,
                "savingsplan_usedcommitment": 8.0 if s == 14 else None,
            }
        )
    return line_items(spark, rows)


def test_labels_and_amortization_per_scenario(spark):
    df = _scenario_rows(spark).select(
        "identity_lineitemid",
        coverage.coverage_monthly(),
        coverage.coverage_dashboard(),
        coverage.coverage_curated(),
        coverage.coverage_spot_first(),
        labels.purchase_option(),
        amortization.amortized_cost(),
        amortization.upfront_fee(),
    )
    got = {int(r[0]): tuple(r[1:]) for r in df.collect()}
    for s, expected in EXPECTED.items():
        assert got[s] == expected, f"scenario {s}: {got[s]} != {expected}"


def test_amortization_keeps_nulls(spark):
    rows = [
        {"identity_lineitemid": "a", "lineitem_lineitemtype": "RIFee", "reservation_reservationarn": "ri-1",
         "reservation_unusedamortizedupfrontfeeforbillingperiod": 0.5, "reservation_unusedrecurringfee": None},
        {"identity_lineitemid": "b", "lineitem_lineitemtype": "SavingsPlanRecurringFee",
         "savingsplan_totalcommitmenttodate": 10.0, "savingsplan_usedcommitment": None},
    ]
    got = line_items(spark, rows).select(amortization.amortized_cost()).collect()
    assert [r[0] for r in got] == [None, None]


@pytest.mark.parametrize(
    "usage, itype, family",
    [
        ("USW2-BoxUsage:m5.large", "m5.large", "m5"),
        ("BoxUsage", None, None),
        ("BoxUsage:", "", ""),
        (None, None, None),
        ("a:b.c:d", "b.c", "b"),
        ("SpotUsage:m5", "m5", "m5"),
        ("BoxUsage:x1e.32xlarge", "x1e.32xlarge", "x1e"),
    ],
)
def test_instance_type_and_family(spark, usage, itype, family):
    row = line_items(spark, [{"lineitem_usagetype": usage}]).select(
        labels.instance_type(), labels.instance_family()
    ).first()
    assert (row[0], row[1]) == (itype, family)


def test_spot_aware_instance_type(spark):
    rows = [
        {"lineitem_usagetype": "USE2-SpotUsage:c5.large", "product_instancetype": "m5.large"},
        {"lineitem_usagetype": "BoxUsage:c5.large", "product_instancetype": "m5.large"},
        {"lineitem_usagetype": None, "product_instancetype": ""},
    ]
    got = [r[0] for r in line_items(spark, rows).select(labels.spot_aware_instance_type()).collect()]
    assert got == ["c5.large", "m5.large", ""]


@pytest.mark.parametrize(
    "os, group, detailed",
    [
        ("Linux", "Linux/UNIX", "Linux"),
        ("Ubuntu Pro", "Linux/UNIX", "Ubuntu Pro"),
        ("RHEL", "RHEL", "RHEL"),
        ("Red Hat Enterprise Linux with HA", "RHEL", "RHEL"),
        ("SUSE", "SUSE", "SUSE"),
        ("Windows", "Windows", "Windows"),
        ("NA", "Unknown/Other", "Unknown/Other"),
        ("", "Unknown/Other", "Unknown/Other"),
        (None, "Unknown/Other", "Unknown/Other"),
        ("linux", "Unknown/Other", "Unknown/Other"),
    ],
)
def test_os_groups(spark, os, group, detailed):
    row = line_items(spark, [{"product_operatingsystem": os}]).select(labels.os_group(), labels.os_group_detailed()).first()
    assert (row[0], row[1]) == (group, detailed)


def test_service_and_offering_labels(spark):
    rows = [
        {"bill_billingentity": "AWS Marketplace", "lineitem_lineitemtype": "Usage", "product_productname": "Vendor",
         "pricing_offeringclass": None, "savingsplan_offeringtype": ""},
        {"bill_billingentity": "AWS Marketplace", "lineitem_lineitemtype": "DiscountedUsage",
         "product_productname": "Vendor", "pricing_offeringclass": "standard"},
        {"bill_billingentity": "AWS", "lineitem_productcode": "AmazonEC2"},
        {"bill_billingentity": "Reseller"},
    ]
    got = [tuple(r) for r in line_items(spark, rows).select(
        labels.service(), labels.ri_offering_label(), labels.sp_offering_label()
    ).collect()]
    assert got == [("Vendor", "N/A", ""), (None, "standard", "N/A"), ("AmazonEC2", "N/A", "N/A"), (None, "N/A", "N/A")]


def test_week_end_and_billing_fields(spark):
    rows = [
        {"lineitem_usagestartdate": dt.datetime(2024, 12, 31, 23, 59), "yearmonth": "202501"},
        {"lineitem_usagestartdate": dt.datetime(2025, 1, 5, 0, 0), "yearmonth": "202501"},
        {"lineitem_usagestartdate": dt.datetime(2025, 1, 6, 12, 0), "yearmonth": "202501"},
    ]
    day = calendar.usage_day()
    got = [tuple(r) for r in line_items(spark, rows).select(
        day, calendar.week_end(day), calendar.billing_year(), calendar.billing_month()
    ).collect()]
    assert got == [
        (dt.date(2024, 12, 31), dt.date(2025, 1, 5), "2025", "01"),
        (dt.date(2025, 1, 5), dt.date(2025, 1, 5), "2025", "01"),
        (dt.date(2025, 1, 6), dt.date(2025, 1, 12), "2025", "01"),
    ]


def test_vpc_tag(spark):
    # Made-up tag texts, including broken and non-object JSON.
    rows = [
        {"resourcetags": '{"user_vpc":"vpc-1","user_team":"équipe"}'},
        {"resourcetags": '{"user_vpc":"vpc-é"}'},
        {"resourcetags": "{}"},
        {"resourcetags": None},
        {"resourcetags": '{"user_vpc":""}'},
        {"resourcetags": '["user_vpc"]'},
        {"resourcetags": "not json"},
        {"resourcetags": '{"User_vpc":"vpc-2"}'},
        {"resourcetags": '\n\t {"user_vpc":"vpc-3"}\n'},
        {"resourcetags": '{"user_vpc":"vpc-4"} and more'},
    ]
    got = [r[0] for r in line_items(spark, rows).select(tags.vpc()).collect()]
    assert got == ["vpc-1", "vpc-é", None, None, None, None, None, None, "vpc-3", None]


def test_labels_are_built_in_expressions(spark):
    """No rule falls back to a Python UDF, so all of them stay in generated code."""
    df = _scenario_rows(spark).select(
        coverage.coverage_curated(), labels.instance_family(), amortization.amortized_cost(), tags.vpc()
    )
    plan = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
