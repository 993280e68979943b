"""Property test: the label and amortization columns agree with a plain-Python statement of the rules
on random rows drawn from the values that matter, NULL and empty strings included."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cloudtally.functions import amortization, coverage, labels
from tests.builders import line_items

CHARGES = [None, "Usage", "DiscountedUsage", "RIFee", "Fee", "SavingsPlanCoveredUsage", "SavingsPlanNegation",
           "SavingsPlanRecurringFee", "SavingsPlanUpfrontFee", "Tax", "Credit", "usage"]
USAGES = [None, "", "BoxUsage", "BoxUsage:m5.large", "USW2-SpotUsage:c5.large", "Spot-BoxUsage:x", "HeavyUsage:r5.large",
          "ComputeSP:1yrNoUpfront", "Route53-Domains", "spotusage:m5"]
OPS = [None, "", "RunInstances", "RunInstances:0002", "RunInstances:SV001", "ReservedInstances"]
IDS = [None, "", "arn-1"]
RI_CLASSES = [None, "", "standard", "Standard", "convertible"]
SP_TYPES = [None, "", "ComputeSavingsPlans", "EC2InstanceSavingsPlans", "SageMakerSavingsPlans"]
OSES = [None, "", "Linux", "Ubuntu Pro", "RHEL", "Red Hat Enterprise Linux with HA", "SUSE", "Windows", "NA"]
AMOUNTS = [None, 0.0, 1.25, -2.5]

ROW = st.fixed_dictionaries({
    "lineitem_lineitemtype": st.sampled_from(CHARGES),
    "lineitem_usagetype": st.sampled_from(USAGES),
    "lineitem_operation": st.sampled_from(OPS),
    "reservation_reservationarn": st.sampled_from(IDS),
    "savingsplan_savingsplanarn": st.sampled_from(IDS),
    "pricing_offeringclass": st.sampled_from(RI_CLASSES),
    "savingsplan_offeringtype": st.sampled_from(SP_TYPES),
    "product_operatingsystem": st.sampled_from(OSES),
    "lineitem_unblendedcost": st.sampled_from(AMOUNTS),
    "savingsplan_savingsplaneffectivecost": st.sampled_from(AMOUNTS),
    "savingsplan_totalcommitmenttodate": st.sampled_from(AMOUNTS),
    "savingsplan_usedcommitment": st.sampled_from(AMOUNTS),
    "reservation_effectivecost": st.sampled_from(AMOUNTS),
    "reservation_unusedamortizedupfrontfeeforbillingperiod": st.sampled_from(AMOUNTS),
    "reservation_unusedrecurringfee": st.sampled_from(AMOUNTS),
})


def _has(v):
    return v is not None and v != ""


def _in(v, s):
    return v is not None and s in v


def _sub(a, b):
    return None if a is None or b is None else a - b


def _add(a, b):
    return None if a is None or b is None else a + b


def expected(r):
    charge, usage = r["lineitem_lineitemtype"], r["lineitem_usagetype"]
    sp, ri = _has(r["savingsplan_savingsplanarn"]), _has(r["reservation_reservationarn"])
    sp_type, ri_class = r["savingsplan_offeringtype"], r["pricing_offeringclass"]
    if _in(usage, "SpotUsage"):
        monthly = "Spot"
    elif charge in ("DiscountedUsage", "RIFee"):
        monthly = "Reserved"
    elif charge in ("SavingsPlanCoveredUsage", "SavingsPlanNegation"):
        monthly = "SavingsPlan"
    elif charge == "Usage" and r["lineitem_operation"] == "RunInstances":
        monthly = "OnDemand"
    else:
        monthly = "Other"
    if sp and sp_type == "ComputeSavingsPlans":
        dash = "Compute Savings Plan"
    elif sp and sp_type == "EC2InstanceSavingsPlans":
        dash = "EC2 Savings Plan"
    elif sp:
        dash = "Savings Plan"
    elif ri and ri_class == "standard":
        dash = "Standard RI"
    elif ri and ri_class == "convertible":
        dash = "Convertible RI"
    elif _in(usage, "SpotUsage"):
        dash = "Spot"
    elif not sp and not ri and charge == "Usage" and _in(usage, "BoxUsage") and not _in(usage, "Spot"):
        dash = "On Demand"
    else:
        dash = "Other EC2 costs"
    sp_charge = sp and charge is not None and charge.startswith("SavingsPlan")
    if sp_charge and sp_type == "ComputeSavingsPlans":
        curated = "Compute Savings Plan"
    elif sp_charge and sp_type == "EC2InstanceSavingsPlans":
        curated = "EC2 Instance Savings Plan"
    elif ri and charge == "DiscountedUsage" and ri_class == "standard":
        curated = "Standard RI"
    elif ri and charge == "DiscountedUsage" and ri_class == "convertible":
        curated = "Convertible RI"
    elif _in(usage, "Spot"):
        curated = "Spot"
    elif not sp and not ri and charge == "Usage" and _in(usage, "BoxUsage"):
        curated = "On Demand"
    else:
        curated = "NA"
    spot_first = "Spot" if _in(usage, "Spot") else (curated if curated != "NA" else "Other")
    option = "SavingsPlan" if sp else "Reserved" if ri else "Spot" if _in(usage, "Spot") else "OnDemand"
    if charge == "SavingsPlanCoveredUsage":
        amortized = r["savingsplan_savingsplaneffectivecost"]
    elif charge == "SavingsPlanRecurringFee":
        amortized = _sub(r["savingsplan_totalcommitmenttodate"], r["savingsplan_usedcommitment"])
    elif charge in ("SavingsPlanNegation", "SavingsPlanUpfrontFee"):
        amortized = 0.0
    elif charge == "DiscountedUsage":
        amortized = r["reservation_effectivecost"]
    elif charge == "RIFee":
        amortized = _add(r["reservation_unusedamortizedupfrontfeeforbillingperiod"], r["reservation_unusedrecurringfee"])
    elif charge == "Fee" and ri:
        amortized = 0.0
    else:
        amortized = r["lineitem_unblendedcost"]
    upfront = r["lineitem_unblendedcost"] if charge == "SavingsPlanUpfrontFee" or (charge == "Fee" and ri) else 0.0
    os = r["product_operatingsystem"]
    group = ("Linux/UNIX" if os in ("Linux", "Ubuntu Pro") else "RHEL" if os in ("RHEL", "Red Hat Enterprise Linux with HA")
             else os if os in ("SUSE", "Windows") else "Unknown/Other")
    detailed = os if os in ("Linux", "Ubuntu Pro") else group
    return (monthly, dash, curated, spot_first, option, amortized, upfront, group, detailed)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(rows=st.lists(ROW, min_size=40, max_size=120))
def test_rules_match_plain_python(spark, rows):
    df = line_items(spark, rows).select(
        coverage.coverage_monthly(), coverage.coverage_dashboard(), coverage.coverage_curated(),
        coverage.coverage_spot_first(), labels.purchase_option(), amortization.amortized_cost(),
        amortization.upfront_fee(), labels.os_group(), labels.os_group_detailed(),
    )
    got = [tuple(r) for r in df.collect()]
    assert got == [expected(r) for r in rows]
