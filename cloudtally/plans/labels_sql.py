"""DuckDB reference SQL of the per-row label jobs (tables registered as views under their names)."""

_HAS_SP = "(savingsplan_savingsplanarn IS NOT NULL AND savingsplan_savingsplanarn <> '')"
_HAS_RI = "(reservation_reservationarn IS NOT NULL AND reservation_reservationarn <> '')"

_CURATED = f"""CASE
    WHEN {_HAS_SP} AND starts_with(lineitem_lineitemtype, 'SavingsPlan') AND savingsplan_offeringtype = 'ComputeSavingsPlans' THEN 'Compute Savings Plan'
    WHEN {_HAS_SP} AND starts_with(lineitem_lineitemtype, 'SavingsPlan') AND savingsplan_offeringtype = 'EC2InstanceSavingsPlans' THEN 'EC2 Instance Savings Plan'
    WHEN {_HAS_RI} AND lineitem_lineitemtype = 'DiscountedUsage' AND pricing_offeringclass = 'standard' THEN 'Standard RI'
    WHEN {_HAS_RI} AND lineitem_lineitemtype = 'DiscountedUsage' AND pricing_offeringclass = 'convertible' THEN 'Convertible RI'
    WHEN contains(lineitem_usagetype, 'Spot') THEN 'Spot'
    WHEN NOT {_HAS_SP} AND NOT {_HAS_RI} AND lineitem_lineitemtype = 'Usage' AND contains(lineitem_usagetype, 'BoxUsage') THEN 'On Demand'
    ELSE 'NA' END"""

_DASHBOARD = f"""CASE
    WHEN {_HAS_SP} AND savingsplan_offeringtype = 'ComputeSavingsPlans' THEN 'Compute Savings Plan'
    WHEN {_HAS_SP} AND savingsplan_offeringtype = 'EC2InstanceSavingsPlans' THEN 'EC2 Savings Plan'
    WHEN {_HAS_SP} THEN 'Savings Plan'
    WHEN {_HAS_RI} AND pricing_offeringclass = 'standard' THEN 'Standard RI'
    WHEN {_HAS_RI} AND pricing_offeringclass = 'convertible' THEN 'Convertible RI'
    WHEN contains(lineitem_usagetype, 'SpotUsage') THEN 'Spot'
    WHEN NOT {_HAS_SP} AND NOT {_HAS_RI} AND lineitem_lineitemtype = 'Usage'
         AND contains(lineitem_usagetype, 'BoxUsage') AND NOT contains(lineitem_usagetype, 'Spot') THEN 'On Demand'
    ELSE 'Other EC2 costs' END"""

_OS_GROUP = """CASE
    WHEN product_operatingsystem IN ('Linux', 'Ubuntu Pro') THEN 'Linux/UNIX'
    WHEN product_operatingsystem IN ('RHEL', 'Red Hat Enterprise Linux with HA') THEN 'RHEL'
    WHEN product_operatingsystem IN ('SUSE', 'Windows') THEN product_operatingsystem
    ELSE 'Unknown/Other' END"""

_INSTANCE_TYPE = "string_split(lineitem_usagetype, ':')[2]"

LABEL_COVERAGE_MONTHLY = """
SELECT identity_lineitemid, yearmonth, modelid,
  CASE WHEN contains(lineitem_usagetype, 'SpotUsage') THEN 'Spot'
       WHEN lineitem_lineitemtype IN ('DiscountedUsage', 'RIFee') THEN 'Reserved'
       WHEN lineitem_lineitemtype IN ('SavingsPlanCoveredUsage', 'SavingsPlanNegation') THEN 'SavingsPlan'
       WHEN lineitem_lineitemtype = 'Usage' AND lineitem_operation = 'RunInstances' THEN 'OnDemand'
       ELSE 'Other' END AS coverage_type
FROM cur_line_items
"""

LABEL_COVERAGE_DASHBOARD = f"""
SELECT identity_lineitemid, yearmonth, modelid, {_DASHBOARD} AS ec2_coverage_type FROM cur_line_items
"""

LABEL_COVERAGE_CURATED = f"""
SELECT identity_lineitemid, yearmonth, modelid, {_CURATED} AS coverage_type FROM cur_line_items
"""

LABEL_COVERAGE_SPOT_FIRST = f"""
SELECT identity_lineitemid, yearmonth, modelid,
  CASE WHEN contains(lineitem_usagetype, 'Spot') THEN 'Spot'
       WHEN ({_CURATED}) <> 'NA' THEN {_CURATED}
       ELSE 'Other' END AS coverage_type
FROM cur_line_items
"""

LABEL_PURCHASE_OPTION = f"""
SELECT identity_lineitemid, yearmonth, modelid,
  CASE WHEN {_HAS_SP} THEN 'SavingsPlan' WHEN {_HAS_RI} THEN 'Reserved'
       WHEN contains(lineitem_usagetype, 'Spot') THEN 'Spot' ELSE 'OnDemand' END AS case_purchase_option
FROM cur_line_items
"""

LABEL_OS_GROUP = f"""
SELECT identity_lineitemid, yearmonth, modelid, product_operatingsystem,
  {_OS_GROUP} AS os_group,
  CASE WHEN product_operatingsystem IN ('Linux', 'Ubuntu Pro') THEN product_operatingsystem ELSE {_OS_GROUP} END AS os_group_detailed
FROM cur_line_items
"""

DERIVE_INSTANCE_TYPE_AND_FAMILY = f"""
SELECT identity_lineitemid, yearmonth, modelid, lineitem_usagetype, product_instancetype,
  {_INSTANCE_TYPE} AS instance_type,
  split_part({_INSTANCE_TYPE}, '.', 1) AS instance_family,
  CASE WHEN contains(lineitem_usagetype, 'SpotUsage') THEN {_INSTANCE_TYPE} ELSE product_instancetype END AS spot_aware_instance_type
FROM cur_line_items
"""

LABEL_SERVICE_AND_OFFERING = """
SELECT identity_lineitemid, yearmonth, modelid,
  CASE WHEN bill_billingentity = 'AWS Marketplace' AND NOT contains(lineitem_lineitemtype, 'Discount') THEN product_productname
       WHEN bill_billingentity = 'AWS' THEN lineitem_productcode END AS Service,
  coalesce(pricing_offeringclass, 'N/A') AS RI_CoverageType,
  coalesce(savingsplan_offeringtype, 'N/A') AS SP_CoverageType
FROM cur_line_items
"""

_AMORTIZED = f"""CASE
    WHEN lineitem_lineitemtype = 'SavingsPlanCoveredUsage' THEN savingsplan_savingsplaneffectivecost
    WHEN lineitem_lineitemtype = 'SavingsPlanRecurringFee' THEN savingsplan_totalcommitmenttodate - savingsplan_usedcommitment
    WHEN lineitem_lineitemtype IN ('SavingsPlanNegation', 'SavingsPlanUpfrontFee') THEN 0.0
    WHEN lineitem_lineitemtype = 'DiscountedUsage' THEN reservation_effectivecost
    WHEN lineitem_lineitemtype = 'RIFee' THEN reservation_unusedamortizedupfrontfeeforbillingperiod + reservation_unusedrecurringfee
    WHEN lineitem_lineitemtype = 'Fee' AND {_HAS_RI} THEN 0.0
    ELSE lineitem_unblendedcost END"""

_UPFRONT = f"""CASE WHEN lineitem_lineitemtype = 'SavingsPlanUpfrontFee' OR (lineitem_lineitemtype = 'Fee' AND {_HAS_RI})
    THEN lineitem_unblendedcost ELSE 0.0 END"""

AMORTIZE_LINE_ITEMS = f"""
SELECT identity_lineitemid, yearmonth, modelid, lineitem_lineitemtype, lineitem_unblendedcost,
  {_AMORTIZED} AS amortized_cost, {_UPFRONT} AS upfront_fee
FROM cur_line_items
"""

USAGE_CALENDAR_FIELDS = """
SELECT identity_lineitemid, yearmonth, modelid, lineitem_usagestartdate,
  CAST(lineitem_usagestartdate AS DATE) AS lineitem_usagedate,
  CAST(date_trunc('week', CAST(lineitem_usagestartdate AS DATE)) AS DATE) + 6 AS week_end_date,
  substr(yearmonth, 1, 4) AS year, substr(yearmonth, 5, 2) AS month
FROM cur_line_items
"""
