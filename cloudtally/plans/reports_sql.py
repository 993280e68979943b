"""DuckDB reference SQL of the report jobs, with the jobs' standard parameters."""

from cloudtally.plans.labels_sql import _AMORTIZED, _DASHBOARD, _HAS_RI, _HAS_SP, _INSTANCE_TYPE, _OS_GROUP, _UPFRONT

_TENANTS = "('mh0000000001', 'mh0000000003', 'm00000000005')"
_COMPUTE_YEAR = f"""yearmonth LIKE '2025%' AND modelid IN {_TENANTS}
  AND product_productname = 'Amazon Elastic Compute Cloud' AND bill_billingentity = 'AWS'"""
_INSTANCE_USAGE = "(contains(lineitem_usagetype, 'BoxUsage:') OR contains(lineitem_usagetype, 'SpotUsage:') OR contains(lineitem_usagetype, 'HeavyUsage:'))"
_MONTHLY_SUMS = """SUM(lineitem_unblendedcost) AS UnblendedCost, SUM(lineitem_blendedcost) AS BlendedCost,
  SUM(list_price) AS ListPrice, SUM(effective_cost) AS EffectiveCost"""
_DAILY_SUMS = "SUM(lineitem_blendedcost) AS total_blended_cost, SUM(lineitem_unblendedcost) AS total_unblended_cost"
_DAY = "CAST(lineitem_usagestartdate AS DATE)"

MONTHLY_COST_BY_COVERAGE = f"""
SELECT yearmonth, modelid, product_productname,
  CASE WHEN contains(lineitem_usagetype, 'SpotUsage') THEN 'Spot'
       WHEN lineitem_lineitemtype IN ('DiscountedUsage', 'RIFee') THEN 'Reserved'
       WHEN lineitem_lineitemtype IN ('SavingsPlanCoveredUsage', 'SavingsPlanNegation') THEN 'SavingsPlan'
       WHEN lineitem_lineitemtype = 'Usage' AND lineitem_operation = 'RunInstances' THEN 'OnDemand'
       ELSE 'Other' END AS coverage_type,
  {_MONTHLY_SUMS}
FROM cur_line_items
WHERE {_COMPUTE_YEAR}
  AND lineitem_operation IN ('RunInstances', 'SpotUsage', 'SavingsPlanCoveredUsage', 'ReservedInstances', 'DedicatedHostUsage')
GROUP BY 1, 2, 3, 4
ORDER BY yearmonth NULLS LAST, 4 NULLS LAST
"""

MONTHLY_COST_BY_USAGE_TYPE_AND_FAMILY = f"""
SELECT yearmonth, modelid, product_productname, lineitem_usagetype,
  split_part({_INSTANCE_TYPE}, '.', 1) AS instance_family, {_MONTHLY_SUMS}
FROM cur_line_items WHERE {_COMPUTE_YEAR} AND {_INSTANCE_USAGE}
GROUP BY 1, 2, 3, 4, 5
ORDER BY yearmonth NULLS LAST, 4 NULLS LAST
"""

MONTHLY_COST_BY_INSTANCE_TYPE = f"""
SELECT yearmonth, modelid, product_productname, {_INSTANCE_TYPE} AS instance_type, {_MONTHLY_SUMS}
FROM cur_line_items WHERE {_COMPUTE_YEAR} AND {_INSTANCE_USAGE}
GROUP BY 1, 2, 3, 4
ORDER BY yearmonth NULLS LAST, 4 NULLS LAST
"""

MONTHLY_COST_BY_OS_GROUP = f"""
SELECT yearmonth, modelid, product_productname, {_OS_GROUP} AS os_group, {_MONTHLY_SUMS}
FROM cur_line_items WHERE {_COMPUTE_YEAR} AND {_INSTANCE_USAGE}
GROUP BY 1, 2, 3, 4
ORDER BY yearmonth NULLS LAST, 4 NULLS LAST
"""

DAILY_COST_BY_COVERAGE = f"""
SELECT modelid, {_DAY} AS usage_day, {_DASHBOARD} AS ec2_coverage_type, {_DAILY_SUMS}
FROM cur_line_items WHERE {_COMPUTE_YEAR}
GROUP BY 1, 2, 3 ORDER BY modelid, usage_day
"""

DAILY_COST_BY_INSTANCE_TYPE = f"""
SELECT modelid, {_DAY} AS usage_day, product_instancetype, {_DAILY_SUMS}
FROM cur_line_items WHERE {_COMPUTE_YEAR} AND product_instancetype IS NOT NULL
GROUP BY 1, 2, 3 ORDER BY modelid, usage_day
"""

DAILY_COST_BY_ZONE = f"""
SELECT modelid, {_DAY} AS usage_day, lineitem_availabilityzone, {_DAILY_SUMS}
FROM cur_line_items
WHERE {_COMPUTE_YEAR} AND lineitem_availabilityzone IS NOT NULL AND product_instancetype IS NOT NULL
GROUP BY 1, 2, 3 ORDER BY modelid, usage_day
"""

DAILY_COST_BY_TENANCY = f"""
SELECT modelid, {_DAY} AS usage_day, product_tenancy, {_DAILY_SUMS}
FROM cur_line_items
WHERE {_COMPUTE_YEAR} AND product_tenancy IN ('Shared', 'Dedicated', 'Host') AND product_instancetype IS NOT NULL
GROUP BY 1, 2, 3 ORDER BY modelid, usage_day
"""

AMORTIZATION_REPORT = f"""
SELECT bill_billingentity, bill_payeraccountid, lineitem_usageaccountid, {_DAY} AS lineitem_usagedate,
  CASE WHEN bill_billingentity = 'AWS Marketplace' AND NOT contains(lineitem_lineitemtype, 'Discount') THEN product_productname
       WHEN bill_billingentity = 'AWS' THEN lineitem_productcode END AS Service,
  product_instancetype, product_instancefamily,
  CASE WHEN {_HAS_SP} THEN 'SavingsPlan' WHEN {_HAS_RI} THEN 'Reserved'
       WHEN contains(lineitem_usagetype, 'Spot') THEN 'Spot' ELSE 'OnDemand' END AS case_purchase_option,
  coalesce(pricing_offeringclass, 'N/A') AS RI_CoverageType,
  coalesce(savingsplan_offeringtype, 'N/A') AS SP_CoverageType,
  SUM(lineitem_usageamount) AS sum_line_item_usage_amount,
  SUM(lineitem_unblendedcost) AS sum_line_item_unblended_cost,
  SUM({_AMORTIZED}) AS amortized_cost,
  SUM(lineitem_unblendedcost) - SUM({_AMORTIZED}) AS ri_sp_trueup,
  SUM({_UPFRONT}) AS ri_sp_upfront_fees
FROM cur_line_items
WHERE yearmonth = '202504' AND modelid IN {_TENANTS}
  AND lineitem_productcode = 'AmazonEC2' AND lineitem_usagetype <> 'Route53-Domains'
  AND cost_allocation = 'Customer'
  AND lineitem_lineitemtype IN ('Usage', 'DiscountedUsage', 'RIFee', 'Fee', 'SavingsPlanCoveredUsage',
                                'SavingsPlanNegation', 'SavingsPlanRecurringFee', 'SavingsPlanUpfrontFee')
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9, 10
ORDER BY bill_billingentity, lineitem_usagedate, bill_payeraccountid, case_purchase_option,
  product_instancefamily, sum_line_item_unblended_cost DESC
"""


def _exact(col: str, name: str) -> str:
    return f"CAST(ROUND(SUM(CAST({col} AS DECIMAL(28, 10))), 2) AS DOUBLE) AS {name}"


DAILY_DISCOUNT_REPORT = f"""
SELECT modelid, {_DAY} AS date, lineitem_productcode,
  {_exact('list_price', 'list_price')}, {_exact('effective_cost', 'effective_cost')}, {_exact('savings', 'discount')}
FROM cur_line_items
WHERE {_DAY} BETWEEN DATE '2025-05-01' AND DATE '2025-05-31'
  AND yearmonth = strftime({_DAY}, '%Y%m')
  AND modelid IN (SELECT model_id FROM tenant_registry WHERE is_enrolled)
  AND modelid IN {_TENANTS} AND cost_allocation = 'Customer' AND lineitem_productcode = 'AmazonEC2'
GROUP BY 1, 2, 3 ORDER BY date
"""

MONTHLY_DISCOUNT_REPORT = f"""
SELECT modelid, yearmonth, lineitem_productcode, product_operatingsystem,
  substr(yearmonth, 1, 4) AS Year, substr(yearmonth, 5, 2) AS Month,
  {_exact('sum_list_price', 'list_price')}, {_exact('sum_effective_cost', 'effective_cost')},
  {_exact('sum_savings', 'discount')}
FROM stored_monthly_summary
WHERE yearmonth IN ('202501', '202502', '202503') AND modelid IN ('mh0000000001', 'mh0000000002', 'm00000000005')
  AND cost_allocation = 'Customer' AND discount_applied = 'PARTNER'
GROUP BY 1, 2, 3, 4 ORDER BY yearmonth
"""

COMMITMENT_COVERAGE_RATE = f"""
WITH b AS (
  SELECT modelid, yearmonth, pricing_publicondemandcost AS price,
    CASE WHEN lineitem_lineitemtype = 'DiscountedUsage' THEN 'reserved'
         WHEN lineitem_lineitemtype = 'SavingsPlanCoveredUsage' THEN 'savings_plan'
         WHEN contains(lineitem_usagetype, 'SpotUsage') THEN 'spot' ELSE 'on_demand' END AS bucket
  FROM cur_line_items
  WHERE {_COMPUTE_YEAR} AND lineitem_lineitemtype IN ('Usage', 'DiscountedUsage', 'SavingsPlanCoveredUsage')
    AND (contains(lineitem_usagetype, 'BoxUsage:') OR contains(lineitem_usagetype, 'SpotUsage:') OR contains(lineitem_usagetype, 'HeavyUsage:'))),
s AS (
  SELECT modelid, yearmonth,
    coalesce(SUM(price) FILTER (WHERE bucket = 'reserved'), 0.0) AS reserved_cost,
    coalesce(SUM(price) FILTER (WHERE bucket = 'savings_plan'), 0.0) AS savings_plan_cost,
    coalesce(SUM(price) FILTER (WHERE bucket = 'spot'), 0.0) AS spot_cost,
    coalesce(SUM(price) FILTER (WHERE bucket = 'on_demand'), 0.0) AS on_demand_cost
  FROM b GROUP BY 1, 2)
SELECT *, CASE WHEN reserved_cost + savings_plan_cost + spot_cost + on_demand_cost <> 0
  THEN (reserved_cost + savings_plan_cost) / (reserved_cost + savings_plan_cost + spot_cost + on_demand_cost) END AS coverage_rate
FROM s ORDER BY modelid, yearmonth
"""

COMMITMENT_UTILIZATION = f"""
WITH r AS (
  SELECT modelid, yearmonth,
    CASE WHEN {_HAS_SP} THEN 'SavingsPlan' ELSE 'Reserved' END AS commitment_type,
    CASE WHEN {_HAS_SP} THEN savingsplan_savingsplanarn ELSE reservation_reservationarn END AS commitment_id,
    CASE WHEN {_HAS_SP} AND lineitem_lineitemtype = 'SavingsPlanCoveredUsage' THEN savingsplan_savingsplaneffectivecost
         WHEN NOT {_HAS_SP} AND lineitem_lineitemtype = 'DiscountedUsage' THEN reservation_effectivecost END AS used,
    CASE WHEN {_HAS_SP} AND lineitem_lineitemtype = 'SavingsPlanRecurringFee'
           THEN savingsplan_totalcommitmenttodate - savingsplan_usedcommitment
         WHEN NOT {_HAS_SP} AND lineitem_lineitemtype = 'RIFee'
           THEN coalesce(reservation_unusedamortizedupfrontfeeforbillingperiod, 0) + coalesce(reservation_unusedrecurringfee, 0)
         END AS unused
  FROM cur_line_items
  WHERE yearmonth LIKE '2025%' AND modelid IN {_TENANTS} AND ({_HAS_SP} OR {_HAS_RI}))
SELECT modelid, yearmonth, commitment_type, commitment_id,
  coalesce(SUM(used), 0.0) AS used_cost, coalesce(SUM(unused), 0.0) AS unused_cost,
  CASE WHEN coalesce(SUM(used), 0.0) + coalesce(SUM(unused), 0.0) <> 0
    THEN coalesce(SUM(used), 0.0) / (coalesce(SUM(used), 0.0) + coalesce(SUM(unused), 0.0)) END AS utilization
FROM r GROUP BY 1, 2, 3, 4 ORDER BY 1, 2, 3, 4
"""

DAILY_DISCOUNT_REPORT_FROM_ROLLUP = DAILY_DISCOUNT_REPORT
