"""DuckDB reference SQL of the dashboard jobs, with the jobs' standard parameters."""

from cloudtally.plans.labels_sql import _DASHBOARD, _INSTANCE_TYPE

_COMPUTE_YEAR = """yearmonth LIKE '2025%' AND modelid IN ('mh0000000001', 'mh0000000003', 'm00000000005')
  AND product_productname = 'Amazon Elastic Compute Cloud' AND bill_billingentity = 'AWS'"""
_SUMS = """SUM(lineitem_unblendedcost) AS unblended_cost, SUM(lineitem_blendedcost) AS blended_cost,
  SUM(list_price) AS list_price, SUM(effective_cost) AS effective_cost"""
_DAY = "CAST(lineitem_usagestartdate AS DATE)"
_RESERVATION_TYPE = f"""CASE WHEN pricing_purchaseoption IS NOT NULL AND pricing_purchaseoption <> '' THEN pricing_purchaseoption
    WHEN ({_DASHBOARD}) IN ('Spot', 'On Demand') THEN {_DASHBOARD}
    ELSE 'Other' END"""
_VPC = """CASE WHEN json_valid(resourcetags) AND json_type(resourcetags) = 'OBJECT'
    THEN nullif(TRY(json_extract_string(resourcetags, '$.user_vpc')), '') END"""

COST_OVER_TIME = f"""
SELECT modelid, CAST(date_trunc('week', {_DAY}) AS DATE) + 6 AS period, {_SUMS}
FROM cur_line_items WHERE {_COMPUTE_YEAR} GROUP BY 1, 2
"""

FILTERED_COMPUTE_COSTS = f"""
SELECT modelid, {_DAY} AS usage_day, {_SUMS}
FROM cur_line_items
WHERE {_COMPUTE_YEAR} AND lineitem_availabilityzone IN ('us-east-1a', 'us-west-2b')
  AND ({_DASHBOARD}) IN ('On Demand', 'Spot') AND product_tenancy IN ('Shared')
GROUP BY 1, 2
"""

COST_BY_ACCOUNT = f"""
SELECT modelid, bill_payeraccountid, lineitem_usageaccountid, {_SUMS}
FROM cur_line_items WHERE {_COMPUTE_YEAR} GROUP BY 1, 2, 3
"""

COST_BY_RESERVATION_TYPE = f"""
SELECT modelid, {_RESERVATION_TYPE} AS reservation_type, {_SUMS}
FROM cur_line_items WHERE {_COMPUTE_YEAR} GROUP BY 1, 2
"""

COST_BY_VPC = f"""
SELECT modelid, vpc, {_SUMS}
FROM (SELECT *, {_VPC} AS vpc FROM cur_line_items WHERE {_COMPUTE_YEAR})
WHERE vpc IS NOT NULL GROUP BY 1, 2
"""

COST_BY_REGION_AND_ZONE = f"""
SELECT modelid, product_region, lineitem_availabilityzone, {_SUMS}
FROM cur_line_items WHERE {_COMPUTE_YEAR} GROUP BY 1, 2, 3
"""

COST_BY_INSTANCE_FAMILY = f"""
SELECT modelid, split_part({_INSTANCE_TYPE}, '.', 1) AS instance_family, {_SUMS}
FROM cur_line_items
WHERE {_COMPUTE_YEAR} AND (contains(lineitem_usagetype, 'BoxUsage:') OR contains(lineitem_usagetype, 'SpotUsage:')
                           OR contains(lineitem_usagetype, 'HeavyUsage:'))
GROUP BY 1, 2
"""

COST_MATRIX = f"""
SELECT modelid, strftime({_DAY}, '%Y-%m-%d') AS axis_value, {_DASHBOARD} AS category_value,
  SUM(lineitem_unblendedcost) AS unblended_cost
FROM cur_line_items WHERE {_COMPUTE_YEAR} GROUP BY 1, 2, 3
"""
