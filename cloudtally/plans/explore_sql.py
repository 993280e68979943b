"""DuckDB reference SQL of the exploration jobs that have a fixed result."""

_COMPUTE = "product_productname = 'Amazon Elastic Compute Cloud' AND bill_billingentity = 'AWS'"

DISTINCT_OPERATIONS = f"SELECT DISTINCT lineitem_operation FROM cur_line_items WHERE {_COMPUTE}"

DISTINCT_CHARGE_TYPES = f"SELECT DISTINCT lineitem_lineitemtype FROM cur_line_items WHERE {_COMPUTE}"

DISTINCT_USAGE_TYPES = f"""
SELECT DISTINCT lineitem_usagetype FROM cur_line_items
WHERE {_COMPUTE} AND yearmonth LIKE '2025%' AND contains(lineitem_usagetype, 'Usage')
"""

DISTINCT_OPERATING_SYSTEMS = f"""
SELECT DISTINCT product_operatingsystem AS operating_system FROM cur_line_items
WHERE {_COMPUTE} AND yearmonth LIKE '2025%'
  AND (contains(lineitem_usagetype, 'BoxUsage:') OR contains(lineitem_usagetype, 'SpotUsage:')
       OR contains(lineitem_usagetype, 'HeavyUsage:'))
"""

SPOT_OPERATION_CODES = f"""
SELECT lineitem_operation, COUNT(*) AS line_count, SUM(lineitem_unblendedcost) AS unblended_cost
FROM cur_line_items WHERE {_COMPUTE} AND contains(lineitem_usagetype, 'SpotUsage')
GROUP BY 1
"""
