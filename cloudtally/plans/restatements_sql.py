"""DuckDB reference SQL of the rollup that follows deliveries: a rebuild from all of them."""

APPLY_RESTATEMENTS = """
WITH newest AS (
  SELECT * FROM cur_line_items
  QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY modelid, yearmonth, identity_lineitemid)),
charges AS (
  SELECT modelid, max(lineitem_productcode) AS lineitem_productcode, CAST(max(lineitem_usagestartdate) AS DATE) AS usage_day,
    max(lineitem_unblendedcost) AS cost
  FROM newest GROUP BY modelid, yearmonth, identity_lineitemid)
SELECT modelid, lineitem_productcode, usage_day, count(*) AS charge_count, sum(cost) AS unblended_cost
FROM charges GROUP BY ALL
"""
