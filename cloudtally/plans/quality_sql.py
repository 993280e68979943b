"""DuckDB reference SQL of the data-quality jobs."""

from cloudtally.operators.rollups_sql import daily_coverage_sql

LATE_BILLED_LINE_ITEMS = """
SELECT modelid, yearmonth, strftime(CAST(lineitem_usagestartdate AS DATE), '%Y%m') AS usage_month,
  COUNT(*) AS line_count, SUM(lineitem_unblendedcost) AS unblended_cost
FROM cur_line_items
WHERE yearmonth <> strftime(CAST(lineitem_usagestartdate AS DATE), '%Y%m')
GROUP BY 1, 2, 3
"""

RECONCILE_DAILY_COVERAGE = f"""
WITH stored AS (
  SELECT modelid, lineitem_usagedate, SUM(lineitem_unblendedcost) AS v FROM stored_daily_coverage
  WHERE lineitem_usagedate BETWEEN DATE '2025-05-01' AND DATE '2025-05-31' GROUP BY 1, 2),
rebuilt AS (
  SELECT modelid, lineitem_usagedate, SUM(lineitem_unblendedcost) AS v
  FROM ({daily_coverage_sql('2025-05-01', '2025-05-31')}) GROUP BY 1, 2)
SELECT coalesce(s.modelid, r.modelid) AS modelid, coalesce(s.lineitem_usagedate, r.lineitem_usagedate) AS lineitem_usagedate,
  s.v AS stored_unblended_cost, r.v AS rebuilt_unblended_cost, r.v - s.v AS diff
FROM stored s FULL OUTER JOIN rebuilt r ON s.modelid = r.modelid AND s.lineitem_usagedate = r.lineitem_usagedate
WHERE (s.v IS NULL) <> (r.v IS NULL) OR (s.v IS NOT NULL AND r.v IS NOT NULL AND abs(r.v - s.v) > 1e-6)
"""

APPROX_DISTINCT_RESOURCES = """
SELECT modelid, yearmonth, CAST(COUNT(DISTINCT lineitem_resourceid) AS DOUBLE) AS resource_count
FROM cur_line_items WHERE lineitem_resourceid IS NOT NULL AND lineitem_resourceid <> ''
GROUP BY 1, 2
"""

RESTATED_LINE_ITEMS = """
WITH per_id AS (
  SELECT modelid, yearmonth, identity_lineitemid, COUNT(*) AS copies,
    COUNT(DISTINCT lineitem_unblendedcost) AS costs,
    arg_max(lineitem_unblendedcost, (ingested_at, lineitem_unblendedcost)) AS latest_cost,
    arg_min(lineitem_unblendedcost, (ingested_at, lineitem_unblendedcost)) AS first_cost
  FROM cur_line_items GROUP BY 1, 2, 3)
SELECT modelid, yearmonth, COUNT(*) AS repeated_ids, SUM(copies - 1) AS extra_rows,
  COUNT(*) FILTER (WHERE costs > 1) AS restated_ids,
  SUM(latest_cost - first_cost) FILTER (WHERE costs > 1) AS restated_cost_change
FROM per_id WHERE copies > 1 GROUP BY 1, 2
"""


def _current_line_items() -> str:
    from cloudtally.schemas import LINE_ITEMS

    names = LINE_ITEMS.fieldNames()
    order = ", ".join(f"{c} DESC NULLS LAST" for c in names)
    return f"""
SELECT {", ".join(names)} FROM (
  SELECT *, row_number() OVER (PARTITION BY modelid, yearmonth, identity_lineitemid ORDER BY ingested_at DESC NULLS LAST, {order}) AS pick
  FROM cur_line_items)
WHERE pick = 1
"""


CURRENT_LINE_ITEMS = _current_line_items()
