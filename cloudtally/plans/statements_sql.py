"""DuckDB reference SQL of the monthly statements: every charge is looked up anew at every close."""

MONTH_CLOSE_STATEMENTS = """
WITH months AS (
  SELECT unnest(generate_series(
    (SELECT min(strptime(yearmonth, '%Y%m')) FROM cur_line_items),
    (SELECT greatest(max(strptime(yearmonth, '%Y%m')), date_trunc('month', max(ingested_at))) FROM cur_line_items),
    INTERVAL 1 MONTH)) AS first_day),
closes AS (
  SELECT strftime(first_day, '%Y%m') AS month, first_day + INTERVAL 1 MONTH + INTERVAL 5 DAY AS closed,
    first_day + INTERVAL 5 DAY AS closed_before FROM months),
at_close AS (
  SELECT modelid, yearmonth, identity_lineitemid, month,
    arg_max(lineitem_unblendedcost, (ingested_at, lineitem_unblendedcost)) AS cost,
    arg_max(lineitem_unblendedcost, (ingested_at, lineitem_unblendedcost)) FILTER (ingested_at < closed_before) AS cost_before,
    bool_or(ingested_at >= closed_before) AS delivered
  FROM cur_line_items JOIN closes ON ingested_at < closed AND yearmonth <= month GROUP BY ALL)
SELECT modelid, month AS statement_month,
  coalesce(sum(cost) FILTER (yearmonth = month), 0) AS charges,
  coalesce(sum(cost - coalesce(cost_before, 0)) FILTER (yearmonth < month), 0) AS adjustments,
  charges + adjustments AS total
FROM at_close GROUP BY ALL
HAVING bool_or(yearmonth = month OR delivered)
"""
