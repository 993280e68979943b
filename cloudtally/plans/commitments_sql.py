"""DuckDB reference SQL of the commitment simulations."""

from cloudtally.plans.labels_sql import LABEL_COVERAGE_DASHBOARD

_COVERAGE = LABEL_COVERAGE_DASHBOARD.split("modelid, ", 1)[1].rsplit(" AS ec2_coverage_type", 1)[0]

SAVINGS_PLAN_SIMULATION = f"""
WITH used AS (
  SELECT modelid, date_trunc('hour', lineitem_usagestartdate) AS hour, coalesce(list_price, 0) AS price
  FROM cur_line_items
  WHERE lineitem_productcode = 'AmazonEC2' AND {_COVERAGE} = 'On Demand'
    AND CAST(lineitem_usagestartdate AS DATE) BETWEEN DATE '2024-12-01' AND DATE '2025-06-30'),
buyers AS (SELECT modelid, 0 AS shared, hour, price FROM used UNION ALL SELECT NULL, 1, hour, price FROM used),
hours AS (SELECT unnest(generate_series(TIMESTAMP '2024-12-01', TIMESTAMP '2025-06-30 23:00', INTERVAL 1 HOUR)) AS hour),
demand AS (
  SELECT b.modelid, b.shared, h.hour, coalesce(sum(u.price), 0) AS demand
  FROM (SELECT DISTINCT modelid, shared FROM buyers) b CROSS JOIN hours h
  LEFT JOIN buyers u ON u.hour = h.hour AND u.shared = b.shared AND u.modelid IS NOT DISTINCT FROM b.modelid GROUP BY ALL),
levels AS (
  SELECT modelid, shared, level, avg(demand) * level / 100 AS capacity
  FROM demand CROSS JOIN (SELECT unnest(generate_series(10, 100, 10)) AS level) GROUP BY modelid, shared, level HAVING avg(demand) > 0),
outcomes AS (
  SELECT l.modelid, l.shared, CAST(level AS INTEGER) AS level_percent, capacity * (1 - 0.28) AS hourly_commitment,
    sum(capacity * (1 - 0.28) + greatest(demand - capacity, 0)) AS total_cost,
    sum(demand - capacity * (1 - 0.28) - greatest(demand - capacity, 0)) AS savings,
    sum(least(demand, capacity)) / sum(capacity) AS utilization
  FROM levels l JOIN demand d ON d.shared = l.shared AND d.modelid IS NOT DISTINCT FROM l.modelid GROUP BY ALL)
SELECT modelid, level_percent, hourly_commitment, total_cost, savings, utilization,
  savings > 0 AND row_number() OVER (PARTITION BY modelid, shared ORDER BY savings DESC, level_percent) = 1 AS recommended
FROM outcomes
"""

UNUSED_COMMITMENT_MATCHES = f"""
WITH newest AS (
  SELECT * FROM cur_line_items
  QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY modelid, yearmonth, identity_lineitemid)),
charges AS (
  SELECT modelid, yearmonth, identity_lineitemid, max(COLUMNS(* EXCLUDE (modelid, yearmonth, identity_lineitemid)))
  FROM newest GROUP BY modelid, yearmonth, identity_lineitemid),
placed AS (
  SELECT *, split_part(lineitem_usagetype, ':', 2) AS instance_type, strftime(lineitem_usagestartdate, '%Y%m') AS month
  FROM charges WHERE product_region <> '' AND product_operatingsystem <> '' AND split_part(lineitem_usagetype, ':', 2) <> ''),
idle AS (
  SELECT *, sum(reservation_unusedquantity) OVER w AS upto, upto - reservation_unusedquantity AS since FROM placed
  WHERE lineitem_lineitemtype = 'RIFee' AND reservation_unusedquantity > 0
  WINDOW w AS (PARTITION BY modelid, product_region, product_operatingsystem, instance_type, month
    ORDER BY yearmonth, identity_lineitemid)),
demand AS (
  SELECT *, sum(lineitem_usageamount) OVER w AS upto, upto - lineitem_usageamount AS since FROM placed
  WHERE lineitem_productcode = 'AmazonEC2' AND {_COVERAGE} = 'On Demand' AND lineitem_usageamount > 0
  WINDOW w AS (PARTITION BY modelid, product_region, product_operatingsystem, instance_type, month
    ORDER BY lineitem_usagestartdate, yearmonth, identity_lineitemid))
SELECT i.modelid, i.yearmonth AS idle_yearmonth, i.identity_lineitemid AS idle_lineitemid, i.reservation_reservationarn,
  d.yearmonth AS usage_yearmonth, d.identity_lineitemid AS usage_lineitemid,
  least(i.upto, d.upto) - greatest(i.since, d.since) AS covered_hours,
  d.lineitem_unblendedcost * covered_hours / d.lineitem_usageamount AS avoidable_cost
FROM idle i JOIN demand d USING (modelid, product_region, product_operatingsystem, instance_type, month)
WHERE least(i.upto, d.upto) - greatest(i.since, d.since) > 0.000001
"""

SPOT_SAVINGS_ESTIMATE = f"""
WITH used AS (
  SELECT modelid, product_region, product_operatingsystem, string_split(lineitem_usagetype, ':')[2] AS instance_type,
    lineitem_usagestartdate AS start, lineitem_usageamount AS hours, lineitem_unblendedcost AS cost, lineitem_lineitemtype AS charge_type,
    {_COVERAGE} AS coverage
  FROM cur_line_items WHERE lineitem_productcode = 'AmazonEC2' AND lineitem_usageamount > 0),
prices AS (
  SELECT product_region, product_operatingsystem, instance_type, start, max(cost / hours) AS price
  FROM used WHERE coverage = 'Spot' AND charge_type = 'Usage' GROUP BY ALL)
SELECT u.modelid, u.product_region, u.instance_type, sum(hours) AS on_demand_hours, sum(cost) AS on_demand_cost,
  coalesce(sum(cost) FILTER (price IS NOT NULL), 0) AS priced_cost, coalesce(sum(hours * price), 0) AS spot_cost,
  priced_cost - spot_cost AS savings
FROM used u ASOF LEFT JOIN prices p ON u.product_region = p.product_region AND u.product_operatingsystem = p.product_operatingsystem
  AND u.instance_type = p.instance_type AND u.start >= p.start
WHERE coverage = 'On Demand' GROUP BY ALL
"""
