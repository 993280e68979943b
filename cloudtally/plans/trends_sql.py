"""DuckDB reference SQL of cost change drivers: one statement per grouping, from the narrowest to the widest."""

_DIMS = ["lineitem_usageaccountid", "lineitem_productcode", "product_region"]
_GROUPINGS = ["111", "110", "101", "011", "100", "010", "001"]


def _passes() -> str:
    steps = []
    for n, flags in enumerate(_GROUPINGS):
        dims = [d for d, used in zip(_DIMS, flags) if used == "1"]
        names = ", ".join(d if d in dims else f"NULL AS {d}" for d in _DIMS)
        steps.append(f"""
drivers{n} AS (
  SELECT modelid, yearmonth, {names}, sum(change) AS cost_change FROM left{n} JOIN totals USING (modelid, yearmonth)
  GROUP BY modelid, yearmonth, {", ".join(dims)}, total
  HAVING abs(sum(change)) > 0.000001 AND abs(sum(change)) >= 0.1 * total - 0.000000001),
left{n + 1} AS (SELECT * FROM left{n} ANTI JOIN drivers{n} USING (modelid, yearmonth, {", ".join(dims)})),""")
    return "".join(steps)


COST_CHANGE_DRIVERS = f"""
WITH costs AS (
  SELECT modelid, strptime(yearmonth, '%Y%m') AS month, lineitem_usageaccountid, lineitem_productcode,
    coalesce(product_region, '') AS product_region, sum(lineitem_unblendedcost) AS cost FROM cur_line_items GROUP BY ALL),
changes AS (
  SELECT modelid, month, lineitem_usageaccountid, lineitem_productcode, product_region, cost AS change FROM costs
  UNION ALL SELECT modelid, month + INTERVAL 1 MONTH, lineitem_usageaccountid, lineitem_productcode, product_region, -cost FROM costs),
left0 AS (
  SELECT modelid, strftime(month, '%Y%m') AS yearmonth, lineitem_usageaccountid, lineitem_productcode, product_region, sum(change) AS change
  FROM changes WHERE month IN (SELECT month FROM costs) AND month > (SELECT min(month) FROM costs) GROUP BY ALL),
totals AS (SELECT modelid, yearmonth, sum(abs(change)) AS total FROM left0 GROUP BY ALL),{_passes()}
rest AS (
  SELECT modelid, yearmonth, NULL, NULL, NULL, coalesce(sum(l.change), 0)
  FROM totals LEFT JOIN left{len(_GROUPINGS)} l USING (modelid, yearmonth) GROUP BY modelid, yearmonth)
{" UNION ALL ".join(f"SELECT * FROM drivers{n}" for n in range(len(_GROUPINGS)))} UNION ALL SELECT * FROM rest
"""
