"""DuckDB reference SQL of the rollups, and builders for windows of them."""

from cloudtally.plans.labels_sql import _CURATED

_DAY = "CAST(lineitem_usagestartdate AS DATE)"
_ENROLLED = "modelid IN (SELECT model_id FROM tenant_registry WHERE is_enrolled)"
_HEAD = "bill_payeraccountid, bill_billingentity, lineitem_usageaccountid, lineitem_productcode, lineitem_lineitemdescription"
_WIDE_KEYS = f"""{_HEAD}, lineitem_lineitemtype, lineitem_usagetype, lineitem_operation, lineitem_resourceid,
  product_productname, product_instancetype, product_instancefamily, product_productfamily, product_region,
  product_location, product_locationtype, product_availabilityzone, product_databaseengine, product_deploymentoption,
  product_cacheengine, product_enginecode, product_storageclass, product_volumetype, product_usagefamily,
  product_operatingsystem, product_tenancy, product_licensemodel, product_servicename, reservation_reservationarn,
  reservation_effectivecost, reservation_unusedamortizedupfrontfeeforbillingperiod, reservation_unusedrecurringfee,
  reservation_totalreservedunits, reservation_unusedquantity, savingsplan_savingsplanarn, savingsplan_offeringtype,
  savingsplan_totalcommitmenttodate, savingsplan_usedcommitment, savingsplan_savingsplaneffectivecost,
  discount_applied, cost_allocation"""


def daily_coverage_sql(first: str, last: str, tenant_filter: str = _ENROLLED) -> str:
    """Daily coverage rollup of an inclusive day range."""
    return f"""
SELECT {_HEAD}, product_productname, discount_applied,
  SUM(list_price) AS list_price, SUM(lineitem_unblendedcost) AS lineitem_unblendedcost,
  SUM(lineitem_blendedcost) AS lineitem_blendedcost, SUM(effective_cost) AS effective_cost, SUM(savings) AS savings,
  {_CURATED} AS coverage_type, yearmonth, {_DAY} AS lineitem_usagedate, modelid
FROM cur_line_items
WHERE {_DAY} BETWEEN DATE '{first}' AND DATE '{last}' AND yearmonth = strftime({_DAY}, '%Y%m')
  AND lineitem_productcode = 'AmazonEC2' AND cost_allocation = 'Customer' AND {tenant_filter}
GROUP BY ALL
"""


def daily_wide_sql(first: str, last: str) -> str:
    return f"""
SELECT {_WIDE_KEYS},
  SUM(list_price) AS sum_list_price, SUM(lineitem_unblendedcost) AS sum_lineitem_unblendedcost,
  SUM(lineitem_blendedcost) AS sum_lineitem_blendedcost, SUM(effective_cost) AS sum_effective_cost,
  SUM(savings) AS sum_savings, yearmonth, {_DAY} AS lineitem_usagedate, modelid
FROM cur_line_items
WHERE {_DAY} BETWEEN DATE '{first}' AND DATE '{last}' AND yearmonth = strftime({_DAY}, '%Y%m')
  AND cost_allocation = 'Customer' AND {_ENROLLED}
GROUP BY ALL
"""


def cost_history_sql(months: str) -> str:
    return f"""
SELECT {_HEAD}, lineitem_lineitemtype, product_productname, discount_applied,
  SUM(list_price) AS sum_list_price, SUM(lineitem_unblendedcost) AS sum_lineitem_unblendedcost,
  SUM(lineitem_blendedcost) AS sum_lineitem_blendedcost, SUM(effective_cost) AS sum_effective_cost,
  SUM(savings) AS sum_savings, {_DAY} AS lineitem_usagedate,
  CAST(date_trunc('week', {_DAY}) AS DATE) + 6 AS week_end_date, yearmonth, modelid
FROM cur_line_items
WHERE yearmonth IN ({months}) AND cost_allocation = 'Customer' AND {_ENROLLED}
GROUP BY ALL
"""


def monthly_summary_sql(months: str, tenant_filter: str = _ENROLLED) -> str:
    return f"""
SELECT {_HEAD}, lineitem_lineitemtype, product_productname, discount_applied, cost_allocation,
  SUM(lineitem_unblendedcost) AS sum_lineitem_unblendedcost, SUM(lineitem_blendedcost) AS sum_lineitem_blendedcost,
  SUM(list_price) AS sum_list_price, SUM(effective_cost) AS sum_effective_cost, SUM(savings) AS sum_savings,
  product_operatingsystem, yearmonth, modelid
FROM cur_line_items
WHERE yearmonth IN ({months}) AND {tenant_filter}
GROUP BY ALL
"""


DAILY_COVERAGE_ROLLUP = daily_coverage_sql("2025-05-14", "2025-05-14")
DAILY_WIDE_ROLLUP = daily_wide_sql("2025-05-14", "2025-05-14")
COST_HISTORY_ROLLUP = cost_history_sql("'202504'")
MONTHLY_SUMMARY_ROLLUP = monthly_summary_sql("'202504'")
