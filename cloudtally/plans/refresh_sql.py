"""DuckDB reference SQL of the table jobs: the table's rows after each job's standard run.

Standard run: today 2025-06-10, so the default day window is 2025-05-26 to
2025-06-10 and the default month window 202505 to 202506.
"""

from cloudtally.operators.rollups_sql import (
    cost_history_sql,
    daily_coverage_sql,
    daily_wide_sql,
    monthly_summary_sql,
)

_FIRST, _LAST = "2025-05-26", "2025-06-10"
_MONTHS = "'202505', '202506'"
_COMPUTE_COLUMNS = """bill_billingentity, bill_payeraccountid, lineitem_usageaccountid, lineitem_productcode,
  product_productname, product_instancetype, product_instancefamily, lineitem_lineitemtype, lineitem_usagetype,
  lineitem_operation, reservation_reservationarn, pricing_offeringclass, pricing_term, pricing_purchaseoption,
  savingsplan_savingsplanarn, savingsplan_offeringtype, savingsplan_totalcommitmenttodate, savingsplan_usedcommitment,
  savingsplan_savingsplaneffectivecost, reservation_effectivecost,
  reservation_unusedamortizedupfrontfeeforbillingperiod, reservation_unusedrecurringfee, lineitem_unblendedcost,
  lineitem_blendedcost, list_price, effective_cost, savings, lineitem_lineitemdescription, cost_allocation,
  yearmonth, modelid"""
_COMPUTE_FILTER = """lineitem_productcode = 'AmazonEC2' AND lineitem_usagetype <> 'Route53-Domains'
  AND lineitem_lineitemtype IN ('Usage', 'DiscountedUsage', 'RIFee', 'Fee', 'SavingsPlanCoveredUsage',
                                'SavingsPlanNegation', 'SavingsPlanRecurringFee', 'SavingsPlanUpfrontFee')
  AND cost_allocation = 'Customer' AND bill_billingentity IN ('AWS', 'AWS Marketplace')"""


def _monthly_compute(months: str, tenant_filter: str) -> str:
    return f"""
SELECT {_COMPUTE_COLUMNS} FROM cur_line_items
WHERE yearmonth IN ({months}) AND {tenant_filter} AND {_COMPUTE_FILTER}
"""


MONTHLY_COMPUTE_ROWS = _monthly_compute("'202504'", "modelid IN ('mh0000000001', 'mh0000000003')")

REFRESH_DAILY_COVERAGE = f"""
SELECT * FROM stored_daily_coverage WHERE lineitem_usagedate NOT BETWEEN DATE '{_FIRST}' AND DATE '{_LAST}'
UNION ALL
{daily_coverage_sql(_FIRST, _LAST)}
"""

APPEND_DAILY_COVERAGE = f"""
SELECT * FROM stored_daily_coverage
UNION ALL
{daily_coverage_sql(_FIRST, _LAST)}
"""

PURGE_DAILY_PARTITIONS = f"""
SELECT * FROM stored_daily_coverage WHERE lineitem_usagedate NOT BETWEEN DATE '{_FIRST}' AND DATE '{_LAST}'
"""

REFRESH_DAILY_WIDE = daily_wide_sql(_FIRST, _LAST)

REFRESH_COST_HISTORY = cost_history_sql(_MONTHS)

REFRESH_MONTHLY_COMPUTE = _monthly_compute(_MONTHS, "modelid IN (SELECT model_id FROM tenant_registry WHERE is_enrolled)")

REFRESH_MONTHLY_COMPUTE_KV_REGISTRY = _monthly_compute(
    _MONTHS,
    """modelid IN (SELECT item.model_id.S FROM registry_items
                   WHERE item.is_enrolled.BOOL AND item.model_id.S IS NOT NULL AND item.model_id.S <> '')""",
)

REFRESH_MONTHLY_SUMMARY = f"""
SELECT * FROM stored_monthly_summary WHERE yearmonth NOT IN ({_MONTHS})
UNION ALL
{monthly_summary_sql(_MONTHS)}
"""

APPEND_MONTHLY_SUMMARY = f"""
SELECT * FROM stored_monthly_summary
UNION ALL
{monthly_summary_sql("'202504'", "modelid IN ('mh0000000001', 'mh0000000002')")}
"""

PURGE_MONTHLY_PARTITIONS = f"""
SELECT * FROM stored_monthly_summary WHERE yearmonth NOT IN ({_MONTHS})
"""

BUILD_DASHBOARD_DATASET = """
SELECT lineitem_usagestartdate, lineitem_usageenddate, lineitem_usageaccountid, bill_payeraccountid,
  bill_billingentity, product_productname, product_region, product_instancetype, product_instancefamily,
  product_operatingsystem, product_tenancy, product_marketoption, product_capacitystatus, product_usagefamily,
  lineitem_lineitemtype, lineitem_operation, lineitem_usagetype, lineitem_availabilityzone,
  lineitem_lineitemdescription, lineitem_productcode, reservation_reservationarn, pricing_offeringclass,
  pricing_term, pricing_leasecontractlength, pricing_purchaseoption, savingsplan_savingsplanarn,
  savingsplan_offeringtype, lineitem_unblendedcost, lineitem_blendedcost, lineitem_unblendedrate,
  pricing_publicondemandcost, savingsplan_savingsplanrate, savingsplan_savingsplaneffectivecost,
  reservation_effectivecost, reservation_upfrontvalue, reservation_recurringfeeforusage,
  reservation_amortizedupfrontcostforusage, reservation_netrecurringfeeforusage, list_price, effective_cost,
  lineitem_usageamount, lineitem_normalizedusageamount, resourcetags, yearmonth, modelid
FROM cur_line_items
WHERE yearmonth LIKE '2025%' AND modelid IN ('mh0000000001', 'mh0000000003', 'm00000000005')
  AND product_productname = 'Amazon Elastic Compute Cloud' AND bill_billingentity = 'AWS'
"""

BUILD_COMPUTE_EXTRACT = f"""
SELECT lineitem_usagestartdate, bill_billingentity, bill_payeraccountid, lineitem_usageaccountid,
  product_productname, lineitem_productcode, product_instancetype, product_instancefamily, lineitem_lineitemtype,
  lineitem_usagetype, reservation_reservationarn, pricing_offeringclass, savingsplan_savingsplanarn,
  savingsplan_offeringtype, lineitem_unblendedcost, lineitem_usageamount, savingsplan_savingsplaneffectivecost,
  savingsplan_totalcommitmenttodate, savingsplan_usedcommitment, reservation_effectivecost,
  reservation_unusedamortizedupfrontfeeforbillingperiod, reservation_unusedrecurringfee, yearmonth, modelid
FROM cur_line_items WHERE {_COMPUTE_FILTER}
"""

STREAM_DAILY_TENANT_SPEND = """
SELECT modelid, CAST(lineitem_usagestartdate AS DATE) AS usage_day, COUNT(*) AS line_count,
  SUM(lineitem_unblendedcost) AS unblended_cost, SUM(effective_cost) AS effective_cost
FROM cur_line_items GROUP BY 1, 2
"""

STREAM_DAILY_COVERAGE_UPSERT = daily_coverage_sql("1900-01-01", "2999-12-31")
