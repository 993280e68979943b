"""Column lists and Spark schemas of the raw and rolled-up billing tables.

Schemas are passed explicitly on every read so that partition values such as
``yearmonth`` stay text instead of being inferred as integers, and so that the
column order of a write never depends on the input.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S, D, DT, TS = StringType(), DoubleType(), DateType(), TimestampNTZType()

# Account and charge columns that start every rollup.
HEAD = [
    "bill_payeraccountid",
    "bill_billingentity",
    "lineitem_usageaccountid",
    "lineitem_productcode",
    "lineitem_lineitemdescription",
]

# The five precomputed money measures of a line item.
MEASURES = ["list_price", "lineitem_unblendedcost", "lineitem_blendedcost", "effective_cost", "savings"]

_LINE_ITEM_STRINGS = [
    "identity_lineitemid", "yearmonth", "modelid",
]
_LINE_ITEM_TEXT = [
    "bill_payeraccountid", "lineitem_usageaccountid", "bill_billingentity", "lineitem_productcode",
    "product_productname", "product_servicename", "lineitem_lineitemtype", "lineitem_operation",
    "lineitem_usagetype", "product_instancetype", "product_instancefamily", "lineitem_lineitemdescription",
    "lineitem_resourceid", "lineitem_availabilityzone", "product_availabilityzone", "product_region",
    "product_location", "product_operatingsystem", "product_tenancy", "product_productfamily",
    "product_usagefamily", "product_locationtype", "product_marketoption", "product_capacitystatus",
    "product_licensemodel", "product_databaseengine", "product_deploymentoption", "product_cacheengine",
    "product_enginecode", "product_storageclass", "product_volumetype", "reservation_reservationarn",
    "pricing_offeringclass", "savingsplan_savingsplanarn", "savingsplan_offeringtype", "pricing_term",
    "pricing_leasecontractlength", "pricing_purchaseoption", "cost_allocation", "discount_applied",
    "resourcetags",
]
_LINE_ITEM_DOUBLES = [
    "list_price", "pricing_publicondemandcost", "lineitem_unblendedcost", "lineitem_blendedcost",
    "effective_cost", "savings", "lineitem_usageamount", "lineitem_normalizedusageamount",
    "lineitem_unblendedrate", "savingsplan_savingsplanrate", "savingsplan_savingsplaneffectivecost",
    "savingsplan_totalcommitmenttodate", "savingsplan_usedcommitment", "reservation_effectivecost",
    "reservation_unusedamortizedupfrontfeeforbillingperiod", "reservation_unusedrecurringfee",
    "reservation_upfrontvalue", "reservation_recurringfeeforusage", "reservation_amortizedupfrontcostforusage",
    "reservation_netrecurringfeeforusage", "reservation_totalreservedunits", "reservation_unusedquantity",
]

LINE_ITEMS = StructType(
    [StructField(c, S) for c in _LINE_ITEM_STRINGS]
    + [StructField("lineitem_usagestartdate", TS), StructField("lineitem_usageenddate", TS)]
    + [StructField(c, S) for c in _LINE_ITEM_TEXT]
    + [StructField(c, D) for c in _LINE_ITEM_DOUBLES]
    + [StructField("ingested_at", TS)]
)

TENANT_REGISTRY = StructType([
    StructField("registry_id", LongType()),
    StructField("model_id", S),
    StructField("is_enrolled", BooleanType()),
    StructField("display_name", S),
    StructField("updated_at", TS),
])

REGISTRY_ITEM = StructType([
    StructField("model_id", StructType([StructField("S", S), StructField("N", S)])),
    StructField("is_enrolled", StructType([StructField("BOOL", BooleanType())])),
    StructField("note", StructType([StructField("S", S)])),
])

REGISTRY_ITEMS = StructType([StructField("export_seq", LongType()), StructField("item", REGISTRY_ITEM)])


COMMITMENT_PURCHASES = StructType(
    [StructField("purchase_id", LongType())]
    + [StructField(c, S) for c in ("commitment_id", "modelid", "commitment_type", "payment_option")]
    + [StructField(c, DateType()) for c in ("term_start", "term_end")]
    + [StructField(c, D) for c in ("upfront_amount", "hourly_amount")]
    + [StructField("purchased_at", TS)]
)


def _struct(spec: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(n, t) for n, t in spec])


# Daily coverage rollup: one row per day, account, charge and curated coverage type.
DAILY_COVERAGE_PARTITIONS = ["yearmonth", "lineitem_usagedate", "modelid"]
DAILY_COVERAGE = _struct(
    [(c, S) for c in HEAD]
    + [("product_productname", S), ("discount_applied", S)]
    + [(m, D) for m in MEASURES]
    + [("coverage_type", S), ("yearmonth", S), ("lineitem_usagedate", DT), ("modelid", S)]
)

# Daily cost history: one row per day, account and charge type, with the week's end.
COST_HISTORY_PARTITIONS = ["yearmonth", "modelid"]
COST_HISTORY = _struct(
    [(c, S) for c in HEAD]
    + [("lineitem_lineitemtype", S), ("product_productname", S), ("discount_applied", S)]
    + [(f"sum_{m}", D) for m in MEASURES]
    + [("lineitem_usagedate", DT), ("week_end_date", DT), ("yearmonth", S), ("modelid", S)]
)

# Monthly summary: one row per month, account, charge, cost bearer and raw operating system.
# The two sums that older loads kept as FLOAT are widened to DOUBLE so cents are not lost.
MONTHLY_SUMMARY_PARTITIONS = ["yearmonth", "modelid"]
MONTHLY_SUMMARY = _struct(
    [(c, S) for c in HEAD]
    + [("lineitem_lineitemtype", S), ("product_productname", S), ("discount_applied", S), ("cost_allocation", S)]
    + [(f"sum_{m}", D) for m in ["lineitem_unblendedcost", "lineitem_blendedcost", "list_price", "effective_cost", "savings"]]
    + [("product_operatingsystem", S), ("yearmonth", S), ("modelid", S)]
)

# Monthly compute rows: compute line items of one billing month, not aggregated.
MONTHLY_COMPUTE_COLUMNS = [
    "bill_billingentity", "bill_payeraccountid", "lineitem_usageaccountid", "lineitem_productcode",
    "product_productname", "product_instancetype", "product_instancefamily", "lineitem_lineitemtype",
    "lineitem_usagetype", "lineitem_operation", "reservation_reservationarn", "pricing_offeringclass",
    "pricing_term", "pricing_purchaseoption", "savingsplan_savingsplanarn", "savingsplan_offeringtype",
    "savingsplan_totalcommitmenttodate", "savingsplan_usedcommitment", "savingsplan_savingsplaneffectivecost",
    "reservation_effectivecost", "reservation_unusedamortizedupfrontfeeforbillingperiod",
    "reservation_unusedrecurringfee", "lineitem_unblendedcost", "lineitem_blendedcost", "list_price",
    "effective_cost", "savings", "lineitem_lineitemdescription", "cost_allocation", "yearmonth", "modelid",
]
MONTHLY_COMPUTE_PARTITIONS = ["yearmonth", "modelid"]

# Resource-level daily rollup: every grouping column below, then the five sums, then the partitions.
DAILY_WIDE_KEYS = HEAD + [
    "lineitem_lineitemtype", "lineitem_usagetype", "lineitem_operation", "lineitem_resourceid",
    "product_productname", "product_instancetype", "product_instancefamily", "product_productfamily",
    "product_region", "product_location", "product_locationtype", "product_availabilityzone",
    "product_databaseengine", "product_deploymentoption", "product_cacheengine", "product_enginecode",
    "product_storageclass", "product_volumetype", "product_usagefamily", "product_operatingsystem",
    "product_tenancy", "product_licensemodel", "product_servicename", "reservation_reservationarn",
    "reservation_effectivecost", "reservation_unusedamortizedupfrontfeeforbillingperiod",
    "reservation_unusedrecurringfee", "reservation_totalreservedunits", "reservation_unusedquantity",
    "savingsplan_savingsplanarn", "savingsplan_offeringtype", "savingsplan_totalcommitmenttodate",
    "savingsplan_usedcommitment", "savingsplan_savingsplaneffectivecost", "discount_applied", "cost_allocation",
]
DAILY_WIDE_PARTITIONS = ["yearmonth", "lineitem_usagedate", "modelid"]

# Compute dashboard dataset: a 45-column copy of compute line items.
DASHBOARD_COLUMNS = [
    "lineitem_usagestartdate", "lineitem_usageenddate", "lineitem_usageaccountid", "bill_payeraccountid",
    "bill_billingentity", "product_productname", "product_region", "product_instancetype",
    "product_instancefamily", "product_operatingsystem", "product_tenancy", "product_marketoption",
    "product_capacitystatus", "product_usagefamily", "lineitem_lineitemtype", "lineitem_operation",
    "lineitem_usagetype", "lineitem_availabilityzone", "lineitem_lineitemdescription", "lineitem_productcode",
    "reservation_reservationarn", "pricing_offeringclass", "pricing_term", "pricing_leasecontractlength",
    "pricing_purchaseoption", "savingsplan_savingsplanarn", "savingsplan_offeringtype", "lineitem_unblendedcost",
    "lineitem_blendedcost", "lineitem_unblendedrate", "pricing_publicondemandcost", "savingsplan_savingsplanrate",
    "savingsplan_savingsplaneffectivecost", "reservation_effectivecost", "reservation_upfrontvalue",
    "reservation_recurringfeeforusage", "reservation_amortizedupfrontcostforusage",
    "reservation_netrecurringfeeforusage", "list_price", "effective_cost", "lineitem_usageamount",
    "lineitem_normalizedusageamount", "resourcetags", "yearmonth", "modelid",
]

# Compute extract: the 24 columns the amortization report needs.
COMPUTE_EXTRACT_COLUMNS = [
    "lineitem_usagestartdate", "bill_billingentity", "bill_payeraccountid", "lineitem_usageaccountid",
    "product_productname", "lineitem_productcode", "product_instancetype", "product_instancefamily",
    "lineitem_lineitemtype", "lineitem_usagetype", "reservation_reservationarn", "pricing_offeringclass",
    "savingsplan_savingsplanarn", "savingsplan_offeringtype", "lineitem_unblendedcost", "lineitem_usageamount",
    "savingsplan_savingsplaneffectivecost", "savingsplan_totalcommitmenttodate", "savingsplan_usedcommitment",
    "reservation_effectivecost", "reservation_unusedamortizedupfrontfeeforbillingperiod",
    "reservation_unusedrecurringfee", "yearmonth", "modelid",
]


def select_schema(schema: StructType, names: list[str]) -> StructType:
    """Sub-schema of ``schema`` holding ``names`` in that order."""
    return StructType([schema[n] for n in names])


MONTHLY_COMPUTE = select_schema(LINE_ITEMS, MONTHLY_COMPUTE_COLUMNS)
DAILY_WIDE = StructType(
    [LINE_ITEMS[c] for c in DAILY_WIDE_KEYS]
    + [StructField(f"sum_{m}", D) for m in MEASURES]
    + [StructField("yearmonth", S), StructField("lineitem_usagedate", DT), StructField("modelid", S)]
)
DASHBOARD_DATASET = select_schema(LINE_ITEMS, DASHBOARD_COLUMNS)
COMPUTE_EXTRACT = select_schema(LINE_ITEMS, COMPUTE_EXTRACT_COLUMNS)
