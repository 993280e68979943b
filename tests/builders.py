"""Build small line-item and registry frames for tests.

All values are made up for the tests; unset columns are NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cloudtally import schemas


def line_items(spark: SparkSession, rows: list[dict]) -> DataFrame:
    names = schemas.LINE_ITEMS.fieldNames()
    defaults = {
        "identity_lineitemid": "li",
        "yearmonth": "202505",
        "modelid": "t1",
        "lineitem_usagestartdate": dt.datetime(2025, 5, 14, 3),
        "lineitem_usageenddate": dt.datetime(2025, 5, 14, 4),
        "bill_payeraccountid": "111111111111",
        "lineitem_usageaccountid": "222222222222",
        "bill_billingentity": "AWS",
        "lineitem_productcode": "AmazonEC2",
        "product_productname": "Amazon Elastic Compute Cloud",
        "lineitem_lineitemtype": "Usage",
        "cost_allocation": "Customer",
        "lineitem_unblendedcost": 1.0,
        "lineitem_usageamount": 1.0,
    }
    data = [tuple({**defaults, **r}.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, schemas.LINE_ITEMS)


def registry(spark: SparkSession, rows: list[tuple[str, bool | None]]) -> DataFrame:
    data = [(i, m, e, f"name {i}", dt.datetime(2024, 1, 1)) for i, (m, e) in enumerate(rows)]
    return spark.createDataFrame(data, schemas.TENANT_REGISTRY)
