"""Monthly statements as they stood when each billing month closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cloudtally.functions.calendar import month_key

CHARGE = ["modelid", "yearmonth", "identity_lineitemid"]


def month_close_statements(items: DataFrame, close_day: int = 5) -> DataFrame:
    """Each tenant's statement per closed month, with what later deliveries changed booked as adjustments.

    A month closes when day ``close_day`` of the next month ends. Each delivery
    belongs to the first close after its arrival, but never to one before its
    own month's. A charge then has one cost per statement it changes on, and the
    difference from its cost on the statement before is what gets booked, so a
    tenant's totals add up to the latest cost of all its charges.
    """
    arrived = month_key(F.date_sub(F.to_date("ingested_at"), close_day))
    # Deliveries of the same moment are put in order by cost, so row order never matters.
    latest = F.max_by("lineitem_unblendedcost", F.struct("ingested_at", "lineitem_unblendedcost"))
    costs = items.groupBy(*CHARGE, F.greatest("yearmonth", arrived).alias("statement_month")).agg(latest.alias("cost"))
    # One row per charge and statement: even a charge delivered very often has few.
    before = F.lag("cost", 1, 0.0).over(Window.partitionBy(*CHARGE).orderBy("statement_month"))
    booked = costs.withColumn("change", F.col("cost") - before)
    own_month = F.col("yearmonth") == F.col("statement_month")
    return (
        booked.groupBy("modelid", "statement_month")
        .agg(
            F.sum(F.when(own_month, F.col("change")).otherwise(0.0)).alias("charges"),
            F.sum(F.when(own_month, 0.0).otherwise(F.col("change"))).alias("adjustments"),
        )
        .withColumn("total", F.col("charges") + F.col("adjustments"))
    )
