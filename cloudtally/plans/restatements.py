"""A cost rollup that is kept right from new deliveries alone.

The rollup lives in a folder of its own, with one subfolder for each applied
batch of deliveries. A batch stores the charges it booked or restated, and what
that changed in the rollup, summed by group. It is prepared in a hidden folder
and takes effect by one rename, so it counts as a whole or not at all. Only the
billing months it touches are looked up, and nothing stored before is rewritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudtally import session
from cloudtally.functions.calendar import usage_day
from cloudtally.plans.statements import CHARGE

GROUP = ["modelid", "lineitem_productcode", "usage_day"]
BOOKED = ["ingested_at", "lineitem_productcode", "usage_day", "lineitem_unblendedcost"]
_STATE = "struct<ingested_at: timestamp, lineitem_productcode: string, usage_day: date, lineitem_unblendedcost: double>"
CHARGES_SCHEMA = f"modelid string, yearmonth string, identity_lineitemid string, before {_STATE}, after {_STATE}"
CHANGES_SCHEMA = "modelid string, lineitem_productcode string, usage_day date, charge_count bigint, unblended_cost double"


def _read(spark: SparkSession, store: str, part: str, schema: str) -> DataFrame:
    batches = session.list_folders(spark, store, "batch=*")
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{batch}/{part}" for batch in batches])


def apply_deliveries(spark: SparkSession, store: str, batch_id: str, deliveries: DataFrame) -> bool:
    """Book a batch of delivered line items in the rollup at ``store``; false if it has been applied before.

    A charge counts with the values of its latest delivery; where several tie,
    each column takes its highest value. So copies and deliveries older than the
    booked one change nothing, and batches may come in any order and size. One
    run at a time may write to a store.
    """
    applied = f"{store}/batch={batch_id}"
    if session.path_exists(spark, applied):
        return False
    incoming = deliveries.withColumn("usage_day", usage_day()).select(*CHARGE, *BOOKED)
    months = [r.yearmonth for r in deliveries.select("yearmonth").distinct().collect()]
    known = _read(spark, store, "charges", CHARGES_SCHEMA).where(F.col("yearmonth").isin(months))
    known = known.select(*CHARGE, "after.*").join(incoming, CHARGE, "left_semi")
    versions = known.withColumn("known", F.lit(True)).union(incoming.withColumn("known", F.lit(False)))

    def state(rows: str) -> Column:
        """The latest values among the versions that meet a condition."""
        return F.expr(f"struct({', '.join(f'(max(struct(ingested_at, {c} AS value)) FILTER (WHERE {rows})).value AS {c}' for c in BOOKED)})")

    # Combined per task before the shuffle, so a charge delivered very often does not fill a task.
    charges = versions.groupBy(*CHARGE).agg(state("known").alias("before"), state("true").alias("after"))
    prepared = f"{store}/{session.unique_name('_preparing')}"
    try:
        charges.where("before != after OR before.ingested_at IS NULL").sortWithinPartitions("yearmonth").write.parquet(f"{prepared}/charges")
        booked = spark.read.schema(CHARGES_SCHEMA).parquet(f"{prepared}/charges")
        # A restated charge leaves the group it was booked in, even if its new values belong to another.
        moves = F.array(*[F.struct(F.lit(sign).alias("sign"), F.col(side).alias("row")) for side, sign in (("before", -1), ("after", 1))])
        moved = booked.select("modelid", F.inline(moves)).select("modelid", "sign", "row.*").where("ingested_at IS NOT NULL")
        changes = moved.groupBy(*GROUP).agg(
            F.sum("sign").alias("charge_count"), F.sum(F.col("sign") * F.col("lineitem_unblendedcost")).alias("unblended_cost")
        )
        changes.write.parquet(f"{prepared}/changes")
        session.move_path(spark, prepared, applied)
    except BaseException:
        session.delete_path(spark, prepared)
        raise
    return True


def read_rollup(spark: SparkSession, store: str) -> DataFrame:
    """Charges and their cost per tenant, product and usage day, as of the last applied batch."""
    changes = _read(spark, store, "changes", CHANGES_SCHEMA)
    totals = changes.groupBy(*GROUP).agg(F.sum("charge_count").alias("charge_count"), F.sum("unblended_cost").alias("unblended_cost"))
    return totals.where("charge_count > 0")


def follow_deliveries(spark: SparkSession, store: str, items: DataFrame, first_batch: dt.date) -> DataFrame:
    """Book what arrived before ``first_batch`` at once and each later day's deliveries as a batch; returns the rollup.

    The line items are read once and laid out by day of arrival.
    """
    columns = [*CHARGE, "ingested_at", "lineitem_productcode", "lineitem_usagestartdate", "lineitem_unblendedcost"]
    day = F.greatest(F.to_date("ingested_at"), F.date_sub(F.lit(first_batch), 1)).alias("arrived")
    inbox = session.scratch_path(spark, "deliveries", "by_day")
    items.select(*columns, day).hint("rebalance", "arrived").write.partitionBy("arrived").parquet(inbox)
    for folder in sorted(session.list_folders(spark, inbox, "arrived=*")):
        deliveries = spark.read.schema(items.select(*columns).schema).parquet(folder)
        apply_deliveries(spark, store, folder.rsplit("=", 1)[1], deliveries)
    return read_rollup(spark, store)
