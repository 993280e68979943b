"""What other ways to buy could save: simulated savings plans, idle reservations that missed on-demand usage, Spot prices."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cloudtally.functions.calendar import month_key, usage_day
from cloudtally.functions.coverage import coverage_dashboard
from cloudtally.functions.labels import instance_type
from cloudtally.plans.statements import CHARGE

LEVELS = tuple(range(10, 101, 10))
# Hours below this are rounding errors of running totals.
LEAST_HOURS = 1e-6


def is_on_demand() -> Column:
    """Usage of compute instances that no commitment covers."""
    return (F.col("lineitem_productcode") == "AmazonEC2") & (coverage_dashboard() == "On Demand")


def simulate_savings_plans(
    items: DataFrame, first: dt.date, last: dt.date, discount: float = 0.28, levels: Sequence[int] = LEVELS
) -> DataFrame:
    """Cost and savings of commitments to ``levels`` percent of average hourly demand, over the days ``first`` to ``last``.

    One plan per tenant, and with a null tenant one that all of them share.
    Hours without usage count: the commitment is paid in them as well. Demand is
    summed by hour before anything else, so a tenant's rows shrink to one per hour.
    """
    hours = 24 * ((last - first).days + 1)
    start = F.col("lineitem_usagestartdate")
    used = items.where(is_on_demand() & usage_day().between(F.lit(first), F.lit(last)))
    hourly = used.groupBy("modelid", F.date_trunc("hour", start).alias("hour")).agg(
        F.sum(F.coalesce("list_price", F.lit(0.0))).alias("demand")
    )
    # The shared plan sees the sum of all tenants in every hour.
    shared = hourly.groupBy("hour").agg(F.sum("demand").alias("demand"))
    buyers = hourly.select("modelid", F.lit(False).alias("shared"), "demand").union(
        shared.select(F.lit(None).cast("string"), F.lit(True), "demand")
    )
    # At most one row per hour of the range and buyer.
    total = F.sum("demand").over(Window.partitionBy("modelid", "shared"))
    capacities = {level: F.col("total") / hours * (level / 100) for level in levels}
    above = buyers.withColumn("total", total).where("total > 0").groupBy("modelid", "shared", "total").agg(
        *[F.sum(F.greatest(F.col("demand") - c, F.lit(0.0))).alias(f"above_{level}") for level, c in capacities.items()]
    )

    def outcome(level: int, capacity: Column) -> Column:
        commitment, rest = capacity * (1 - discount), F.col(f"above_{level}")
        cost = commitment * hours + rest
        return F.struct(
            F.lit(level).alias("level_percent"),
            commitment.alias("hourly_commitment"),
            cost.alias("total_cost"),
            (F.col("total") - cost).alias("savings"),
            ((F.col("total") - rest) / (capacity * hours)).alias("utilization"),
        )

    outcomes = above.withColumn("outcomes", F.array(*[outcome(level, c) for level, c in capacities.items()]))
    best = F.array_max(F.transform("outcomes", lambda o: F.struct(o["savings"].alias("savings"), (-o["level_percent"]).alias("level"))))
    plans = outcomes.withColumn("best", best).select("modelid", "best", F.inline("outcomes"))
    recommended = (F.col("best.savings") > 0) & (F.col("level_percent") == -F.col("best.level"))
    return plans.withColumn("recommended", recommended).drop("best")


def latest_values(items: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every charge once, with the values of its latest delivery; where several tie, each column's highest.

    One aggregate that is combined per task before the shuffle, so repeated
    deliveries of one charge never meet in one place.
    """
    newest = [F.max(F.struct("ingested_at", F.col(c).alias("value")))["value"].alias(c) for c in columns]
    return items.groupBy(*CHARGE).agg(*newest)


def unused_commitment_matches(items: DataFrame) -> DataFrame:
    """On-demand hours that an idle reservation of the same tenant could have covered, and their cost.

    Both sides are laid end to end on one axis of hours: demand by time, idle
    hours by reservation. Where a stretch of demand lies over a stretch of idle
    hours, one covers the other. The ends of all stretches, put in order, cut
    the axis into pieces that belong to one pair each, so no pairs are tried out.
    """
    columns = [
        "lineitem_lineitemtype", "lineitem_productcode", "lineitem_usagetype", "lineitem_usagestartdate", "lineitem_usageamount",
        "lineitem_unblendedcost", "product_region", "product_operatingsystem", "pricing_offeringclass", "savingsplan_offeringtype",
        "savingsplan_savingsplanarn", "reservation_reservationarn", "reservation_unusedquantity",
    ]
    place = {
        "product_region": F.col("product_region"),
        "product_operatingsystem": F.col("product_operatingsystem"),
        "instance_type": instance_type(),
        "month": month_key(usage_day()),
    }
    keys = ["modelid", *place]
    idle = (F.col("lineitem_lineitemtype") == "RIFee") & (F.col("reservation_unusedquantity") > 0)
    demand = is_on_demand() & (F.col("lineitem_usageamount") > 0)
    charges = (
        latest_values(items, columns)
        .withColumns({**place, "idle": F.coalesce(idle, F.lit(False)), "demand": F.coalesce(demand, F.lit(False))})
        .where("idle OR demand")
        .where(" AND ".join(f"{k} <> ''" for k in place))
        .withColumn("hours", F.when(F.col("idle"), F.col("reservation_unusedquantity")).otherwise(F.col("lineitem_usageamount")))
        # Idle hours are used up by month and id, whenever they arose.
        .withColumn("start", F.when(~F.col("idle"), F.col("lineitem_usagestartdate")))
    )
    in_turn = Window.partitionBy(*keys, "idle").orderBy("start", "yearmonth", "identity_lineitemid")
    charge = F.struct("yearmonth", "identity_lineitemid", "reservation_reservationarn", "lineitem_unblendedcost", "hours")
    stretches = charges.select(
        *keys,
        F.sum("hours").over(in_turn.rowsBetween(Window.unboundedPreceding, 0)).alias("end"),
        F.when(F.col("idle"), charge).alias("idle_charge"),
        F.when(~F.col("idle"), charge).alias("usage_charge"),
    )
    # Seen from the far end, each piece belongs to the stretches whose ends were passed last.
    backwards = Window.partitionBy(*keys).orderBy(F.col("end").desc())
    passed = backwards.rowsBetween(Window.unboundedPreceding, 0)
    pieces = stretches.select(
        "modelid",
        (F.col("end") - F.lead("end", 1, 0.0).over(backwards)).alias("covered_hours"),
        F.last("idle_charge", ignorenulls=True).over(passed).alias("i"),
        F.last("usage_charge", ignorenulls=True).over(passed).alias("u"),
    )
    return pieces.where((F.col("covered_hours") > LEAST_HOURS) & F.col("i").isNotNull() & F.col("u").isNotNull()).select(
        "modelid",
        F.col("i.yearmonth").alias("idle_yearmonth"),
        F.col("i.identity_lineitemid").alias("idle_lineitemid"),
        F.col("i.reservation_reservationarn").alias("reservation_reservationarn"),
        F.col("u.yearmonth").alias("usage_yearmonth"),
        F.col("u.identity_lineitemid").alias("usage_lineitemid"),
        "covered_hours",
        (F.col("u.lineitem_unblendedcost") * F.col("covered_hours") / F.col("u.hours")).alias("avoidable_cost"),
    )


def estimate_spot_savings(items: DataFrame) -> DataFrame:
    """On-demand instance usage priced at the Spot price last paid before it, per tenant, region and instance type.

    Any tenant's Spot usage sets the price of its region, instance type and
    operating system. Prices are looked up once per moment at which usage of such
    a kind starts, so what has to be put in order does not grow with the tenants.
    """
    kind = ["product_region", "instance_type", "product_operatingsystem"]
    hours, cost = F.col("lineitem_usageamount"), F.col("lineitem_unblendedcost")
    spot = (coverage_dashboard() == "Spot") & (F.col("lineitem_lineitemtype") == "Usage")
    used = items.where((F.col("lineitem_productcode") == "AmazonEC2") & (hours > 0)).withColumns(
        {"instance_type": instance_type(), "start": F.col("lineitem_usagestartdate"), "spot_price": F.when(spot, cost / hours)}
    )
    demand = used.where(is_on_demand()).groupBy("modelid", *kind, "start").agg(F.sum(hours).alias("hours"), F.sum(cost).alias("cost"))
    moments = used.where(is_on_demand() | spot).groupBy(*kind, "start").agg(F.max("spot_price").alias("spot_price"))
    so_far = Window.partitionBy(*kind).orderBy("start").rowsBetween(Window.unboundedPreceding, 0)
    prices = moments.withColumn("spot_price", F.last("spot_price", ignorenulls=True).over(so_far)).where("spot_price IS NOT NULL")
    priced = F.col("spot_price").isNotNull()
    totals = demand.join(prices, [*kind, "start"], "left").groupBy("modelid", "product_region", "instance_type").agg(
        F.sum("hours").alias("on_demand_hours"),
        F.sum("cost").alias("on_demand_cost"),
        F.sum(F.when(priced, F.col("cost")).otherwise(0.0)).alias("priced_cost"),
        F.sum(F.when(priced, F.col("hours") * F.col("spot_price")).otherwise(0.0)).alias("spot_cost"),
    )
    return totals.withColumn("savings", F.col("priced_cost") - F.col("spot_cost"))
