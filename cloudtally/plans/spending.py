"""Who pays for what, and what stands out: chargeback to teams, cost anomalies, use of commitments over their term."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cloudtally.functions.amortization import amortized_cost
from cloudtally.functions.calendar import month_key, month_start, usage_day
from cloudtally.functions.predicates import is_customer_cost
from cloudtally.functions.tags import tag_value

TEAM_TAG = "user_team"


def team_chargeback(items: DataFrame) -> DataFrame:
    """Each tenant's monthly cost per team, with untagged cost spread over the teams in proportion to their own.

    Only teams with a positive cost of their own share the untagged cost. If a
    month has none, the untagged cost stays in one row without a team.
    """
    team = tag_value(TEAM_TAG)
    costs = (
        items.where(is_customer_cost())
        .groupBy("modelid", "yearmonth", F.when(team != "", team).alias("team"))
        .agg(F.sum(F.coalesce("effective_cost", F.lit(0.0))).alias("cost"))
    )
    month = Window.partitionBy("modelid", "yearmonth")
    own = F.when(F.col("team").isNotNull() & (F.col("cost") > 0), F.col("cost")).otherwise(0.0)
    shares = costs.withColumns(
        {"own": own, "payers": F.sum(own).over(month), "untagged": F.sum(F.when(F.col("team").isNull(), F.col("cost")).otherwise(0.0)).over(month)}
    )
    direct = F.when(F.col("team").isNull(), 0.0).otherwise(F.col("cost"))
    shared = (
        F.when(F.col("team").isNull(), F.col("cost"))
        .when(F.col("own") > 0, F.col("untagged") * F.col("own") / F.col("payers"))
        .otherwise(0.0)
    )
    return (
        shares.where(F.col("team").isNotNull() | (F.col("payers") == 0))
        .select("modelid", "yearmonth", "team", direct.alias("direct_cost"), shared.alias("shared_cost"))
        .withColumn("total_cost", F.col("direct_cost") + F.col("shared_cost"))
    )


def cost_anomalies(items: DataFrame, days: int = 28, deviations: float = 3.0, least_excess: float = 1.0) -> DataFrame:
    """Days on which a tenant's amortized cost for a service is far above that of the ``days`` days before.

    Days without rows cost nothing. The first ``days`` days of the table have
    no full baseline and are never reported.
    """
    keys = ["modelid", "lineitem_productcode", "usage_day"]
    accounts = (
        items.withColumn("usage_day", usage_day())
        .groupBy(*keys, "lineitem_usageaccountid")
        .agg(F.sum(F.coalesce(amortized_cost(), F.lit(0.0))).alias("cost"))
    )
    # The highest cost at six decimals, then the first account in text order.
    top = F.min(F.struct((-F.round("cost", 6)).alias("cost"), "lineitem_usageaccountid"))["lineitem_usageaccountid"]
    daily = accounts.groupBy(*keys).agg(F.sum("cost").alias("cost"), top.alias("top_account"))
    before = Window.partitionBy(*keys[:2]).orderBy(F.unix_date("usage_day")).rangeBetween(-days, -1)
    expected = F.aggregate("baseline", F.lit(0.0), lambda total, c: total + c) / days
    squares = F.aggregate("baseline", F.lit(0.0), lambda total, c: total + (c - F.col("expected_cost")) * (c - F.col("expected_cost")))
    idle = (days - F.size("baseline")) * F.col("expected_cost") * F.col("expected_cost")
    judged = (
        daily.withColumn("baseline", F.collect_list("cost").over(before))
        .withColumn("expected_cost", expected)
        .withColumn("deviation", F.sqrt((squares + idle) / days))
        .withColumn("excess_cost", F.col("cost") - F.col("expected_cost"))
    )
    first = items.agg(F.min(usage_day())).first()[0]
    return judged.where(
        (F.col("excess_cost") > deviations * F.col("deviation"))
        & (F.col("excess_cost") >= least_excess)
        & (F.col("usage_day") >= F.date_add(F.lit(first), days))
    ).select(*keys, "cost", "expected_cost", "excess_cost", "top_account")


def commitment_terms(purchases: DataFrame, items: DataFrame, first: str, last: str) -> DataFrame:
    """For every month of a commitment's term, the cost committed to, the cost used, and their ratio.

    ``first`` and ``last`` are the inclusive months (``yyyyMM``) to report.
    Months without any use are included. Purchases under one id are added up.
    """
    keys = ["modelid", "commitment_id", "month"]
    start, end = F.col("term_start"), F.col("term_end")
    zero = F.lit(0.0)
    per_day = 24 * F.coalesce("hourly_amount", zero) + F.coalesce("upfront_amount", zero) / (F.datediff(end, start) + 1)
    # Only the months reported are spread out, whatever the length of the term.
    from_month = F.greatest(month_start(start), F.to_date(F.lit(first), "yyyyMM"))
    to_month = F.least(month_start(end), F.to_date(F.lit(last), "yyyyMM"))
    months = F.explode(F.expr("sequence(from_month, to_month, interval 1 month)"))
    days = F.datediff(F.least(end, F.last_day("at")), F.greatest(start, F.col("at"))) + 1
    committed = (
        purchases.where(start <= end)
        .withColumns({"per_day": per_day, "from_month": from_month, "to_month": to_month})
        .where("from_month <= to_month")
        .withColumn("at", months)
        .groupBy("modelid", "commitment_id", month_key(F.col("at")).alias("month"))
        .agg(F.sum(F.col("per_day") * days).alias("committed_cost"))
    )
    charge = F.col("lineitem_lineitemtype")
    covered = {
        "DiscountedUsage": ("reservation_reservationarn", "reservation_effectivecost"),
        "SavingsPlanCoveredUsage": ("savingsplan_savingsplanarn", "savingsplan_savingsplaneffectivecost"),
    }
    commitment, cost = (F.coalesce(*[F.when(charge == c, F.col(pair[k])) for c, pair in covered.items()]) for k in range(2))
    used = (
        items.where(charge.isin(*covered))
        .groupBy("modelid", commitment.alias("commitment_id"), month_key(usage_day()).alias("month"))
        .agg(F.sum(cost).alias("used_cost"))
    )
    both = committed.join(used, keys, "left").withColumn("used_cost", F.coalesce("used_cost", zero))
    utilization = F.when(F.col("committed_cost") != 0, F.col("used_cost") / F.col("committed_cost"))
    return both.select(*keys, "committed_cost", "used_cost", utilization.alias("utilization"))
