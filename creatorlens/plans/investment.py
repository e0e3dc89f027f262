"""Where the money goes and what comes back, with every campaign budget counted once.

A performance record carries its campaign's budget, so adding budgets up over
records counts them many times. The reports here first reduce the records to
one row per campaign and budget, and only then add budgets up: per segment, per
month or per campaign.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.plans.growth import month_label
from creatorlens.plans.views import engagement

SEGMENT_COLUMNS = ("industry", "platform", "influencer_category")
BUD = "campaign_budget"


def unit_ratio(amount: str | Column, units: str) -> Column:
    """``amount`` per unit as an unrounded double; NULL without units."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return amount.cast("double") / F.nullif(F.col(units), F.lit(0)).cast("double")


def roi_pct() -> Column:
    """Return on ``investment`` in percent, unrounded."""
    return unit_ratio(100 * (F.col("revenue") - F.col("investment")), "investment")


def segment_performance_cube(view: DataFrame) -> DataFrame:
    """Campaigns, investment, conversions, revenue and return for all combinations of segment columns, with subtotals.

    ``grouped_by`` names the columns that a row is for, so that a missing
    value is told apart from a subtotal. Records are reduced to one row per
    segment, campaign and budget before the eight groupings multiply them.
    """
    pair = ("campaign_id", BUD)
    base = view.groupBy(*SEGMENT_COLUMNS, *pair).agg(F.sum("conversions").alias("conversions"), F.sum("revenue_generated").alias("revenue"))
    subsets = [subset for size in range(len(SEGMENT_COLUMNS) + 1) for subset in combinations(SEGMENT_COLUMNS, size)]
    named = F.array_join(F.array_compact(F.array(*(F.when(F.grouping(c) == 0, F.lit(c)) for c in SEGMENT_COLUMNS))), "+")
    # Each pair once per group of every subset, then each campaign once.
    pairs = base.groupingSets([[*subset, *pair] for subset in subsets], *SEGMENT_COLUMNS, *pair).agg(
        named.alias("grouped_by"), F.sum("conversions").alias("conversions"), F.sum("revenue").alias("revenue")
    )
    group = ("grouped_by", *SEGMENT_COLUMNS)
    campaigns = pairs.groupBy(*group, "campaign_id").agg(
        F.sum(BUD).alias("investment"), F.sum("conversions").alias("conversions"), F.sum("revenue").alias("revenue")
    )
    totals = campaigns.groupBy(*group).agg(
        F.count("campaign_id").alias("campaigns"), F.sum("investment").alias("investment"),
        F.sum("conversions").alias("conversions"), F.sum("revenue").alias("revenue"),
    )
    return totals.select(
        F.when(F.col("grouped_by") == "", F.lit("all")).otherwise(F.col("grouped_by")).alias("grouped_by"), *SEGMENT_COLUMNS,
        "campaigns", F.col("investment").cast("double"), "conversions", F.col("revenue").cast("double"), roi_pct().alias("roi_pct"),
    )


def campaign_roi_by_month(view: DataFrame) -> DataFrame:
    """Revenue, investment and return per calendar month.

    A budget is split evenly over the months in which its campaign has
    records, so the months add up to the whole investment.
    """
    months = view.where(F.col("date").isNotNull()).groupBy("campaign_id", BUD, month_label().alias("month")).agg(
        F.sum("revenue_generated").alias("revenue")
    )
    # A campaign has one row per month here, a few dozen at most.
    share = F.col(BUD).cast("double") / F.count(F.lit(1)).over(Window.partitionBy("campaign_id", BUD))
    totals = months.withColumn("share", share).groupBy("month").agg(F.sum("revenue").cast("double").alias("revenue"), F.sum("share").alias("investment"))
    return totals.select("month", "revenue", "investment", roi_pct().alias("roi_pct"))


def campaign_spend_efficiency(view: DataFrame) -> DataFrame:
    """Costs per click, engagement and conversion and the return of every campaign, and of all together (NULL id)."""
    pairs = view.groupBy("campaign_id", BUD).agg(
        F.sum("clicks").alias("clicks"), F.sum(engagement()).alias("engagement"), F.sum("conversions").alias("conversions"),
        F.sum("revenue_generated").alias("revenue"),
    )
    sums = [F.sum(name).alias(name) for name in ("clicks", "engagement", "conversions", "revenue")]
    campaigns = pairs.groupBy("campaign_id").agg(F.sum(BUD).alias("investment"), *sums)
    together = campaigns.groupBy(F.lit(None).cast("string").alias("campaign_id")).agg(F.sum("investment").alias("investment"), *sums)
    cost = lambda units: unit_ratio("investment", units)
    return campaigns.unionByName(together).select(
        "campaign_id", F.col("investment").cast("double"), "clicks", "engagement", "conversions", F.col("revenue").cast("double"),
        cost("clicks").alias("cost_per_click"), cost("engagement").alias("cost_per_engagement"),
        cost("conversions").alias("cost_per_conversion"), roi_pct().alias("roi_pct"),
    )


def spend_reallocation_plan(view: DataFrame, change_pct: int = 20) -> DataFrame:
    """How each brand should share the same spend among its platforms to earn the most.

    Every platform keeps what it can't lose, ``100 - change_pct`` percent of
    its investment. The rest goes to the platforms with the best return first,
    each up to ``100 + change_pct`` percent. Platforms are compared in lower
    case; amounts stay decimal up to the end, so plans add up exactly.
    """
    pairs = view.groupBy("brand_id", F.lower("platform").alias("platform"), "campaign_id", BUD).agg(F.sum("revenue_generated").alias("revenue"))
    groups = pairs.groupBy("brand_id", "platform").agg(
        F.sum(BUD).cast("decimal(28,2)").alias("investment"), F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue")
    ).where("investment > 0")
    # In hundredths, equal returns give equal doubles. A brand has one row per platform here.
    returns = groups.withColumn("return_per_unit", (100 * F.col("revenue")).cast("double") / (100 * F.col("investment")).cast("double"))
    brand = Window.partitionBy("brand_id")
    best_first = brand.orderBy(F.col("return_per_unit").desc(), F.col("platform").asc_nulls_last())
    earlier = F.coalesce(F.sum("investment").over(best_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # A hundred times the amount that this platform may add to what it keeps.
    left = change_pct * F.sum("investment").over(brand) - 2 * change_pct * earlier
    added = F.greatest(F.lit(0), F.least(left, 2 * change_pct * F.col("investment")))
    planned = ((100 - change_pct) * F.col("investment") + added).cast("double") / 100
    return returns.withColumn("planned_investment", planned).select(
        "brand_id", "platform", F.col("investment").cast("double"), F.col("revenue").cast("double"), "return_per_unit", "planned_investment",
        (F.col("return_per_unit") * F.col("planned_investment")).alias("expected_revenue"),
    )
