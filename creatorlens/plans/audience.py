"""Audience and traffic-quality reports over the audience view (joined records without revenue).

Engagement is likes + comments + shares of a record. Budget sums add a
campaign's budget once per record, as the dashboards define them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.functions import exact_pct, exact_ratio, ratio_compare, safe_divide
from creatorlens.operators.timeseries import running_total
from creatorlens.plans.executive import share_of_keys_with
from creatorlens.plans.views import engagement

BUD = "campaign_budget"

# Engagement per hundred impressions above which a record is high-impact.
HIGH_IMPACT_PCT = "5"
# Engagement per unit of budget above which a campaign is efficient.
EFFICIENT_ENGAGEMENT_PER_BUDGET = "0.75"
# Interaction ratio from which an influencer is in the high-impact segment.
HIGH_IMPACT_INTERACTION = "0.08"

# Labels of the conversion quality signal, in test order.
QUALITY_WEAK = "ENGAGEMENT HIGH BUT CONVERSION QUALITY WEAK"
QUALITY_COSTLY = "COST PER CONVERSION CRITICAL"
QUALITY_HEALTHY = "CONVERSION QUALITY HEALTHY"


def _weighted() -> F.Column:
    """Engagement plus doubly weighted conversions of a record."""
    return engagement() + F.lit(2) * F.col("conversions")


def total_campaign_reach(view: DataFrame) -> DataFrame:
    return view.agg(F.sum("impressions").alias("total_campaign_reach"))


def total_user_engagement(view: DataFrame) -> DataFrame:
    return view.agg(F.sum(engagement()).alias("total_user_engagement"))


def engagement_effectiveness_pct(view: DataFrame) -> DataFrame:
    sums = view.agg(F.sum(engagement()).alias("e"), F.sum("impressions").alias("i"))
    return sums.select(exact_pct("e", "i").alias("engagement_effectiveness_pct"))


def cost_per_click(view: DataFrame) -> DataFrame:
    sums = view.agg(F.sum(BUD).alias("b"), F.sum("clicks").alias("c"))
    return sums.select(exact_ratio("b", "c", 2, num_scale=2).alias("cost_per_click"))


def high_impact_influencer_pct(view: DataFrame) -> DataFrame:
    qualifies = (F.col("impressions") > 0) & ratio_compare(
        engagement() * F.lit(100), "impressions", ">", HIGH_IMPACT_PCT
    )
    return share_of_keys_with(view, qualifies, "high_impact_influencer_pct", key="influencer_id")


def traffic_quality_index(view: DataFrame) -> DataFrame:
    sums = view.agg(F.sum(_weighted()).alias("w"), F.sum("impressions").alias("i"))
    return sums.select(exact_ratio("w", "i", 4).alias("traffic_quality_index"))


def conversion_depth_score(view: DataFrame) -> DataFrame:
    sums = view.agg(F.sum("conversions").alias("v"), F.sum(engagement()).alias("e"))
    return sums.select(exact_ratio("v", "e", 4).alias("conversion_depth_score"))


def efficient_campaigns(view: DataFrame, threshold: float = float(EFFICIENT_ENGAGEMENT_PER_BUDGET)) -> DataFrame:
    sums = view.groupBy("campaign_id").agg(F.sum(engagement()).alias("total_engagement"), F.sum(BUD).alias("b"))
    ranked = sums.select(
        "campaign_id",
        "total_engagement",
        F.col("b").cast("double").alias("total_budget"),
        exact_ratio("total_engagement", "b", 2, den_scale=2).alias("engagement_per_budget"),
    )
    return ranked.filter(F.col("engagement_per_budget") > threshold).orderBy(F.col("engagement_per_budget").desc())


def influencer_engagement_per_follower(view: DataFrame) -> DataFrame:
    sums = view.groupBy("influencer_id").agg(F.sum(engagement()).alias("e"), F.sum("followers_count").alias("f"))
    return sums.select("influencer_id", exact_ratio("e", "f", 4).alias("engagement_per_follower")).orderBy(
        F.col("engagement_per_follower").desc_nulls_last()
    )


def engagement_by_campaign_type(view: DataFrame) -> DataFrame:
    typed = view.filter(F.col("campaign_type").isNotNull() & (F.trim("campaign_type") != ""))
    sums = typed.groupBy("campaign_type").agg(F.sum(engagement()).alias("e"), F.sum("impressions").alias("i"))
    return sums.select("campaign_type", exact_ratio("e", "i", 4).alias("engagement_per_impression")).orderBy(
        F.col("engagement_per_impression").desc_nulls_last()
    )


def campaign_cost_effectiveness(view: DataFrame) -> DataFrame:
    sums = view.groupBy("campaign_id").agg(F.sum(_weighted()).alias("w"), F.sum(BUD).alias("b"))
    return sums.select("campaign_id", exact_ratio("w", "b", 2, den_scale=2).alias("cost_effectiveness_score")).orderBy(
        F.col("cost_effectiveness_score").desc_nulls_last()
    )


def engagement_buildup_curve(view: DataFrame) -> DataFrame:
    """Cumulative engagement of each campaign on every day between its first and last observed dates.

    The sum reached on an observed date holds until the day before the next
    one, so each date is expanded over those days after the sums are made. A
    campaign without any date has one row, without a day and with zero.
    """
    per_day = view.groupBy("campaign_id", "date").agg(F.sum(engagement()).alias("daily"))
    placed = F.col("campaign_id").isNotNull() & F.col("date").isNotNull()
    days = per_day.withColumn("daily", F.when(placed, F.coalesce("daily", F.lit(0))).otherwise(F.lit(0)))
    following = F.lead("date").over(Window.partitionBy("campaign_id").orderBy(F.col("date").asc_nulls_first()))
    curve = running_total(days, ["campaign_id"], "date", "daily", "cumulative_engagement").withColumn("following", following)
    held = F.sequence("date", F.coalesce(F.date_sub("following", 1), "date"))
    return (
        curve.filter("date IS NOT NULL OR following IS NULL")
        .select("campaign_id", F.explode_outer(held).alias("day_date"), F.col("cumulative_engagement").cast("bigint"))
        .orderBy(F.col("campaign_id").asc_nulls_first(), F.col("day_date").asc_nulls_first())
    )


def engagement_health_summary(view: DataFrame) -> DataFrame:
    """One-row audience scorecard."""
    efficient_row = ratio_compare(engagement(), BUD, ">", EFFICIENT_ENGAGEMENT_PER_BUDGET)
    per_campaign = view.groupBy("campaign_id").agg(
        F.sum(engagement()).alias("e"),
        F.sum("impressions").alias("i"),
        F.sum(_weighted()).alias("w"),
        F.sum(BUD).alias("b"),
        F.bool_or(F.coalesce(efficient_row, F.lit(False))).alias("efficient"),
    )
    totals = per_campaign.agg(
        F.count("campaign_id").alias("n"),
        F.sum("e").alias("e"),
        F.sum("i").alias("i"),
        F.sum("w").alias("w"),
        F.sum("b").alias("b"),
        F.count_if("efficient").alias("efficient"),
    )
    return totals.select(
        F.col("n").alias("total_campaigns"),
        F.col("e").alias("total_engagement"),
        F.col("i").alias("total_reach"),
        exact_pct("e", "i").alias("engagement_effectiveness_pct"),
        exact_pct("w", "b", den_scale=2).alias("avg_cost_effectiveness_score"),
        exact_pct("efficient", "n").alias("high_efficiency_campaign_pct"),
    )


def engagement_vs_reach(view: DataFrame) -> DataFrame:
    sums = view.groupBy("campaign_id").agg(
        F.sum("impressions").alias("total_reach"), F.sum(engagement()).alias("total_engagement")
    )
    return sums.orderBy(F.col("total_reach").desc())


def _engaged_and_converted(view: DataFrame) -> DataFrame:
    return view.filter((F.col("conversions") > 0) & (engagement() > 0))


def cost_vs_conversion_quality(view: DataFrame) -> DataFrame:
    sums = _engaged_and_converted(view).groupBy("campaign_id").agg(
        F.sum(BUD).alias("b"), F.sum("conversions").alias("v"), F.sum(engagement()).alias("e")
    )
    return sums.select(
        "campaign_id",
        exact_ratio("b", "v", 2, num_scale=2).alias("cost_per_conversion"),
        exact_ratio("v", "e", 4).alias("conversion_depth_score"),
    ).orderBy(F.col("cost_per_conversion").asc_nulls_first())


def conversion_quality_signal(view: DataFrame) -> DataFrame:
    per_campaign = _engaged_and_converted(view).groupBy("campaign_id").agg(
        safe_divide(F.sum("conversions"), F.sum(engagement())).alias("depth"),
        safe_divide(F.sum(BUD), F.sum("conversions")).alias("cost"),
    )
    means = per_campaign.agg(F.avg("depth").alias("depth"), F.avg("cost").alias("cost"))
    label = (
        F.when(F.col("depth") < 0.03, F.lit(QUALITY_WEAK))
        .when(F.col("cost") > 100, F.lit(QUALITY_COSTLY))
        .otherwise(F.lit(QUALITY_HEALTHY))
    )
    return means.select(label.alias("conversion_quality_signal"))


def engagement_trend(view: DataFrame) -> DataFrame:
    sums = view.groupBy("date").agg(
        F.sum(engagement()).alias("total_engagement"), F.sum("impressions").alias("total_reach")
    )
    return sums.select(
        "date",
        "total_engagement",
        "total_reach",
        exact_pct("total_engagement", "total_reach").alias("engagement_effectiveness_pct"),
    ).orderBy(F.col("date").asc_nulls_first())


def influencer_impact_segments(view: DataFrame) -> DataFrame:
    per_influencer = view.groupBy("influencer_id").agg(
        F.sum(engagement()).alias("e"), F.sum("impressions").alias("i")
    )
    segment = F.when(
        F.coalesce(ratio_compare("e", "i", ">=", HIGH_IMPACT_INTERACTION), F.lit(False)), F.lit("High Impact")
    ).otherwise(F.lit("Others"))
    return per_influencer.groupBy(segment.alias("influencer_segment")).agg(
        F.count(F.lit(1)).alias("influencer_count")
    )
