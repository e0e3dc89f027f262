"""The five analytical views: joined performance records at one row per match.

All joins are inner joins on exact text, so orphan ids and campaigns without
performance drop out, and a campaign id exported on two clean rows doubles
its performance rows. The dimension side is joined first (campaigns to
brands and influencers, which do not grow with the feed) and the fact table
joins that once on campaign_id. No join carries a broadcast hint: the
planner broadcasts a side only when its measured size is under the
threshold, and adaptive execution splits the hot campaign's partition.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.functions import exact_pct, exact_ratio

# Joins performance records to rows with a campaign_id.
Attach = Callable[[DataFrame, DataFrame], DataFrame]

# Proxy revenue credited per conversion in the growth view.
VALUE_PER_CONVERSION = 50

EXECUTIVE_COLUMNS = (
    "date", "performance_id", "campaign_id", "brand_id", "brand_name", "industry", "brand_city",
    "influencer_id", "influencer_name", "platform", "influencer_category", "followers_count", "engagement_rate",
    "campaign_type", "campaign_status", "campaign_budget", "campaign_start_date", "campaign_end_date",
    "campaign_duration_days", "is_repeat_brand", "impressions", "clicks", "likes", "comments", "shares",
    "conversions", "revenue_generated", "roi_flag", "revenue_anomaly", "zero_engagement_flag",
)

CAMPAIGN_EFFECTIVENESS_COLUMNS = (
    "date", "performance_id", "campaign_id", "brand_id", "influencer_id", "campaign_type", "campaign_status",
    "campaign_budget", "impressions", "clicks", "conversions", "revenue_generated", "ctr_pct",
    "conversion_rate_pct", "roi_ratio",
)

BRAND_INFLUENCER_VALUE_COLUMNS = (
    "campaign_id", "brand_id", "brand_name", "influencer_id", "influencer_name", "platform", "engagement_rate",
    "followers_count", "campaign_budget", "revenue_generated", "impressions", "clicks", "conversions", "likes",
    "comments", "shares", "is_repeat_brand", "campaign_status",
)

AUDIENCE_TRAFFIC_COLUMNS = (
    "date", "performance_id", "campaign_id", "brand_id", "brand_name", "influencer_id", "influencer_name",
    "platform", "followers_count", "impressions", "clicks", "likes", "comments", "shares", "conversions",
    "campaign_budget", "campaign_type", "campaign_status",
)

GROWTH_COLUMNS = (
    "date", "campaign_id", "campaign_type", "campaign_budget", "impressions", "clicks", "conversions", "likes",
    "comments", "shares", "total_engagement", "revenue",
)


def campaign_dimensions(campaigns: DataFrame, brands: DataFrame, influencers: DataFrame) -> DataFrame:
    """Clean campaigns with their brand and influencer attributes (inner joins)."""
    b = brands.select("brand_id", "brand_name", "industry", F.col("city").alias("brand_city"))
    i = influencers.select(
        "influencer_id", "influencer_name", "platform", F.col("category").alias("influencer_category"),
        "followers_count", "engagement_rate",
    )
    c = campaigns.select(
        "campaign_id", "brand_id", "influencer_id", "campaign_type", "campaign_status", "campaign_budget",
        "campaign_start_date", "campaign_end_date", "campaign_duration_days", "is_repeat_brand",
    )
    return c.join(b, "brand_id").join(i, "influencer_id")


def attach_campaigns(performance: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Clean performance records with the columns of their campaigns (inner join)."""
    return performance.join(campaigns, "campaign_id")


def executive_analytics(
    performance: DataFrame, campaigns: DataFrame, brands: DataFrame, influencers: DataFrame, attach: Attach = attach_campaigns
) -> DataFrame:
    """Each clean performance record with its campaign, brand and influencer (30 columns).

    ``attach`` joins the records to their campaigns; see ``Warehouse`` for one that flags them in the same join.
    """
    return attach(performance, campaign_dimensions(campaigns, brands, influencers)).select(*EXECUTIVE_COLUMNS)


def campaign_effectiveness(performance: DataFrame, campaigns: DataFrame, attach: Attach = attach_campaigns) -> DataFrame:
    """Performance records joined to their campaigns, with per-record CTR, conversion and return ratios."""
    c = campaigns.select("campaign_id", "brand_id", "influencer_id", "campaign_type", "campaign_status", "campaign_budget")
    return attach(performance, c).select(
        *CAMPAIGN_EFFECTIVENESS_COLUMNS[:12],
        exact_pct("clicks", "impressions").alias("ctr_pct"),
        exact_pct("conversions", "clicks").alias("conversion_rate_pct"),
        exact_ratio("revenue_generated", "campaign_budget", 2, num_scale=2, den_scale=2).alias("roi_ratio"),
    )


def brand_influencer_value(executive: DataFrame) -> DataFrame:
    """Partner identities, reach, engagement and money per joined record, without dates."""
    return executive.select(*BRAND_INFLUENCER_VALUE_COLUMNS)


def audience_traffic_quality(executive: DataFrame) -> DataFrame:
    """Reach, engagement, conversions and budget per joined record, without revenue."""
    return executive.select(*AUDIENCE_TRAFFIC_COLUMNS)


def growth_strategy(audience: DataFrame, value_per_conversion: int = VALUE_PER_CONVERSION) -> DataFrame:
    """Audience rows with total engagement and a proxy revenue of a fixed value per conversion."""
    return audience.select(
        "date", "campaign_id", "campaign_type", "campaign_budget", "impressions", "clicks", "conversions", "likes",
        "comments", "shares",
        (F.col("likes") + F.col("comments") + F.col("shares")).alias("total_engagement"),
        (F.col("conversions").cast("decimal(20,0)") * F.lit(value_per_conversion)).cast("decimal(22,2)").alias("revenue"),
    )


def engagement(prefix: str = "") -> F.Column:
    """likes + comments + shares of a row (NULL if any part is NULL)."""
    return F.col(f"{prefix}likes") + F.col(f"{prefix}comments") + F.col(f"{prefix}shares")
