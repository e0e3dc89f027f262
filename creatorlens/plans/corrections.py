"""Reports that correct or extend the dashboard definitions, and approximate variants for very large inputs.

The dashboards label a date-over-date change "month over month", compare the
best and worst years as "year over year", and count equal budgets once as
"investment". The reports here compute what those names promise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.functions import exact_pct, exact_ratio
from creatorlens.operators.cleaning import middle_rates
from creatorlens.operators.timeseries import change_from_previous
from creatorlens.plans.growth import month_label
from creatorlens.plans.views import engagement

REV = "revenue_generated"
BUD = "campaign_budget"

# Binary logarithm of the number of values that a distinct-count sketch holds.
DISTINCT_SKETCH_SIZE = 14


def revenue_month_over_month(view: DataFrame) -> DataFrame:
    """Calendar-month revenue and its percent change from the previous month present."""
    monthly = view.filter(F.col("date").isNotNull()).groupBy(month_label().alias("month")).agg(
        F.sum(REV).alias("total")
    )
    changed = change_from_previous(monthly, "month", "total", "revenue_mom_growth_pct", scale=2)
    return changed.select(
        "month", F.col("total").cast("double").alias("monthly_revenue"), "revenue_mom_growth_pct"
    ).orderBy("month")


def revenue_growth_by_year(view: DataFrame) -> DataFrame:
    """Yearly proxy revenue and its percent change from the previous year present (can be negative)."""
    yearly = view.filter(F.col("date").isNotNull()).groupBy(F.year("date").alias("year")).agg(
        F.sum("revenue").alias("total")
    )
    changed = change_from_previous(yearly, "year", "total", "revenue_yoy_growth_pct", scale=2)
    return changed.select(
        F.col("year").cast("int"), F.col("total").cast("double").alias("yearly_revenue"), "revenue_yoy_growth_pct"
    ).orderBy("year")


def campaign_basis_roi(view: DataFrame) -> DataFrame:
    """Investment with each campaign's budget counted once (per distinct budget it carries), and the return on it."""
    investment = (
        view.filter(F.col(BUD).isNotNull()).select("campaign_id", BUD).distinct().agg(F.sum(BUD).alias("b"))
    )
    revenue = view.agg(F.sum(REV).alias("r"))
    b = investment.scalar()
    return revenue.select(
        b.cast("double").alias("total_investment"),
        F.col("r").cast("double").alias("total_revenue"),
        exact_pct(F.col("r") - b, b, 2, num_scale=2, den_scale=2).alias("overall_roi_pct"),
    )


def campaign_kpi_rollup(view: DataFrame) -> DataFrame:
    """One pass of per-campaign totals with click-through and conversion rates."""
    sums = view.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("performance_rows"),
        F.sum("impressions").alias("total_impressions"),
        F.sum("clicks").alias("total_clicks"),
        F.sum(engagement()).alias("total_engagement"),
        F.sum("conversions").alias("total_conversions"),
        F.sum(REV).alias("total_revenue"),
    )
    return sums.select(
        "campaign_id",
        "performance_rows",
        "total_impressions",
        "total_clicks",
        "total_engagement",
        "total_conversions",
        F.col("total_revenue").cast("double"),
        exact_pct("total_clicks", "total_impressions").alias("ctr_pct"),
        exact_pct("total_conversions", "total_clicks").alias("conversion_rate_pct"),
    )


def approx_engagement_median(raw_influencers: DataFrame) -> DataFrame:
    """The lower middle one of the parsed engagement rates, whatever the order of the rows."""
    return middle_rates(raw_influencers).select(F.col("lower").cast("double").alias("median_engagement_rate"))


def approx_platform_influencer_counts(view: DataFrame, sketch_size: int = DISTINCT_SKETCH_SIZE) -> DataFrame:
    """Distinct influencers per platform by theta sketches, in one pass.

    A sketch is exact until it is full and off by about 1% beyond that.
    """
    sketch = F.theta_sketch_agg("influencer_id", sketch_size)
    # A platform whose records all lack an influencer has none.
    return view.groupBy("platform").agg(F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint").alias("influencer_count"))


def campaign_basis_cost_per_conversion(view: DataFrame) -> DataFrame:
    """Budget per conversion with each campaign's budget counted once (per distinct budget it carries).

    The dashboard version adds the budget again for every performance record,
    which inflates the cost by the number of records per campaign.
    """
    budgets = view.filter(F.col(BUD).isNotNull()).select("campaign_id", BUD).distinct().agg(F.sum(BUD).alias("b"))
    b = budgets.scalar()
    conversions = view.agg(F.sum("conversions").alias("v"))
    return conversions.select(
        b.cast("double").alias("total_budget"),
        F.col("v").alias("total_conversions"),
        exact_ratio(b, "v", 2, num_scale=2).alias("cost_per_conversion"),
    )


def avg_spend_per_active_month(view: DataFrame) -> DataFrame:
    """Budget summed per record divided by the number of distinct calendar months (year and month) with records.

    The dashboard version counts month numbers, so June of two years counts once.
    """
    sums = view.agg(F.sum(BUD).alias("b"), F.count_distinct(month_label()).alias("m"))
    return sums.select(
        F.col("m").alias("active_months"),
        exact_ratio("b", "m", 2, num_scale=2).alias("avg_spend_per_active_month"),
    )
