"""Growth reports over the growth view, whose revenue is a proxy: a fixed value per conversion.

Monthly and yearly series group by calendar period of the record date;
records without a date form one more group where the report says so.
Windows over those series run over one row per period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.functions import exact_pct, exact_ratio, ratio_compare, round_double, safe_divide
from creatorlens.plans.executive import share_of_keys_with

BUD = "campaign_budget"

# Labels of the growth risk outlook, in test order.
OUTLOOK_SCALABLE = "HIGHLY SCALABLE – STRONG UNIT ECONOMICS & EXECUTION"
OUTLOOK_LEAKAGE = "FUNNEL LEAKAGE RISK – TARGETED OPTIMIZATION REQUIRED"
OUTLOOK_STABLE = "STABLE GROWTH – DISCIPLINED EXECUTION ADVISED"


def month_label(date: str = "date") -> F.Column:
    """The yyyy-MM text of a date (NULL for a NULL date)."""
    return F.date_format(F.col(date), "yyyy-MM")


def revenue_growth_yoy_pct(view: DataFrame) -> DataFrame:
    """Spread between the best and worst yearly totals as a percent of the worst (order-free)."""
    yearly = view.groupBy(F.year("date").alias("year")).agg(F.sum("revenue").alias("total"))
    spread = yearly.agg(F.max("total").alias("hi"), F.min("total").alias("lo"))
    return spread.select(
        exact_pct(F.col("hi") - F.col("lo"), "lo", 2, num_scale=2, den_scale=2).alias("revenue_growth_yoy_pct")
    )


def ytd_revenue(view: DataFrame) -> DataFrame:
    """Proxy revenue of the latest calendar year present in the data."""
    yearly = view.filter(F.col("date").isNotNull()).groupBy(F.year("date").alias("year")).agg(
        F.sum("revenue").alias("total")
    )
    return yearly.agg(F.max_by("total", "year").cast("double").alias("ytd_revenue"))


def avg_monthly_marketing_spend(view: DataFrame) -> DataFrame:
    sums = view.agg(F.sum(BUD).alias("b"), F.count_distinct(F.month("date")).alias("m"))
    return sums.select(exact_ratio("b", "m", 2, num_scale=2).alias("avg_monthly_marketing_spend"))


def revenue_stability(view: DataFrame) -> DataFrame:
    """Mean of this and the up to two previous present months' proxy revenue."""
    monthly = view.groupBy(month_label().alias("month")).agg(F.sum("revenue").alias("total"))
    w = Window.orderBy(F.col("month").asc_nulls_first()).rowsBetween(-2, Window.currentRow)
    windowed = monthly.select("month", F.sum("total").over(w).alias("s"), F.count("total").over(w).alias("n"))
    return windowed.select(
        "month", exact_ratio("s", "n", 2, num_scale=2).alias("revenue_stability_index")
    ).orderBy(F.col("month").asc_nulls_first())


def revenue_vs_spend(view: DataFrame) -> DataFrame:
    monthly = view.groupBy(month_label().alias("month")).agg(
        F.sum("revenue").cast("double").alias("total_revenue"), F.sum(BUD).cast("double").alias("marketing_spend")
    )
    return monthly.orderBy(F.col("month").asc_nulls_first())


def cumulative_ytd(view: DataFrame) -> DataFrame:
    """Running proxy revenue through the latest year, on every record of that year.

    Daily totals of the year (at most 366 rows, so broadcasting them is
    bounded) are accumulated and joined back to the records; no window runs
    over the records themselves.
    """
    latest = view.agg(F.max(F.year("date"))).scalar()
    # The hash deals the records of one day out over the tasks of the final sort.
    year_rows = view.filter(F.year("date") == latest).select("date", "revenue", F.xxhash64(*view.columns).alias("spread"))
    daily = year_rows.groupBy("date").agg(F.sum("revenue").alias("daily"))
    running = daily.select(
        "date", F.sum("daily").over(Window.orderBy("date")).cast("double").alias("cumulative_ytd_revenue")
    )
    return year_rows.select("date", "spread").join(F.broadcast(running), "date").orderBy("date", "spread").drop("spread")


def conversion_funnel(view: DataFrame) -> DataFrame:
    return view.agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("total_engagement").alias("engagements"),
        F.sum("conversions").alias("conversions"),
    )


def revenue_efficiency_ratio(view: DataFrame) -> DataFrame:
    sums = view.agg(F.sum("revenue").alias("r"), F.sum(BUD).alias("b"))
    return sums.select(exact_ratio("r", "b", 2, num_scale=2, den_scale=2).alias("revenue_efficiency_ratio"))


def funnel_leakage_pct(view: DataFrame) -> DataFrame:
    sums = view.agg(F.sum("clicks").alias("c"), F.sum("conversions").alias("v"))
    return sums.select(exact_pct(F.col("c") - F.col("v"), "c").alias("funnel_leakage_pct"))


def engagement_conversion_strength(view: DataFrame) -> DataFrame:
    sums = view.agg(F.sum("conversions").alias("v"), F.sum("total_engagement").alias("e"))
    return sums.select(exact_ratio("v", "e", 4).alias("engagement_conversion_strength"))


def campaign_type_scalability(view: DataFrame) -> DataFrame:
    typed = view.filter(F.col("campaign_type").isNotNull() & (F.col("campaign_type") != ""))
    sums = typed.groupBy("campaign_type").agg(
        F.sum("revenue").alias("r"), F.count_distinct("campaign_id").alias("n")
    )
    return sums.select("campaign_type", exact_ratio("r", "n", 2, num_scale=2).alias("scalability_score")).orderBy(
        F.col("scalability_score").desc()
    )


def sustainable_campaign_pct(view: DataFrame) -> DataFrame:
    qualifies = F.col(BUD).isNotNull() & (F.col("revenue") > F.col(BUD))
    return share_of_keys_with(view, qualifies, "sustainable_campaign_pct")


def _return_and_conversion(view: DataFrame) -> DataFrame:
    return view.agg(
        F.sum("revenue").alias("r"),
        F.sum(BUD).alias("b"),
        F.sum("conversions").alias("v"),
        F.sum("clicks").alias("c"),
        F.avg("total_engagement").alias("e"),
        F.stddev_pop(BUD).alias("s"),
        F.stddev_pop("revenue").alias("rs"),
        F.avg("revenue").alias("rm"),
    )


def cost_resilience_score(view: DataFrame) -> DataFrame:
    stats = _return_and_conversion(view)
    return stats.select(round_double(safe_divide(safe_divide("r", "b"), "s"), 2).alias("cost_resilience_score"))


def growth_volatility_index(view: DataFrame) -> DataFrame:
    stats = _return_and_conversion(view)
    return stats.select(round_double(safe_divide("rs", "rm"), 2).alias("growth_volatility_index"))


def growth_readiness_score(view: DataFrame) -> DataFrame:
    stats = _return_and_conversion(view)
    score = safe_divide("r", "b") * safe_divide("v", "c") * F.col("e").cast("double") / F.lit(100.0)
    return stats.select(round_double(score, 2).alias("growth_readiness_score"))


def executive_growth_risk_outlook(view: DataFrame) -> DataFrame:
    stats = _return_and_conversion(view)
    label = (
        F.when(ratio_compare("r", "b", ">", "3") & ratio_compare("v", "c", ">", "0.15"), F.lit(OUTLOOK_SCALABLE))
        .when(ratio_compare("v", "c", "<", "0.08"), F.lit(OUTLOOK_LEAKAGE))
        .otherwise(F.lit(OUTLOOK_STABLE))
    )
    return stats.select(label.alias("executive_growth_risk_outlook"))
