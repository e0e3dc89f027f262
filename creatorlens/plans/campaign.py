"""Campaign-effectiveness reports over the campaign view (performance joined to campaigns only).

The view's per-record ratios (ctr_pct, conversion_rate_pct, roi_ratio) are
already rounded to two places; reports that average or multiply them do so
on those rounded values. Budget sums here add a campaign's budget once per
performance record, as the dashboards define them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.functions import exact_pct, exact_ratio, round_double, safe_divide
from creatorlens.operators.timeseries import (
    change_from_previous,
    daily_totals,
    expand_days,
    fill_and_accumulate,
)

REV = "revenue_generated"
BUD = "campaign_budget"

# Labels of the conversion and revenue diagnostic, in test order.
DIAGNOSTIC_CONCENTRATED = "REVENUE HIGHLY CONCENTRATED – OPTIMIZATION REQUIRED"
DIAGNOSTIC_COSTLY = "COST PER CONVERSION CRITICAL – SPEND INEFFICIENCY DETECTED"
DIAGNOSTIC_OPTIMIZED = "HIGHLY OPTIMIZED CONVERSION ENGINE"
DIAGNOSTIC_STABLE = "PERFORMANCE STABLE WITH OPTIMIZATION POTENTIAL"


def _two_places(c: str | F.Column) -> F.Column:
    """A view ratio (a double holding a two-place value) as an exact decimal."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("decimal(20,2)")


def total_conversions(view: DataFrame) -> DataFrame:
    return view.agg(F.sum("conversions").alias("total_conversions"))


def total_clicks(view: DataFrame) -> DataFrame:
    return view.agg(F.sum("clicks").alias("total_clicks"))


def overall_conversion_rate_pct(view: DataFrame) -> DataFrame:
    sums = view.agg(F.sum("conversions").alias("v"), F.sum("clicks").alias("c"))
    return sums.select(exact_pct("v", "c").alias("overall_conversion_rate_pct"))


def cost_per_conversion(view: DataFrame) -> DataFrame:
    sums = view.agg(F.sum(BUD).alias("b"), F.sum("conversions").alias("v"))
    return sums.select(exact_ratio("b", "v", 2, num_scale=2).alias("cost_per_conversion"))


def revenue_period_growth(view: DataFrame) -> DataFrame:
    """Percent change of total revenue from the previous observed date (NULL date first)."""
    per_date = view.groupBy("date").agg(F.sum(REV).alias("total"))
    return (
        change_from_previous(per_date, "date", "total", "revenue_mom_growth_pct", scale=2)
        .select("date", "revenue_mom_growth_pct")
        .orderBy(F.col("date").asc_nulls_first())
    )


def campaign_revenue(view: DataFrame, name: str = "revenue_per_campaign") -> DataFrame:
    return view.groupBy("campaign_id").agg(F.round(F.sum(REV), 2).cast("double").alias(name))


def top_campaigns(view: DataFrame, k: int = 10) -> DataFrame:
    totals = campaign_revenue(view, "total_revenue")
    return totals.orderBy(F.col("total_revenue").desc(), F.col("campaign_id").asc_nulls_last()).limit(k)


def daily_conversion_rate(view: DataFrame) -> DataFrame:
    per_date = view.groupBy("date").agg(F.sum("conversions").alias("v"), F.sum("clicks").alias("c"))
    return per_date.select("date", exact_pct("v", "c").alias("daily_conversion_rate_pct")).orderBy(
        F.col("date").asc_nulls_first()
    )


def spend_vs_conversion(view: DataFrame) -> DataFrame:
    per_pair = view.groupBy("campaign_id", BUD).agg(F.sum("conversions").alias("v"), F.sum("clicks").alias("c"))
    return per_pair.select("campaign_id", BUD, exact_pct("v", "c").alias("conversion_efficiency_pct"))


def conversion_waste_ratio_pct(view: DataFrame) -> DataFrame:
    sums = view.agg(F.sum("clicks").alias("c"), F.sum("conversions").alias("v"))
    return sums.select(exact_pct(F.col("c") - F.col("v"), "c").alias("conversion_waste_ratio_pct"))


def revenue_per_click_power(view: DataFrame) -> DataFrame:
    sums = view.agg(F.sum(REV).alias("r"), F.sum("clicks").alias("c"))
    return sums.select(exact_ratio("r", "c", 2, num_scale=2).alias("revenue_per_click_power"))


def conversion_leverage_index(view: DataFrame) -> DataFrame:
    sums = view.agg(F.sum("conversions").alias("v"), F.sum(REV).alias("r"), F.sum("clicks").alias("c"))
    product = F.col("v").cast("decimal(38,0)") * F.col("r")
    return sums.select(exact_ratio(product, "c", 2, num_scale=2).alias("conversion_leverage_index"))


def revenue_dependence_index(view: DataFrame) -> DataFrame:
    """Share of revenue from campaigns earning strictly more than the mean campaign.

    "Above the mean" is tested as total * count > sum of totals, so the mean
    is never rounded; the sum and count come from one scalar subquery.
    """
    totals = view.groupBy("campaign_id").agg(F.sum(REV).alias("total"))
    overall = totals.agg(F.struct(F.sum("total").alias("s"), F.count(F.lit(1)).alias("n")).alias("o")).scalar()
    above = F.col("total") * overall.getField("n") > overall.getField("s")
    sums = totals.agg(
        F.sum(F.when(above, F.col("total")).otherwise(F.lit(0))).alias("top"), F.sum("total").alias("all")
    )
    return sums.select(exact_pct("top", "all", 2, num_scale=2, den_scale=2).alias("revenue_dependence_index"))


def campaign_efficiency_frontier_score(view: DataFrame) -> DataFrame:
    means = view.agg(
        F.avg("conversion_rate_pct").alias("cr"),
        F.avg("roi_ratio").alias("roi"),
        F.avg(REV).cast("double").alias("rev"),
        F.avg(BUD).cast("double").alias("bud"),
    )
    score = safe_divide(F.col("cr") * F.col("roi") * F.col("rev"), "bud")
    return means.select(round_double(score, 2).alias("campaign_efficiency_frontier_score"))


def profit_reliability_index(view: DataFrame) -> DataFrame:
    per_campaign = view.groupBy("campaign_id").agg(
        F.avg("roi_ratio").alias("a"), safe_divide(F.stddev_pop(REV), F.avg(REV)).alias("v")
    )
    means = per_campaign.agg(F.avg("a").alias("a"), F.avg("v").alias("v"))
    return means.select(round_double(safe_divide("a", "v"), 2).alias("profit_reliability_index"))


def optimization_scores(view: DataFrame) -> DataFrame:
    """Per record, conversion rate times return ratio (both as rounded in the view), best first.

    Very many records share a score, so a hash of their id orders them
    further and lets the sort deal them out over its tasks.
    """
    product = _two_places("conversion_rate_pct") * _two_places("roi_ratio")
    scored = view.select("campaign_id", F.round(product, 2).cast("double").alias("optimization_score"), F.xxhash64("performance_id").alias("spread"))
    return scored.orderBy(F.col("optimization_score").desc_nulls_last(), "spread").drop("spread")


def conversion_momentum_index(view: DataFrame) -> DataFrame:
    """Mean of the day-over-day percent changes of total conversions (each rounded first)."""
    per_date = view.groupBy("date").agg(F.sum("conversions").alias("total"))
    growth = change_from_previous(per_date, "date", "total", "g")
    sums = growth.agg(F.sum(_two_places("g")).alias("s"), F.count("g").alias("n"))
    return sums.select(exact_ratio("s", "n", 2, num_scale=2).alias("conversion_momentum_index"))


def campaign_maturity_curve(campaigns: DataFrame, performance: DataFrame) -> DataFrame:
    """Cumulative revenue of each campaign on every day from its start to its end.

    Each clean campaign row yields its days; revenue dated outside them is
    ignored and a day without records adds zero.
    """
    spine = expand_days(campaigns, ["campaign_id"], "campaign_start_date", "campaign_end_date")
    daily = daily_totals(performance, "campaign_id", "date", F.col(REV)).withColumnRenamed("date", "day_date")
    curve = fill_and_accumulate(spine, daily, ["campaign_id", "day_date"], ["campaign_id"], "day_date", "cumulative_revenue")
    return curve.select("campaign_id", "day_date", F.col("cumulative_revenue").cast("double")).orderBy(
        F.col("campaign_id").asc_nulls_first(), F.col("day_date").asc_nulls_first()
    )


def campaign_effectiveness_summary(view: DataFrame) -> DataFrame:
    """One-row scorecard: campaigns, revenue, mean return and conversion, loss and high-performer shares."""
    roi = _two_places("roi_ratio")
    cr = _two_places("conversion_rate_pct")
    per_campaign = view.groupBy("campaign_id").agg(
        F.sum(REV).alias("rev"),
        F.sum(roi).alias("roi_sum"),
        F.count(roi).alias("roi_n"),
        F.sum(cr).alias("cr_sum"),
        F.count(cr).alias("cr_n"),
        F.bool_or(F.coalesce(F.col("roi_ratio") < 1, F.lit(False))).alias("loss"),
        F.bool_or(F.coalesce(F.col("roi_ratio") >= 1.5, F.lit(False))).alias("high"),
    )
    totals = per_campaign.agg(
        F.count("campaign_id").alias("n"),
        F.sum("rev").alias("rev"),
        F.sum("roi_sum").alias("roi_sum"),
        F.sum("roi_n").alias("roi_n"),
        F.sum("cr_sum").alias("cr_sum"),
        F.sum("cr_n").alias("cr_n"),
        F.count_if("loss").alias("loss"),
        F.count_if("high").alias("high"),
    )
    return totals.select(
        F.col("n").alias("total_campaigns"),
        F.round("rev", 2).cast("double").alias("total_revenue"),
        exact_ratio("roi_sum", "roi_n", 2, num_scale=2).alias("avg_roi"),
        exact_ratio("cr_sum", "cr_n", 2, num_scale=2).alias("avg_conversion_rate"),
        exact_pct("loss", "n").alias("loss_campaign_pct"),
        exact_pct("high", "n").alias("high_performer_pct"),
    )


def conversion_revenue_diagnostic_signal(view: DataFrame) -> DataFrame:
    """First matching label over per-campaign roll-ups: concentration, conversion cost, efficiency."""
    per_campaign = view.groupBy("campaign_id").agg(
        F.sum(REV).alias("rev"),
        F.sum(BUD).alias("bud"),
        F.sum("conversions").alias("conv"),
        F.avg("roi_ratio").alias("roi"),
        F.avg("conversion_rate_pct").alias("cr"),
    )
    stats = per_campaign.agg(
        F.max("rev").alias("top"),
        F.sum("rev").alias("all"),
        F.sum("bud").alias("bud"),
        F.sum("conv").alias("conv"),
        F.avg("roi").alias("roi"),
        F.avg("cr").alias("cr"),
    )
    share = exact_pct("top", "all", 2, num_scale=2, den_scale=2)
    cost = exact_ratio("bud", "conv", 2, num_scale=2)
    label = (
        F.when(share > 40, F.lit(DIAGNOSTIC_CONCENTRATED))
        .when(cost > 500, F.lit(DIAGNOSTIC_COSTLY))
        .when((F.col("roi") >= 1.3) & (F.col("cr") > 5), F.lit(DIAGNOSTIC_OPTIMIZED))
        .otherwise(F.lit(DIAGNOSTIC_STABLE))
    )
    return stats.select(label.alias("conversion_revenue_diagnostic_signal"))

