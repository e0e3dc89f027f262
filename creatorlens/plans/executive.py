"""Executive reports over the executive analytics view (one row per joined record).

Scalar KPIs return one row with one column. "Investment" is the sum of the
distinct budget values among the joined records, as the dashboards define
it; ``campaign_basis_roi`` in ``corrections`` counts each campaign instead.
Percent-of-campaign measures first roll rows up per campaign (partially
aggregated on each executor), then count campaigns, rather than running
several distinct counts over the raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.functions import exact_pct, exact_ratio, ratio_compare, round_double, safe_divide

REV = "revenue_generated"
BUD = "campaign_budget"

# Statuses whose budget counts as exposed capital (compared ignoring case).
EXPOSED_STATUSES = ("cancelled", "paused")

# Labels of the executive revenue signal, best first.
SIGNAL_STRONG = "STRONG & STABLE"
SIGNAL_VOLATILE = "PROFITABLE BUT VOLATILE"
SIGNAL_RISK = "HIGH RISK"


# How investment is counted: "values" sums the distinct budget values present (two campaigns with equal
# budgets count once, as the dashboards define it); "campaign" counts each campaign's budget once.
BUDGET_BASES = ("values", "campaign")


def campaign_basis_investment(view: DataFrame) -> F.Column:
    """Sum of budgets over the distinct (campaign_id, budget) pairs in ``view``, as a scalar subquery."""
    pairs = view.filter(F.col(BUD).isNotNull()).select("campaign_id", BUD).distinct()
    return pairs.agg(F.sum(BUD)).scalar()


def _revenue_and_investment(view: DataFrame, budget_basis: str = "values") -> DataFrame:
    if budget_basis not in BUDGET_BASES:
        raise ValueError(f"budget_basis must be one of {BUDGET_BASES}")
    if budget_basis == "campaign":
        return view.agg(F.sum(REV).alias("r")).withColumn("b", campaign_basis_investment(view))
    return view.agg(F.sum(REV).alias("r"), F.sum_distinct(BUD).alias("b"))


def total_revenue(view: DataFrame) -> DataFrame:
    return view.agg(F.sum(REV).cast("double").alias("total_revenue"))


def total_campaigns(view: DataFrame) -> DataFrame:
    return view.agg(F.count_distinct("campaign_id").alias("total_campaigns"))


def total_investment(view: DataFrame, budget_basis: str = "values") -> DataFrame:
    return _revenue_and_investment(view, budget_basis).select(F.col("b").cast("double").alias("total_investment"))


def overall_roi_pct(view: DataFrame, budget_basis: str = "values") -> DataFrame:
    return _revenue_and_investment(view, budget_basis).select(
        exact_pct(F.col("r") - F.col("b"), "b", 2, num_scale=2, den_scale=2).alias("overall_roi_pct")
    )


def influencer_network(view: DataFrame) -> DataFrame:
    return view.agg(F.count_distinct("influencer_id").alias("influencer_network"))


def brand_retention_pct(campaigns: DataFrame) -> DataFrame:
    """Share of clean campaign rows (not view rows) that belong to repeat brands."""
    counts = campaigns.agg(
        F.count_if(F.col("is_repeat_brand") == "Yes").alias("repeat"), F.count(F.lit(1)).alias("rows")
    )
    return counts.select(exact_pct("repeat", "rows").alias("brand_retention_pct"))


def revenue_efficiency_index(view: DataFrame, budget_basis: str = "values") -> DataFrame:
    return _revenue_and_investment(view, budget_basis).select(
        exact_ratio("r", "b", 3, num_scale=2, den_scale=2).alias("revenue_efficiency_index")
    )


def _volatility(value: str) -> F.Column:
    return safe_divide(F.stddev_pop(value), F.avg(value))


def revenue_volatility_score(view: DataFrame) -> DataFrame:
    return view.agg(round_double(_volatility(REV), 2).alias("revenue_volatility_score"))


def group_totals(view: DataFrame, key: str = "campaign_id", value: str = REV) -> DataFrame:
    """Sum of ``value`` per ``key``."""
    return view.groupBy(key).agg(F.sum(value).alias("total"))


def largest_share_pct(totals: DataFrame, name: str) -> DataFrame:
    """100 * the largest group total / the sum of all group totals."""
    return totals.agg(F.max("total").alias("top"), F.sum("total").alias("all")).select(
        exact_pct("top", "all", 2, num_scale=2, den_scale=2).alias(name)
    )


def revenue_concentration_percent(view: DataFrame) -> DataFrame:
    return largest_share_pct(group_totals(view), "revenue_concentration_percent")


def share_of_keys_with(view: DataFrame, row_test: F.Column, name: str, key: str = "campaign_id") -> DataFrame:
    """100 * the number of ``key`` values having any row that passes ``row_test`` / all ``key`` values."""
    per_key = view.groupBy(key).agg(F.bool_or(F.coalesce(row_test, F.lit(False))).alias("hit"))
    return per_key.agg(
        F.count_if("hit").alias("hits"), F.count(key).alias("keys")
    ).select(exact_pct("hits", "keys").alias(name))


def campaign_failure_ratio(view: DataFrame) -> DataFrame:
    return share_of_keys_with(view, F.col(REV) == 0, "campaign_failure_ratio")


def capital_exposed(view: DataFrame, statuses: tuple[str, ...] = EXPOSED_STATUSES) -> DataFrame:
    exposed = view.filter(F.lower("campaign_status").isin(*statuses))
    return exposed.agg(F.sum_distinct(BUD).cast("double").alias("capital_exposed"))


def executive_revenue_signal(view: DataFrame) -> DataFrame:
    """Label revenue health from the return multiple x = revenue / investment and volatility v."""
    stats = view.agg(F.sum(REV).alias("r"), F.sum_distinct(BUD).alias("b"), _volatility(REV).alias("v"))
    label = (
        F.when(ratio_compare("r", "b", ">=", "1.3") & (F.col("v") < 0.5), F.lit(SIGNAL_STRONG))
        .when(ratio_compare("r", "b", ">=", "1"), F.lit(SIGNAL_VOLATILE))
        .otherwise(F.lit(SIGNAL_RISK))
    )
    return stats.select(label.alias("executive_revenue_signal"))


def revenue_coverage_index(view: DataFrame) -> DataFrame:
    return share_of_keys_with(view, F.col(REV) > 0, "revenue_coverage_index")


def business_scalability_score(view: DataFrame) -> DataFrame:
    # Counting three columns copies every row three times, so records shrink to one row per partnership first.
    # Without the filter on its count, the optimizer drops that step as redundant.
    partnerships = view.groupBy("brand_id", "influencer_id", "campaign_id").count().where("count > 0")
    counts = partnerships.agg(
        F.count_distinct("brand_id").alias("nb"),
        F.count_distinct("influencer_id").alias("ni"),
        F.count_distinct("campaign_id").alias("nc"),
    )
    return counts.select(
        exact_ratio(F.col("nb").cast("decimal(38,0)") * F.col("ni"), "nc", 2).alias("business_scalability_score")
    )


def daily_revenue_trend(view: DataFrame) -> DataFrame:
    return (
        view.groupBy("date")
        .agg(F.sum(REV).cast("double").alias("daily_revenue"))
        .orderBy(F.col("date").asc_nulls_first())
    )


def campaign_status_distribution(view: DataFrame) -> DataFrame:
    return view.groupBy("campaign_status").agg(F.count_distinct("campaign_id").alias("campaign_count"))
