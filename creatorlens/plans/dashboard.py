"""One scheduled run that recomputes and writes every report table behind the campaign dashboards.

The executive and campaign views are written once to shared storage (see
``Warehouse``); every report reads those copies instead of re-joining the
clean tables, and
the small report jobs run concurrently so the cluster stays busy while each
one plans and commits.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from creatorlens.plans import audience, brand, campaign, corrections, executive, growth, payments, views
from creatorlens.plans.warehouse import Warehouse
from creatorlens.sources import write_parquet

# Reports by the view they read.
EXECUTIVE_REPORTS = (
    "total_revenue", "total_campaigns", "total_investment", "overall_roi_pct", "influencer_network",
    "revenue_efficiency_index", "revenue_volatility_score", "revenue_concentration_percent", "campaign_failure_ratio",
    "capital_exposed", "executive_revenue_signal", "revenue_coverage_index", "business_scalability_score",
    "daily_revenue_trend", "campaign_status_distribution",
)
CAMPAIGN_REPORTS = (
    "total_conversions", "total_clicks", "overall_conversion_rate_pct", "cost_per_conversion", "revenue_period_growth",
    "campaign_revenue", "top_campaigns", "daily_conversion_rate", "spend_vs_conversion", "conversion_waste_ratio_pct",
    "revenue_per_click_power", "conversion_leverage_index", "revenue_dependence_index",
    "campaign_efficiency_frontier_score", "profit_reliability_index", "optimization_scores",
    "conversion_momentum_index", "campaign_effectiveness_summary", "conversion_revenue_diagnostic_signal",
)
BRAND_REPORTS = (
    "total_active_brands", "repeat_brand_campaign_rate", "partnership_campaign_revenue",
    "top_influencer_engagement_pct", "avg_engagement_rate", "influencer_revenue_per_engagement", "brand_leadership",
    "top_brand_rev_pct", "top_brands", "top_influencers", "platform_influencer_counts",
)
AUDIENCE_REPORTS = (
    "total_campaign_reach", "total_user_engagement", "engagement_effectiveness_pct", "cost_per_click",
    "high_impact_influencer_pct", "traffic_quality_index", "conversion_depth_score", "efficient_campaigns",
    "influencer_engagement_per_follower", "engagement_by_campaign_type", "campaign_cost_effectiveness",
    "engagement_buildup_curve", "engagement_health_summary", "engagement_vs_reach", "cost_vs_conversion_quality",
    "conversion_quality_signal", "engagement_trend", "influencer_impact_segments",
)
GROWTH_REPORTS = (
    "revenue_growth_yoy_pct", "ytd_revenue", "avg_monthly_marketing_spend", "revenue_stability", "revenue_vs_spend",
    "cumulative_ytd", "conversion_funnel", "revenue_efficiency_ratio", "funnel_leakage_pct",
    "engagement_conversion_strength", "campaign_type_scalability", "sustainable_campaign_pct",
    "cost_resilience_score", "growth_volatility_index", "growth_readiness_score", "executive_growth_risk_outlook",
)


def report_builders(wh: Warehouse, executive_rows: DataFrame, campaign_rows: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """Every dashboard report as a function that builds its lazy DataFrame over the given view rows.

    Building a plan costs analysis round trips, so the refresh builds each
    report inside the worker that writes it.
    """
    value = views.brand_influencer_value(executive_rows)
    audience_rows = views.audience_traffic_quality(executive_rows)
    growth_rows = views.growth_strategy(audience_rows)
    builders: dict[str, Callable[[], DataFrame]] = {}
    for names, module, rows in (
        (EXECUTIVE_REPORTS, executive, executive_rows),
        (CAMPAIGN_REPORTS, campaign, campaign_rows),
        (BRAND_REPORTS, brand, value),
        (AUDIENCE_REPORTS, audience, audience_rows),
        (GROWTH_REPORTS, growth, growth_rows),
    ):
        for name in names:
            builders[name] = partial(getattr(module, name), rows)
    campaigns, performance = wh.clean("campaigns"), wh.clean("campaign_performance")
    builders["brand_retention_pct"] = partial(executive.brand_retention_pct, campaigns)
    builders["platform_impact"] = partial(brand.platform_impact, value, wh.clean("influencers"))
    builders["campaign_maturity_curve"] = partial(campaign.campaign_maturity_curve, campaigns, performance)
    builders["influencer_revenue_curve"] = partial(brand.influencer_revenue_curve, campaigns, performance)
    builders["campaign_kpi_rollup"] = partial(corrections.campaign_kpi_rollup, executive_rows)
    builders["campaign_basis_roi"] = partial(corrections.campaign_basis_roi, executive_rows)
    builders["revenue_month_over_month"] = partial(corrections.revenue_month_over_month, campaign_rows)
    builders["revenue_growth_by_year"] = partial(corrections.revenue_growth_by_year, growth_rows)
    builders["campaign_basis_cost_per_conversion"] = partial(corrections.campaign_basis_cost_per_conversion, campaign_rows)
    builders["avg_spend_per_active_month"] = partial(corrections.avg_spend_per_active_month, growth_rows)
    builders["campaign_payment_status"] = partial(payments.campaign_payment_status, campaigns, wh.clean("payments"))
    return builders


def refresh_dashboards(spark: SparkSession, folder: str, out_dir: str, parallelism: int = 8) -> DataFrame:
    """Write every dashboard report under ``out_dir``; return (report_name, path) for each."""
    wh = Warehouse.for_folder(spark, folder)
    # Some reports read the clean records themselves; written first, they serve the views as well.
    wh.clean("campaign_performance")
    builders = report_builders(wh, wh.executive_view(), wh.campaign_view())

    def write(item: tuple[str, Callable[[], DataFrame]]) -> tuple[str, str]:
        name, build = item
        return name, write_parquet(build(), f"{out_dir.rstrip('/')}/{name}")

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        written = sorted(pool.map(write, builders.items()))
    return spark.createDataFrame(written, "report_name string, path string")
