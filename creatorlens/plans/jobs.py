"""Runnable jobs: each takes a Spark session and a folder of raw Parquet tables and returns a DataFrame.

The folder holds ``brands``, ``influencers``, ``campaigns``,
``campaign_performance`` and ``payments`` as ``<name>.parquet``. Cleaned
tables are written once per folder and application (see ``Warehouse``);
every report then builds its view over those copies. Jobs whose steps
include an export also write a headed CSV under the shared storage folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creatorlens.operators import quality
from creatorlens.operators.cleaning import parse_performance
from creatorlens.operators.versions import VersionedTable
from creatorlens.plans import audience, brand, campaign, corrections, executive, forecast, growth, history, investment, loading, payments, rfm, views
from creatorlens.plans.dashboard import refresh_dashboards
from creatorlens.plans.warehouse import Warehouse
from creatorlens.schemas import RAW_TABLES
from creatorlens.session import scratch_path
from creatorlens.sources import export_csv

# The session setting that names the folder of the current performance table.
PERFORMANCE_TABLE = "creatorlens.performance.table"


def warehouse(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse.for_folder(spark, folder)


def export(df: DataFrame, name: str) -> str:
    """Write ``df`` as a headed CSV folder called ``name`` in a new export folder; return its path."""
    return export_csv(df, f"{scratch_path(df.sparkSession, 'exports')}/{name}")


def executive_view(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).executive_view()


def campaign_view(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).campaign_view()


def value_view(spark: SparkSession, folder: str) -> DataFrame:
    return views.brand_influencer_value(executive_view(spark, folder))


def audience_view(spark: SparkSession, folder: str) -> DataFrame:
    return views.audience_traffic_quality(executive_view(spark, folder))


def growth_view(spark: SparkSession, folder: str) -> DataFrame:
    return views.growth_strategy(audience_view(spark, folder))


# Cleaning: each writes the typed table (the warehouse copy) and a CSV export.

def _clean_and_export(spark: SparkSession, folder: str, table: str, export_name: str) -> DataFrame:
    cleaned = warehouse(spark, folder).clean(table)
    export(cleaned, export_name)
    return cleaned


def clean_brands(spark, folder):
    return _clean_and_export(spark, folder, "brands", "brands_cleaned")


def clean_influencers(spark, folder):
    return _clean_and_export(spark, folder, "influencers", "influencers_cleaned")


def clean_campaigns(spark, folder):
    return _clean_and_export(spark, folder, "campaigns", "campaigns_cleaned")


def clean_campaign_performance(spark, folder):
    return _clean_and_export(spark, folder, "campaign_performance", "campaign_performance_cleaned")


def clean_payments(spark, folder):
    return _clean_and_export(spark, folder, "payments", "payments_cleaned")


def warehouse_from_csv(spark, folder):
    """The executive view over five headed CSV exports; all five clean tables are written on the way."""
    exports = Warehouse.from_csv(spark, folder)
    exports.clean_tables()
    return exports.executive_view()


def load_declared_warehouse(spark, folder):
    """What the load into the declared schema rejected; accepted and rejected rows are written under the shared storage folder."""
    return loading.quarantine_report(loading.load_tables(warehouse(spark, folder).clean_tables(), scratch_path(spark, "declared")))


def performance_latest_version(spark, folder):
    """Each performance_id at its most recently arrived version, parsed but not flagged.

    The parsed feed is merged into the current performance table, which is
    then returned. The session setting ``PERFORMANCE_TABLE`` names that
    table's folder, so that the next run goes on with it; without it, every
    call starts a new table under the shared storage folder.
    """
    parsed = parse_performance(warehouse(spark, folder).raw("campaign_performance"))
    path = spark.conf.get(PERFORMANCE_TABLE, None) or scratch_path(spark, "performance-current")
    table = VersionedTable(spark, path, parsed.schema, "performance_id", "ingested_at")
    table.merge(parsed)
    return table.read()


# RFM segmentation.

def rfm_campaign_segments(spark, folder):
    result = rfm.rfm_segments(warehouse(spark, folder).clean("campaign_performance"), "campaign_id")
    export(result, "rfm_campaigns")
    return result


def rfm_campaign_segments_by_basis(spark, folder):
    return rfm.rfm_segments_by_basis(warehouse(spark, folder).clean("campaign_performance"), "campaign_id")


def rfm_brand_segments(spark, folder):
    result = rfm.rfm_segments(executive_view(spark, folder), "brand_id")
    export(result, "rfm_brands")
    return result


def rfm_influencer_segments(spark, folder):
    result = rfm.rfm_segments(executive_view(spark, folder), "influencer_id")
    export(result, "rfm_influencers")
    return result


# Approximate and corrected reports.

def approx_engagement_median(spark, folder):
    return corrections.approx_engagement_median(warehouse(spark, folder).raw("influencers"))


def approx_platform_influencer_counts(spark, folder):
    return corrections.approx_platform_influencer_counts(value_view(spark, folder))


def revenue_month_over_month(spark, folder):
    return corrections.revenue_month_over_month(campaign_view(spark, folder))


def revenue_growth_by_year(spark, folder):
    return corrections.revenue_growth_by_year(growth_view(spark, folder))


def campaign_basis_roi(spark, folder):
    return corrections.campaign_basis_roi(executive_view(spark, folder))


def campaign_kpi_rollup(spark, folder):
    return corrections.campaign_kpi_rollup(executive_view(spark, folder))


def campaign_basis_cost_per_conversion(spark, folder):
    return corrections.campaign_basis_cost_per_conversion(campaign_view(spark, folder))


def avg_spend_per_active_month(spark, folder):
    return corrections.avg_spend_per_active_month(growth_view(spark, folder))


def campaign_payment_status(spark, folder):
    wh = warehouse(spark, folder)
    return payments.campaign_payment_status(wh.clean("campaigns"), wh.clean("payments"))


# Investment with budgets counted once, and reports on change over time.

def segment_performance_cube(spark, folder):
    return investment.segment_performance_cube(executive_view(spark, folder))


def campaign_roi_by_month(spark, folder):
    return investment.campaign_roi_by_month(executive_view(spark, folder))


def campaign_spend_efficiency(spark, folder):
    return investment.campaign_spend_efficiency(executive_view(spark, folder))


def spend_reallocation_plan(spark, folder):
    return investment.spend_reallocation_plan(executive_view(spark, folder))


def brand_revenue_forecast(spark, folder):
    return forecast.brand_revenue_forecast(executive_view(spark, folder))


def brand_cohort_retention(spark, folder):
    return history.brand_cohort_retention(warehouse(spark, folder).clean("campaigns"))


def revenue_restatement_by_arrival(spark, folder):
    return history.revenue_restatement(parse_performance(warehouse(spark, folder).raw("campaign_performance")))


# Audits.

def table_row_counts(spark, folder):
    wh = warehouse(spark, folder)
    return quality.row_counts({name: wh.raw(name) for name in ("brands", "influencers", "campaigns", "campaign_performance", "payments")})


def orphan_brands(spark, folder):
    wh = warehouse(spark, folder)
    return quality.orphan_ids(wh.raw("campaigns"), "brand_id", wh.raw("brands"), "brand_id")


def orphan_influencers(spark, folder):
    wh = warehouse(spark, folder)
    return quality.orphan_ids(wh.raw("campaigns"), "influencer_id", wh.raw("influencers"), "influencer_id")


def null_budgets(spark, folder):
    return quality.null_budgets(warehouse(spark, folder).clean("campaigns"))


def orphan_payments(spark, folder):
    wh = warehouse(spark, folder)
    return quality.orphan_ids(wh.raw("payments"), "campaign_id", wh.raw("campaigns"), "campaign_id")


def duplicate_campaign_ids(spark, folder):
    return quality.duplicate_ids(warehouse(spark, folder).raw("campaigns"), "campaign_id")


def negative_revenue(spark, folder):
    return quality.negative_revenue(warehouse(spark, folder).clean("campaign_performance"))


def revenue_without_impressions(spark, folder):
    return quality.revenue_without_impressions(warehouse(spark, folder).clean("campaign_performance"))


def _clean_and_views(spark, folder) -> dict[str, DataFrame]:
    wh = warehouse(spark, folder)
    return {
        "brands": wh.clean("brands"),
        "campaigns": wh.clean("campaigns"),
        "performance": wh.clean("campaign_performance"),
        "payments": wh.clean("payments"),
        "influencers": wh.clean("influencers"),
        "vw_campaign_effectiveness": campaign_view(spark, folder),
        "vw_executive_analytics": executive_view(spark, folder),
    }


def row_count_reconciliation(spark, folder):
    return quality.row_counts(_clean_and_views(spark, folder))


def critical_null_audit(spark, folder):
    return quality.critical_null_counts(_clean_and_views(spark, folder))


def inverted_campaign_dates(spark, folder):
    return quality.inverted_campaign_dates(warehouse(spark, folder).clean("campaigns"))


def duplicate_row_counts(spark, folder):
    wh = warehouse(spark, folder)
    return quality.duplicate_row_counts({name: wh.raw(name) for name in ("influencers", "campaigns", "campaign_performance")})


def column_profile(spark, folder):
    return quality.column_profile(warehouse(spark, folder).clean_tables())


def constraint_audit(spark, folder):
    return quality.constraint_audit(warehouse(spark, folder).clean_tables())


def rejected_values_audit(spark, folder):
    return quality.rejected_values({name: warehouse(spark, folder).raw(name) for name in RAW_TABLES})


def oversized_numbers(spark, folder):
    return quality.oversized_numbers({name: warehouse(spark, folder).raw(name) for name in quality.PARSED_NUMBERS})


# Views.

def vw_executive_analytics(spark, folder):
    return executive_view(spark, folder)


def vw_campaign_effectiveness(spark, folder):
    return campaign_view(spark, folder)


def vw_brand_influencer_value(spark, folder):
    return value_view(spark, folder)


def vw_audience_traffic_quality(spark, folder):
    return audience_view(spark, folder)


def vw_growth_strategy(spark, folder):
    return growth_view(spark, folder)


# Executive reports.

def total_revenue(spark, folder):
    return executive.total_revenue(executive_view(spark, folder))


def total_campaigns(spark, folder):
    return executive.total_campaigns(executive_view(spark, folder))


def total_investment(spark, folder):
    return executive.total_investment(executive_view(spark, folder))


def overall_roi_pct(spark, folder):
    return executive.overall_roi_pct(executive_view(spark, folder))


def influencer_network(spark, folder):
    return executive.influencer_network(executive_view(spark, folder))


def brand_retention_pct(spark, folder):
    return executive.brand_retention_pct(warehouse(spark, folder).clean("campaigns"))


def revenue_efficiency_index(spark, folder):
    return executive.revenue_efficiency_index(executive_view(spark, folder))


def revenue_volatility_score(spark, folder):
    return executive.revenue_volatility_score(executive_view(spark, folder))


def revenue_concentration_percent(spark, folder):
    return executive.revenue_concentration_percent(executive_view(spark, folder))


def campaign_failure_ratio(spark, folder):
    return executive.campaign_failure_ratio(executive_view(spark, folder))


def capital_exposed(spark, folder):
    return executive.capital_exposed(executive_view(spark, folder))


def executive_revenue_signal(spark, folder):
    return executive.executive_revenue_signal(executive_view(spark, folder))


def revenue_coverage_index(spark, folder):
    return executive.revenue_coverage_index(executive_view(spark, folder))


def business_scalability_score(spark, folder):
    return executive.business_scalability_score(executive_view(spark, folder))


def daily_revenue_trend(spark, folder):
    return executive.daily_revenue_trend(executive_view(spark, folder))


def campaign_status_distribution(spark, folder):
    return executive.campaign_status_distribution(executive_view(spark, folder))


# Campaign-effectiveness reports.

def total_conversions(spark, folder):
    return campaign.total_conversions(campaign_view(spark, folder))


def total_clicks(spark, folder):
    return campaign.total_clicks(campaign_view(spark, folder))


def overall_conversion_rate_pct(spark, folder):
    return campaign.overall_conversion_rate_pct(campaign_view(spark, folder))


def cost_per_conversion(spark, folder):
    return campaign.cost_per_conversion(campaign_view(spark, folder))


def revenue_period_growth(spark, folder):
    return campaign.revenue_period_growth(campaign_view(spark, folder))


def campaign_revenue(spark, folder):
    return campaign.campaign_revenue(campaign_view(spark, folder))


def top_campaigns(spark, folder):
    return campaign.top_campaigns(campaign_view(spark, folder))


def daily_conversion_rate(spark, folder):
    return campaign.daily_conversion_rate(campaign_view(spark, folder))


def spend_vs_conversion(spark, folder):
    return campaign.spend_vs_conversion(campaign_view(spark, folder))


def conversion_waste_ratio_pct(spark, folder):
    return campaign.conversion_waste_ratio_pct(campaign_view(spark, folder))


def revenue_per_click_power(spark, folder):
    return campaign.revenue_per_click_power(campaign_view(spark, folder))


def conversion_leverage_index(spark, folder):
    return campaign.conversion_leverage_index(campaign_view(spark, folder))


def revenue_dependence_index(spark, folder):
    return campaign.revenue_dependence_index(campaign_view(spark, folder))


def campaign_efficiency_frontier_score(spark, folder):
    return campaign.campaign_efficiency_frontier_score(campaign_view(spark, folder))


def profit_reliability_index(spark, folder):
    return campaign.profit_reliability_index(campaign_view(spark, folder))


def optimization_scores(spark, folder):
    return campaign.optimization_scores(campaign_view(spark, folder))


def conversion_momentum_index(spark, folder):
    return campaign.conversion_momentum_index(campaign_view(spark, folder))


def campaign_maturity_curve(spark, folder):
    wh = warehouse(spark, folder)
    return campaign.campaign_maturity_curve(wh.clean("campaigns"), wh.clean("campaign_performance"))


def campaign_effectiveness_summary(spark, folder):
    return campaign.campaign_effectiveness_summary(campaign_view(spark, folder))


def conversion_revenue_diagnostic_signal(spark, folder):
    return campaign.conversion_revenue_diagnostic_signal(campaign_view(spark, folder))


# Brand and influencer reports.

def total_active_brands(spark, folder):
    return brand.total_active_brands(value_view(spark, folder))


def repeat_brand_campaign_rate(spark, folder):
    return brand.repeat_brand_campaign_rate(value_view(spark, folder))


def partnership_campaign_revenue(spark, folder):
    return brand.partnership_campaign_revenue(value_view(spark, folder))


def top_influencer_engagement_pct(spark, folder):
    return brand.top_influencer_engagement_pct(value_view(spark, folder))


def avg_engagement_rate(spark, folder):
    return brand.avg_engagement_rate(value_view(spark, folder))


def influencer_revenue_per_engagement(spark, folder):
    return brand.influencer_revenue_per_engagement(value_view(spark, folder))


def brand_leadership(spark, folder):
    return brand.brand_leadership(value_view(spark, folder))


def platform_impact(spark, folder):
    return brand.platform_impact(value_view(spark, folder), warehouse(spark, folder).clean("influencers"))


def top_brand_rev_pct(spark, folder):
    return brand.top_brand_rev_pct(value_view(spark, folder))


def top_brands(spark, folder):
    return brand.top_brands(value_view(spark, folder))


def top_influencers(spark, folder):
    return brand.top_influencers(value_view(spark, folder))


def platform_influencer_counts(spark, folder):
    return brand.platform_influencer_counts(value_view(spark, folder))


def influencer_revenue_curve(spark, folder):
    wh = warehouse(spark, folder)
    return brand.influencer_revenue_curve(wh.clean("campaigns"), wh.clean("campaign_performance"))


# Audience and traffic-quality reports.

def total_campaign_reach(spark, folder):
    return audience.total_campaign_reach(audience_view(spark, folder))


def total_user_engagement(spark, folder):
    return audience.total_user_engagement(audience_view(spark, folder))


def engagement_effectiveness_pct(spark, folder):
    return audience.engagement_effectiveness_pct(audience_view(spark, folder))


def cost_per_click(spark, folder):
    return audience.cost_per_click(audience_view(spark, folder))


def high_impact_influencer_pct(spark, folder):
    return audience.high_impact_influencer_pct(audience_view(spark, folder))


def traffic_quality_index(spark, folder):
    return audience.traffic_quality_index(audience_view(spark, folder))


def conversion_depth_score(spark, folder):
    return audience.conversion_depth_score(audience_view(spark, folder))


def efficient_campaigns(spark, folder):
    return audience.efficient_campaigns(audience_view(spark, folder))


def influencer_engagement_per_follower(spark, folder):
    return audience.influencer_engagement_per_follower(audience_view(spark, folder))


def engagement_by_campaign_type(spark, folder):
    return audience.engagement_by_campaign_type(audience_view(spark, folder))


def campaign_cost_effectiveness(spark, folder):
    return audience.campaign_cost_effectiveness(audience_view(spark, folder))


def engagement_buildup_curve(spark, folder):
    return audience.engagement_buildup_curve(audience_view(spark, folder))


def engagement_health_summary(spark, folder):
    return audience.engagement_health_summary(audience_view(spark, folder))


def engagement_vs_reach(spark, folder):
    return audience.engagement_vs_reach(audience_view(spark, folder))


def cost_vs_conversion_quality(spark, folder):
    return audience.cost_vs_conversion_quality(audience_view(spark, folder))


def conversion_quality_signal(spark, folder):
    return audience.conversion_quality_signal(audience_view(spark, folder))


def engagement_trend(spark, folder):
    return audience.engagement_trend(audience_view(spark, folder))


def influencer_impact_segments(spark, folder):
    return audience.influencer_impact_segments(audience_view(spark, folder))


# Growth reports.

def revenue_growth_yoy_pct(spark, folder):
    return growth.revenue_growth_yoy_pct(growth_view(spark, folder))


def ytd_revenue(spark, folder):
    return growth.ytd_revenue(growth_view(spark, folder))


def avg_monthly_marketing_spend(spark, folder):
    return growth.avg_monthly_marketing_spend(growth_view(spark, folder))


def revenue_stability(spark, folder):
    return growth.revenue_stability(growth_view(spark, folder))


def revenue_vs_spend(spark, folder):
    return growth.revenue_vs_spend(growth_view(spark, folder))


def cumulative_ytd(spark, folder):
    return growth.cumulative_ytd(growth_view(spark, folder))


def conversion_funnel(spark, folder):
    return growth.conversion_funnel(growth_view(spark, folder))


def revenue_efficiency_ratio(spark, folder):
    return growth.revenue_efficiency_ratio(growth_view(spark, folder))


def funnel_leakage_pct(spark, folder):
    return growth.funnel_leakage_pct(growth_view(spark, folder))


def engagement_conversion_strength(spark, folder):
    return growth.engagement_conversion_strength(growth_view(spark, folder))


def campaign_type_scalability(spark, folder):
    return growth.campaign_type_scalability(growth_view(spark, folder))


def sustainable_campaign_pct(spark, folder):
    return growth.sustainable_campaign_pct(growth_view(spark, folder))


def cost_resilience_score(spark, folder):
    return growth.cost_resilience_score(growth_view(spark, folder))


def growth_volatility_index(spark, folder):
    return growth.growth_volatility_index(growth_view(spark, folder))


def growth_readiness_score(spark, folder):
    return growth.growth_readiness_score(growth_view(spark, folder))


def executive_growth_risk_outlook(spark, folder):
    return growth.executive_growth_risk_outlook(growth_view(spark, folder))


# Scheduled refresh of every dashboard table.

def dashboard_refresh(spark, folder):
    return refresh_dashboards(spark, folder, scratch_path(spark, "dashboards"))
