"""DuckDB reference SQL of the executive reports (see ``views_sql``)."""

from creatorlens.plans.sqltext import xpct, xratio
from creatorlens.plans.views_sql import with_views

TOTAL_REVENUE = with_views("SELECT CAST(sum(revenue_generated) AS DOUBLE) AS total_revenue FROM v_exec")
TOTAL_CAMPAIGNS = with_views("SELECT CAST(count(DISTINCT campaign_id) AS BIGINT) AS total_campaigns FROM v_exec")
TOTAL_INVESTMENT = with_views("SELECT CAST(sum(DISTINCT campaign_budget) AS DOUBLE) AS total_investment FROM v_exec")
OVERALL_ROI_PCT = with_views(
    f"SELECT {xpct('r - b', 'b', 2, 2, 2)} AS overall_roi_pct "
    "FROM (SELECT sum(revenue_generated) AS r, sum(DISTINCT campaign_budget) AS b FROM v_exec) t"
)
INFLUENCER_NETWORK = with_views("SELECT CAST(count(DISTINCT influencer_id) AS BIGINT) AS influencer_network FROM v_exec")
BRAND_RETENTION_PCT = with_views(
    f"SELECT {xpct('y', 'n')} AS brand_retention_pct "
    "FROM (SELECT count(*) FILTER (WHERE is_repeat_brand = 'Yes') AS y, count(*) AS n FROM c_campaigns) t"
)
REVENUE_EFFICIENCY_INDEX = with_views(
    f"SELECT {xratio('r', 'b', 3, 2, 2)} AS revenue_efficiency_index "
    "FROM (SELECT sum(revenue_generated) AS r, sum(DISTINCT campaign_budget) AS b FROM v_exec) t"
)
REVENUE_VOLATILITY_SCORE = with_views(
    "SELECT round(stddev_pop(CAST(revenue_generated AS DOUBLE)) / nullif(avg(CAST(revenue_generated AS DOUBLE)), 0), 2)"
    " AS revenue_volatility_score FROM v_exec"
)
REVENUE_CONCENTRATION_PERCENT = with_views(
    f"SELECT {xpct('max(t)', 'sum(t)', 2, 2, 2)} AS revenue_concentration_percent "
    "FROM (SELECT sum(revenue_generated) AS t FROM v_exec GROUP BY campaign_id) x"
)
CAMPAIGN_FAILURE_RATIO = with_views(
    f"SELECT {xpct('count(DISTINCT campaign_id) FILTER (WHERE revenue_generated = 0)', 'count(DISTINCT campaign_id)')}"
    " AS campaign_failure_ratio FROM v_exec"
)
CAPITAL_EXPOSED = with_views(
    "SELECT CAST(sum(DISTINCT campaign_budget) AS DOUBLE) AS capital_exposed FROM v_exec "
    "WHERE lower(campaign_status) IN ('cancelled', 'paused')"
)
EXECUTIVE_REVENUE_SIGNAL = with_views(
    "SELECT CASE WHEN b > 0 AND r >= 1.3 * b AND v < 0.5 THEN 'STRONG & STABLE' "
    "WHEN b > 0 AND r >= b THEN 'PROFITABLE BUT VOLATILE' ELSE 'HIGH RISK' END AS executive_revenue_signal "
    "FROM (SELECT sum(revenue_generated) AS r, sum(DISTINCT campaign_budget) AS b, "
    "stddev_pop(CAST(revenue_generated AS DOUBLE)) / nullif(avg(CAST(revenue_generated AS DOUBLE)), 0) AS v FROM v_exec) t"
)
REVENUE_COVERAGE_INDEX = with_views(
    f"SELECT {xpct('count(DISTINCT campaign_id) FILTER (WHERE revenue_generated > 0)', 'count(DISTINCT campaign_id)')}"
    " AS revenue_coverage_index FROM v_exec"
)
BUSINESS_SCALABILITY_SCORE = with_views(
    f"SELECT {xratio('count(DISTINCT brand_id) * count(DISTINCT influencer_id)', 'count(DISTINCT campaign_id)', 2)}"
    " AS business_scalability_score FROM v_exec"
)
DAILY_REVENUE_TREND = with_views(
    "SELECT date, CAST(sum(revenue_generated) AS DOUBLE) AS daily_revenue FROM v_exec GROUP BY date "
    "ORDER BY date NULLS FIRST"
)
CAMPAIGN_STATUS_DISTRIBUTION = with_views(
    "SELECT campaign_status, CAST(count(DISTINCT campaign_id) AS BIGINT) AS campaign_count FROM v_exec "
    "GROUP BY campaign_status"
)
