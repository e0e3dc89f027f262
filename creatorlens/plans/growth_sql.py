"""DuckDB reference SQL of the growth reports (see ``views_sql``)."""

from creatorlens.plans.sqltext import xpct, xratio
from creatorlens.plans.views_sql import with_views

_R = "CAST(sum(revenue) AS DOUBLE)"
_B = "CAST(sum(campaign_budget) AS DOUBLE)"

REVENUE_GROWTH_YOY_PCT = with_views(
    f"SELECT {xpct('max(t) - min(t)', 'min(t)', 2, 2, 2)} AS revenue_growth_yoy_pct "
    "FROM (SELECT year(date) AS y, sum(revenue) AS t FROM v_growth GROUP BY y) x"
)
YTD_REVENUE = with_views(
    "SELECT CAST(sum(revenue) FILTER (WHERE year(date) = (SELECT max(year(date)) FROM v_growth)) AS DOUBLE) "
    "AS ytd_revenue FROM v_growth"
)
AVG_MONTHLY_MARKETING_SPEND = with_views(
    f"SELECT {xratio('sum(campaign_budget)', 'count(DISTINCT month(date))', 2, 2, 0)} AS avg_monthly_marketing_spend "
    "FROM v_growth"
)
REVENUE_STABILITY = with_views(
    f"SELECT month, {xratio('s', 'n', 2, 2, 0)} AS revenue_stability_index FROM ("
    "SELECT month, sum(t) OVER w AS s, count(t) OVER w AS n FROM ("
    "SELECT strftime(date, '%Y-%m') AS month, sum(revenue) AS t FROM v_growth GROUP BY month) a "
    "WINDOW w AS (ORDER BY month NULLS FIRST ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) b ORDER BY month NULLS FIRST"
)
REVENUE_VS_SPEND = with_views(
    f"SELECT strftime(date, '%Y-%m') AS month, {_R} AS total_revenue, {_B} AS marketing_spend FROM v_growth "
    "GROUP BY month ORDER BY month NULLS FIRST"
)
CUMULATIVE_YTD = with_views(
    "SELECT date, CAST(sum(revenue) OVER (ORDER BY date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) "
    "AS cumulative_ytd_revenue FROM v_growth WHERE year(date) = (SELECT max(year(date)) FROM v_growth) ORDER BY date"
)
CONVERSION_FUNNEL = with_views(
    "SELECT CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks, "
    "CAST(sum(total_engagement) AS BIGINT) AS engagements, CAST(sum(conversions) AS BIGINT) AS conversions FROM v_growth"
)
REVENUE_EFFICIENCY_RATIO = with_views(
    f"SELECT {xratio('sum(revenue)', 'sum(campaign_budget)', 2, 2, 2)} AS revenue_efficiency_ratio FROM v_growth"
)
FUNNEL_LEAKAGE_PCT = with_views(
    f"SELECT {xpct('sum(clicks) - sum(conversions)', 'sum(clicks)')} AS funnel_leakage_pct FROM v_growth"
)
ENGAGEMENT_CONVERSION_STRENGTH = with_views(
    f"SELECT {xratio('sum(conversions)', 'sum(total_engagement)', 4)} AS engagement_conversion_strength FROM v_growth"
)
CAMPAIGN_TYPE_SCALABILITY = with_views(
    f"SELECT campaign_type, {xratio('sum(revenue)', 'count(DISTINCT campaign_id)', 2, 2, 0)} AS scalability_score "
    "FROM v_growth WHERE campaign_type IS NOT NULL AND campaign_type <> '' GROUP BY campaign_type "
    "ORDER BY scalability_score DESC"
)
SUSTAINABLE_CAMPAIGN_PCT = with_views(
    f"SELECT {xpct('count(DISTINCT campaign_id) FILTER (WHERE campaign_budget IS NOT NULL AND revenue > campaign_budget)', 'count(DISTINCT campaign_id)')} "
    "AS sustainable_campaign_pct FROM v_growth"
)
COST_RESILIENCE_SCORE = with_views(
    f"SELECT round(({_R} / nullif({_B}, 0)) / nullif(stddev_pop(CAST(campaign_budget AS DOUBLE)), 0), 2) "
    "AS cost_resilience_score FROM v_growth"
)
GROWTH_VOLATILITY_INDEX = with_views(
    "SELECT round(stddev_pop(CAST(revenue AS DOUBLE)) / nullif(avg(CAST(revenue AS DOUBLE)), 0), 2) "
    "AS growth_volatility_index FROM v_growth"
)
GROWTH_READINESS_SCORE = with_views(
    f"SELECT round(({_R} / nullif({_B}, 0)) * (CAST(sum(conversions) AS DOUBLE) / nullif(sum(clicks), 0)) "
    "* avg(total_engagement) / 100, 2) AS growth_readiness_score FROM v_growth"
)
EXECUTIVE_GROWTH_RISK_OUTLOOK = with_views(
    "SELECT CASE WHEN b > 0 AND r > 3 * b AND c > 0 AND v > 0.15 * c "
    "THEN 'HIGHLY SCALABLE – STRONG UNIT ECONOMICS & EXECUTION' "
    "WHEN c > 0 AND v < 0.08 * c THEN 'FUNNEL LEAKAGE RISK – TARGETED OPTIMIZATION REQUIRED' "
    "ELSE 'STABLE GROWTH – DISCIPLINED EXECUTION ADVISED' END AS executive_growth_risk_outlook FROM ("
    "SELECT sum(revenue) AS r, sum(campaign_budget) AS b, sum(conversions) AS v, sum(clicks) AS c FROM v_growth) t"
)
