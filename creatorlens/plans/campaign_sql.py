"""DuckDB reference SQL of the campaign-effectiveness reports (see ``views_sql``)."""

from creatorlens.plans.sqltext import span, xpct, xratio
from creatorlens.plans.views_sql import with_views

TOTAL_CONVERSIONS = with_views("SELECT CAST(sum(conversions) AS BIGINT) AS total_conversions FROM v_camp")
TOTAL_CLICKS = with_views("SELECT CAST(sum(clicks) AS BIGINT) AS total_clicks FROM v_camp")
OVERALL_CONVERSION_RATE_PCT = with_views(
    f"SELECT {xpct('sum(conversions)', 'sum(clicks)')} AS overall_conversion_rate_pct FROM v_camp"
)
COST_PER_CONVERSION = with_views(
    f"SELECT {xratio('sum(campaign_budget)', 'sum(conversions)', 2, 2, 0)} AS cost_per_conversion FROM v_camp"
)
REVENUE_PERIOD_GROWTH = with_views(
    f"SELECT date, {xpct('t - p', 'p', 2, 2, 2)} AS revenue_mom_growth_pct FROM ("
    "SELECT date, t, lag(t) OVER (ORDER BY date NULLS FIRST) AS p FROM ("
    "SELECT date, sum(revenue_generated) AS t FROM v_camp GROUP BY date) a) b ORDER BY date NULLS FIRST"
)
CAMPAIGN_REVENUE = with_views(
    "SELECT campaign_id, CAST(round(sum(revenue_generated), 2) AS DOUBLE) AS revenue_per_campaign FROM v_camp "
    "GROUP BY campaign_id"
)
TOP_CAMPAIGNS = with_views(
    "SELECT campaign_id, CAST(round(sum(revenue_generated), 2) AS DOUBLE) AS total_revenue FROM v_camp "
    "GROUP BY campaign_id ORDER BY total_revenue DESC, campaign_id ASC NULLS LAST LIMIT 10"
)
DAILY_CONVERSION_RATE = with_views(
    f"SELECT date, {xpct('sum(conversions)', 'sum(clicks)')} AS daily_conversion_rate_pct FROM v_camp "
    "GROUP BY date ORDER BY date NULLS FIRST"
)
SPEND_VS_CONVERSION = with_views(
    f"SELECT campaign_id, campaign_budget, {xpct('sum(conversions)', 'sum(clicks)')} AS conversion_efficiency_pct "
    "FROM v_camp GROUP BY campaign_id, campaign_budget"
)
CONVERSION_WASTE_RATIO_PCT = with_views(
    f"SELECT {xpct('sum(clicks) - sum(conversions)', 'sum(clicks)')} AS conversion_waste_ratio_pct FROM v_camp"
)
REVENUE_PER_CLICK_POWER = with_views(
    f"SELECT {xratio('sum(revenue_generated)', 'sum(clicks)', 2, 2, 0)} AS revenue_per_click_power FROM v_camp"
)
CONVERSION_LEVERAGE_INDEX = with_views(
    f"SELECT {xratio('sum(conversions) * sum(revenue_generated)', 'sum(clicks)', 2, 2, 0)} "
    "AS conversion_leverage_index FROM v_camp"
)
REVENUE_DEPENDENCE_INDEX = with_views(
    ", t AS (SELECT campaign_id, sum(revenue_generated) AS total FROM v_camp GROUP BY campaign_id) "
    f"SELECT {xpct('sum(CASE WHEN total * (SELECT count(*) FROM t) > (SELECT sum(total) FROM t) THEN total ELSE 0 END)', 'sum(total)', 2, 2, 2)} "
    "AS revenue_dependence_index FROM t"
)
CAMPAIGN_EFFICIENCY_FRONTIER_SCORE = with_views(
    "SELECT round(avg(conversion_rate_pct) * avg(roi_ratio) * avg(CAST(revenue_generated AS DOUBLE)) "
    "/ nullif(avg(CAST(campaign_budget AS DOUBLE)), 0), 2) AS campaign_efficiency_frontier_score FROM v_camp"
)
PROFIT_RELIABILITY_INDEX = with_views(
    "SELECT round(avg(a) / nullif(avg(v), 0), 2) AS profit_reliability_index FROM ("
    "SELECT campaign_id, avg(roi_ratio) AS a, stddev_pop(CAST(revenue_generated AS DOUBLE)) "
    "/ nullif(avg(CAST(revenue_generated AS DOUBLE)), 0) AS v FROM v_camp GROUP BY campaign_id) t"
)
OPTIMIZATION_SCORES = with_views(
    "SELECT campaign_id, CAST(round(CAST(conversion_rate_pct AS DECIMAL(20,2)) * CAST(roi_ratio AS DECIMAL(20,2)), 2) "
    "AS DOUBLE) AS optimization_score FROM v_camp ORDER BY optimization_score DESC NULLS LAST"
)
CONVERSION_MOMENTUM_INDEX = with_views(
    f"SELECT {xratio('sum(CAST(g AS DECIMAL(20,2)))', 'count(g)', 2, 2, 0)} AS conversion_momentum_index FROM ("
    f"SELECT {xpct('t - p', 'p')} AS g FROM (SELECT t, lag(t) OVER (ORDER BY date NULLS FIRST) AS p FROM ("
    "SELECT date, sum(conversions) AS t FROM v_camp GROUP BY date) a) b) c"
)
CAMPAIGN_MATURITY_CURVE = with_views(
    f", spine AS (SELECT campaign_id, unnest({span('campaign_start_date', 'campaign_end_date')}) AS day_date FROM c_campaigns), "
    "daily AS (SELECT campaign_id, date, sum(revenue_generated) AS d FROM c_performance WHERE date IS NOT NULL "
    "GROUP BY campaign_id, date), "
    "per AS (SELECT s.campaign_id, s.day_date, sum(COALESCE(d.d, 0)) AS v FROM spine s LEFT JOIN daily d "
    "ON s.campaign_id = d.campaign_id AND s.day_date = d.date GROUP BY s.campaign_id, s.day_date) "
    "SELECT campaign_id, day_date, CAST(sum(v) OVER (PARTITION BY campaign_id ORDER BY day_date NULLS FIRST "
    "ROWS UNBOUNDED PRECEDING) AS DOUBLE) AS cumulative_revenue FROM per ORDER BY campaign_id, day_date NULLS FIRST"
)
CAMPAIGN_EFFECTIVENESS_SUMMARY = with_views(
    "SELECT CAST(count(DISTINCT campaign_id) AS BIGINT) AS total_campaigns, "
    "CAST(round(sum(revenue_generated), 2) AS DOUBLE) AS total_revenue, "
    f"{xratio('sum(CAST(roi_ratio AS DECIMAL(20,2)))', 'count(roi_ratio)', 2, 2, 0)} AS avg_roi, "
    f"{xratio('sum(CAST(conversion_rate_pct AS DECIMAL(20,2)))', 'count(conversion_rate_pct)', 2, 2, 0)} AS avg_conversion_rate, "
    f"{xpct('count(DISTINCT campaign_id) FILTER (WHERE roi_ratio < 1)', 'count(DISTINCT campaign_id)')} AS loss_campaign_pct, "
    f"{xpct('count(DISTINCT campaign_id) FILTER (WHERE roi_ratio >= 1.5)', 'count(DISTINCT campaign_id)')} AS high_performer_pct "
    "FROM v_camp"
)
CONVERSION_REVENUE_DIAGNOSTIC_SIGNAL = with_views(
    ", per AS (SELECT campaign_id, sum(revenue_generated) AS rev, sum(campaign_budget) AS bud, "
    "sum(conversions) AS conv, avg(roi_ratio) AS roi, avg(conversion_rate_pct) AS cr FROM v_camp GROUP BY campaign_id) "
    f"SELECT CASE WHEN {xpct('max(rev)', 'sum(rev)', 2, 2, 2)} > 40 "
    "THEN 'REVENUE HIGHLY CONCENTRATED – OPTIMIZATION REQUIRED' "
    f"WHEN {xratio('sum(bud)', 'sum(conv)', 2, 2, 0)} > 500 "
    "THEN 'COST PER CONVERSION CRITICAL – SPEND INEFFICIENCY DETECTED' "
    "WHEN avg(roi) >= 1.3 AND avg(cr) > 5 THEN 'HIGHLY OPTIMIZED CONVERSION ENGINE' "
    "ELSE 'PERFORMANCE STABLE WITH OPTIMIZATION POTENTIAL' END AS conversion_revenue_diagnostic_signal FROM per"
)
