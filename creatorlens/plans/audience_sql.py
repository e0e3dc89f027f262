"""DuckDB reference SQL of the audience and traffic-quality reports (see ``views_sql``)."""

from creatorlens.plans.sqltext import xpct, xratio
from creatorlens.plans.views_sql import with_views

_ENG = "(likes + comments + shares)"
_W = "(likes + comments + shares + 2 * conversions)"

TOTAL_CAMPAIGN_REACH = with_views("SELECT CAST(sum(impressions) AS BIGINT) AS total_campaign_reach FROM v_aud")
TOTAL_USER_ENGAGEMENT = with_views(f"SELECT CAST(sum{_ENG} AS BIGINT) AS total_user_engagement FROM v_aud")
ENGAGEMENT_EFFECTIVENESS_PCT = with_views(
    f"SELECT {xpct('sum' + _ENG, 'sum(impressions)')} AS engagement_effectiveness_pct FROM v_aud"
)
COST_PER_CLICK = with_views(
    f"SELECT {xratio('sum(campaign_budget)', 'sum(clicks)', 2, 2, 0)} AS cost_per_click FROM v_aud"
)
HIGH_IMPACT_INFLUENCER_PCT = with_views(
    f"SELECT {xpct('count(DISTINCT influencer_id) FILTER (WHERE impressions > 0 AND 100 * ' + _ENG + ' > 5 * impressions)', 'count(DISTINCT influencer_id)')} "
    "AS high_impact_influencer_pct FROM v_aud"
)
TRAFFIC_QUALITY_INDEX = with_views(
    f"SELECT {xratio('sum' + _W, 'sum(impressions)', 4)} AS traffic_quality_index FROM v_aud"
)
CONVERSION_DEPTH_SCORE = with_views(
    f"SELECT {xratio('sum(conversions)', 'sum' + _ENG, 4)} AS conversion_depth_score FROM v_aud"
)
EFFICIENT_CAMPAIGNS = with_views(
    "SELECT * FROM (SELECT campaign_id, CAST(sum" + _ENG + " AS BIGINT) AS total_engagement, "
    "CAST(sum(campaign_budget) AS DOUBLE) AS total_budget, "
    f"{xratio('sum' + _ENG, 'sum(campaign_budget)', 2, 0, 2)} AS engagement_per_budget "
    "FROM v_aud GROUP BY campaign_id) t WHERE engagement_per_budget > 0.75 ORDER BY engagement_per_budget DESC"
)
INFLUENCER_ENGAGEMENT_PER_FOLLOWER = with_views(
    f"SELECT influencer_id, {xratio('sum' + _ENG, 'sum(followers_count)', 4)} AS engagement_per_follower "
    "FROM v_aud GROUP BY influencer_id ORDER BY engagement_per_follower DESC NULLS LAST"
)
ENGAGEMENT_BY_CAMPAIGN_TYPE = with_views(
    f"SELECT campaign_type, {xratio('sum' + _ENG, 'sum(impressions)', 4)} AS engagement_per_impression "
    "FROM v_aud WHERE campaign_type IS NOT NULL AND trim(campaign_type) <> '' GROUP BY campaign_type "
    "ORDER BY engagement_per_impression DESC NULLS LAST"
)
CAMPAIGN_COST_EFFECTIVENESS = with_views(
    f"SELECT campaign_id, {xratio('sum' + _W, 'sum(campaign_budget)', 2, 0, 2)} AS cost_effectiveness_score "
    "FROM v_aud GROUP BY campaign_id ORDER BY cost_effectiveness_score DESC NULLS LAST"
)
ENGAGEMENT_BUILDUP_CURVE = with_views(
    f", per_day AS (SELECT campaign_id, date, sum{_ENG} AS d FROM v_aud GROUP BY campaign_id, date), "
    "bounds AS (SELECT campaign_id, min(date) AS s, max(date) AS e FROM per_day GROUP BY campaign_id), "
    "spine AS (SELECT campaign_id, unnest(CASE WHEN s IS NULL THEN [CAST(NULL AS DATE)] ELSE "
    "list_transform(generate_series(CAST(s AS TIMESTAMP), CAST(e AS TIMESTAMP), INTERVAL 1 DAY), "
    "lambda t: CAST(t AS DATE)) END) AS day_date FROM bounds) "
    "SELECT s.campaign_id, s.day_date, CAST(sum(COALESCE(p.d, 0)) OVER (PARTITION BY s.campaign_id "
    "ORDER BY s.day_date NULLS FIRST ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cumulative_engagement "
    "FROM spine s LEFT JOIN per_day p ON s.campaign_id = p.campaign_id AND s.day_date = p.date "
    "ORDER BY s.campaign_id, s.day_date NULLS FIRST"
)
ENGAGEMENT_HEALTH_SUMMARY = with_views(
    "SELECT CAST(count(DISTINCT campaign_id) AS BIGINT) AS total_campaigns, "
    f"CAST(sum{_ENG} AS BIGINT) AS total_engagement, CAST(sum(impressions) AS BIGINT) AS total_reach, "
    f"{xpct('sum' + _ENG, 'sum(impressions)')} AS engagement_effectiveness_pct, "
    f"{xpct('sum' + _W, 'sum(campaign_budget)', 2, 0, 2)} AS avg_cost_effectiveness_score, "
    f"{xpct('count(DISTINCT campaign_id) FILTER (WHERE campaign_budget > 0 AND ' + _ENG + ' > 0.75 * campaign_budget)', 'count(DISTINCT campaign_id)')} "
    "AS high_efficiency_campaign_pct FROM v_aud"
)
ENGAGEMENT_VS_REACH = with_views(
    f"SELECT campaign_id, CAST(sum(impressions) AS BIGINT) AS total_reach, CAST(sum{_ENG} AS BIGINT) AS total_engagement "
    "FROM v_aud GROUP BY campaign_id ORDER BY total_reach DESC"
)
COST_VS_CONVERSION_QUALITY = with_views(
    f"SELECT campaign_id, {xratio('sum(campaign_budget)', 'sum(conversions)', 2, 2, 0)} AS cost_per_conversion, "
    f"{xratio('sum(conversions)', 'sum' + _ENG, 4)} AS conversion_depth_score FROM v_aud "
    f"WHERE conversions > 0 AND {_ENG} > 0 GROUP BY campaign_id ORDER BY cost_per_conversion ASC NULLS FIRST"
)
CONVERSION_QUALITY_SIGNAL = with_views(
    "SELECT CASE WHEN avg(depth) < 0.03 THEN 'ENGAGEMENT HIGH BUT CONVERSION QUALITY WEAK' "
    "WHEN avg(cost) > 100 THEN 'COST PER CONVERSION CRITICAL' ELSE 'CONVERSION QUALITY HEALTHY' END "
    "AS conversion_quality_signal FROM ("
    f"SELECT campaign_id, CAST(sum(conversions) AS DOUBLE) / sum{_ENG} AS depth, "
    "CAST(sum(campaign_budget) AS DOUBLE) / sum(conversions) AS cost FROM v_aud "
    f"WHERE conversions > 0 AND {_ENG} > 0 GROUP BY campaign_id) t"
)
ENGAGEMENT_TREND = with_views(
    f"SELECT date, CAST(sum{_ENG} AS BIGINT) AS total_engagement, CAST(sum(impressions) AS BIGINT) AS total_reach, "
    f"{xpct('sum' + _ENG, 'sum(impressions)')} AS engagement_effectiveness_pct FROM v_aud GROUP BY date "
    "ORDER BY date NULLS FIRST"
)
INFLUENCER_IMPACT_SEGMENTS = with_views(
    "SELECT CASE WHEN i > 0 AND e >= 0.08 * i THEN 'High Impact' ELSE 'Others' END AS influencer_segment, "
    "CAST(count(*) AS BIGINT) AS influencer_count FROM ("
    f"SELECT influencer_id, sum{_ENG} AS e, sum(impressions) AS i FROM v_aud GROUP BY influencer_id) t "
    "GROUP BY influencer_segment"
)
