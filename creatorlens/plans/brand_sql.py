"""DuckDB reference SQL of the brand and influencer reports (see ``views_sql``)."""

from creatorlens.plans.sqltext import span, xpct, xratio
from creatorlens.plans.views_sql import with_views

_ENG = "(likes + comments + shares)"

TOTAL_ACTIVE_BRANDS = with_views(
    "SELECT CAST(count(DISTINCT brand_id) FILTER (WHERE revenue_generated > 0) AS BIGINT) AS total_active_brands "
    "FROM v_value"
)
REPEAT_BRAND_CAMPAIGN_RATE = with_views(
    f"SELECT {xpct('count(*) FILTER (WHERE is_repeat_brand = ' + chr(39) + 'Yes' + chr(39) + ')', 'count(*)')} "
    "AS repeat_brand_campaign_rate FROM v_value"
)
PARTNERSHIP_CAMPAIGN_REVENUE = with_views(
    "SELECT campaign_id, CAST(round(sum(revenue_generated), 2) AS DOUBLE) AS revenue_per_campaign FROM v_value "
    "GROUP BY campaign_id"
)
TOP_INFLUENCER_ENGAGEMENT_PCT = with_views(
    f"SELECT {xpct('count(DISTINCT influencer_id) FILTER (WHERE engagement_rate > 8)', 'count(DISTINCT influencer_id)')} "
    "AS top_influencer_engagement_pct FROM v_value"
)
AVG_ENGAGEMENT_RATE = with_views(
    f"SELECT {xratio('sum(engagement_rate)', 'count(engagement_rate)', 2, 2, 0)} AS avg_engagement_rate FROM v_value"
)
INFLUENCER_REVENUE_PER_ENGAGEMENT = with_views(
    f"SELECT influencer_id, {xratio('sum(revenue_generated)', 'sum' + _ENG, 4, 2, 0)} AS revenue_per_engagement "
    "FROM v_value GROUP BY influencer_id ORDER BY revenue_per_engagement DESC NULLS LAST"
)
BRAND_LEADERSHIP = with_views(
    "SELECT brand_id, CAST(round(sum(revenue_generated * CASE WHEN is_repeat_brand = 'Yes' THEN 1.2 ELSE 1.0 END), 2) "
    "AS DOUBLE) AS brand_leadership_score FROM v_value GROUP BY brand_id "
    "ORDER BY brand_leadership_score DESC, brand_id ASC NULLS LAST LIMIT 1000"
)
PLATFORM_IMPACT = with_views(
    "SELECT i.platform, CAST(round(sum(v.revenue_generated), 2) AS DOUBLE) AS platform_revenue, "
    f"{xratio('sum(i.engagement_rate)', 'count(i.engagement_rate)', 2, 2, 0)} AS avg_platform_engagement "
    "FROM v_value v JOIN c_influencers i ON v.influencer_id = i.influencer_id GROUP BY i.platform "
    "ORDER BY platform_revenue DESC"
)
TOP_BRAND_REV_PCT = with_views(
    f"SELECT {xpct('max(t)', 'sum(t)', 2, 2, 2)} AS top_brand_rev_pct "
    "FROM (SELECT sum(revenue_generated) AS t FROM v_value GROUP BY brand_id) x"
)
TOP_BRANDS = with_views(
    "SELECT brand_name, CAST(sum(revenue_generated) AS DOUBLE) AS total_revenue FROM v_value GROUP BY brand_name "
    "ORDER BY total_revenue DESC, brand_name ASC NULLS LAST LIMIT 10"
)
TOP_INFLUENCERS = with_views(
    "SELECT influencer_name, CAST(sum(engagement_rate) AS DOUBLE) / count(engagement_rate) AS avg_engagement "
    "FROM v_value GROUP BY influencer_name ORDER BY avg_engagement DESC NULLS LAST, influencer_name ASC NULLS LAST "
    "LIMIT 10"
)
PLATFORM_INFLUENCER_COUNTS = with_views(
    "SELECT platform, CAST(count(DISTINCT influencer_id) AS BIGINT) AS influencer_count FROM v_value GROUP BY platform"
)
INFLUENCER_REVENUE_CURVE = with_views(
    ", spans AS (SELECT influencer_id, campaign_id, min(campaign_start_date) AS s, max(campaign_end_date) AS e "
    "FROM c_campaigns GROUP BY influencer_id, campaign_id), "
    f"spine AS (SELECT influencer_id, campaign_id, unnest({span('s', 'e')}) AS day_date FROM spans), "
    "daily AS (SELECT campaign_id, date, sum(revenue_generated) AS d FROM c_performance WHERE date IS NOT NULL "
    "GROUP BY campaign_id, date), "
    "per AS (SELECT s.influencer_id, s.day_date, sum(COALESCE(d.d, 0)) AS v FROM spine s LEFT JOIN daily d "
    "ON s.campaign_id = d.campaign_id AND s.day_date = d.date GROUP BY s.influencer_id, s.day_date) "
    "SELECT influencer_id, day_date, CAST(sum(v) OVER (PARTITION BY influencer_id ORDER BY day_date NULLS FIRST "
    "ROWS UNBOUNDED PRECEDING) AS DOUBLE) AS cumulative_revenue FROM per ORDER BY influencer_id, day_date NULLS FIRST"
)
