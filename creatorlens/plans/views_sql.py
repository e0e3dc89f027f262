"""DuckDB reference SQL for the cleaned tables and the five views, as one CTE prefix.

``with_views(body)`` returns a complete statement in which ``body`` can read
c_brands, c_influencers, c_campaigns, c_performance, c_payments (cleaned
tables) and v_exec, v_camp, v_value, v_aud, v_growth (views).
"""

from __future__ import annotations

from creatorlens.plans.sqltext import cap, nz, pcount, pdate, pmoney, pnum, title, xpct, xratio

METRICS = ("impressions", "clicks", "likes", "comments", "shares", "conversions")

CLEANED_TABLES = f"""
c_brands AS (
  SELECT DISTINCT brand_id, brand_name,
         COALESCE({cap('industry')}, 'Nan') AS industry,
         COALESCE({title('city')}, 'Nan') AS city,
         contact_email, {pdate('onboard_date')} AS onboard_date
  FROM (SELECT {nz('brand_id')} AS brand_id, {nz('brand_name')} AS brand_name, {nz('industry')} AS industry,
               {nz('city')} AS city, {nz('contact_email')} AS contact_email, {nz('onboard_date')} AS onboard_date
        FROM brands) b
),
i_parsed AS (
  SELECT {nz('influencer_id')} AS influencer_id, {nz('influencer_name')} AS influencer_name,
         {nz('platform')} AS platform, {nz('category')} AS category, followers_count, {nz('city')} AS city,
         CAST(round({pnum(nz('engagement_rate'))} * 1000000) AS BIGINT) AS rate_micro
  FROM influencers
),
i_median AS (SELECT CAST(2 * quantile_cont(rate_micro, 0.5) AS BIGINT) AS m2 FROM i_parsed),
c_influencers AS (
  SELECT DISTINCT influencer_id, influencer_name, platform, category, followers_count,
         CASE WHEN city IS NULL OR lower(city) = 'nan' THEN 'Unknown' ELSE {title('city')} END AS city,
         TRY_CAST(CAST(sign(h2) * ((abs(h2) + 10000) // 20000) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) AS engagement_rate,
         CASE WHEN h2 >= m2 THEN 'High' ELSE 'Low' END AS high_engagement_flag
  FROM (SELECT i_parsed.*, COALESCE(2 * rate_micro, m2) AS h2, m2 FROM i_parsed, i_median) i
),
c_parsed AS (
  SELECT {nz('campaign_id')} AS campaign_id, {nz('brand_id')} AS brand_id, {nz('influencer_id')} AS influencer_id,
         {nz('campaign_type')} AS campaign_type, {pdate(nz('campaign_start_date'))} AS s,
         {pdate(nz('campaign_end_date'))} AS e, campaign_budget, {nz('campaign_status')} AS campaign_status
  FROM campaigns
),
c_brand_rows AS (
  SELECT brand_id, count(*) AS n FROM c_parsed
  WHERE brand_id IS NOT NULL AND campaign_id IS NOT NULL GROUP BY brand_id
),
c_campaigns AS (
  SELECT DISTINCT campaign_id, brand_id, influencer_id, campaign_type, campaign_start_date, campaign_end_date,
         campaign_budget, campaign_status,
         CAST(CASE WHEN campaign_end_date - campaign_start_date < 1 THEN 1
                   ELSE campaign_end_date - campaign_start_date END AS BIGINT) AS campaign_duration_days,
         is_repeat_brand
  FROM (SELECT p.campaign_id, p.brand_id, p.influencer_id, p.campaign_type, p.s AS campaign_start_date,
               COALESCE(p.e, p.s + 7) AS campaign_end_date, p.campaign_budget, p.campaign_status,
               CASE WHEN r.n > 1 THEN 'Yes' ELSE 'No' END AS is_repeat_brand
        FROM c_parsed p LEFT JOIN c_brand_rows r ON p.brand_id = r.brand_id) c
),
p_parsed AS (
  SELECT {nz('performance_id')} AS performance_id, {nz('campaign_id')} AS campaign_id, {pdate(nz('date'))} AS date,
         {', '.join(f"{pcount(m)} AS {m}" for m in METRICS)},
         {pmoney('revenue_generated')} AS revenue_generated,
         CAST(timezone('UTC', ingested_at) AS TIMESTAMP) AS ingested_at
  FROM campaign_performance
),
p_budgets AS (
  SELECT DISTINCT {nz('campaign_id')} AS cid, campaign_budget FROM campaigns WHERE {nz('campaign_id')} IS NOT NULL
),
c_performance AS (
  SELECT DISTINCT p.*,
         CASE WHEN p.revenue_generated > b.campaign_budget THEN 'High' ELSE 'Low' END AS roi_flag,
         CASE WHEN p.revenue_generated < 0 THEN 'Yes' ELSE 'No' END AS revenue_anomaly,
         CASE WHEN p.likes = 0 AND p.comments = 0 AND p.shares = 0 THEN 'Yes' ELSE 'No' END AS zero_engagement_flag
  FROM p_parsed p LEFT JOIN p_budgets b ON p.campaign_id = b.cid
),
c_payments AS (
  SELECT DISTINCT {nz('payment_id')} AS payment_id, {nz('campaign_id')} AS campaign_id,
         {pdate(nz('payment_date'))} AS payment_date, {nz('payment_mode')} AS payment_mode,
         CASE WHEN {nz('payment_status')} IS NULL OR lower(payment_status) = 'nan' THEN 'Pending'
              ELSE {cap('payment_status')} END AS payment_status,
         {pmoney('amount_paid')} AS amount_paid
  FROM payments
)"""

VIEWS = f"""
v_exec AS (
  SELECT p.date, p.performance_id, p.campaign_id, c.brand_id, b.brand_name, b.industry, b.city AS brand_city,
         c.influencer_id, i.influencer_name, i.platform, i.category AS influencer_category, i.followers_count,
         i.engagement_rate, c.campaign_type, c.campaign_status, c.campaign_budget, c.campaign_start_date,
         c.campaign_end_date, c.campaign_duration_days, c.is_repeat_brand, p.impressions, p.clicks, p.likes,
         p.comments, p.shares, p.conversions, p.revenue_generated, p.roi_flag, p.revenue_anomaly,
         p.zero_engagement_flag
  FROM c_performance p
  JOIN c_campaigns c ON p.campaign_id = c.campaign_id
  JOIN c_brands b ON c.brand_id = b.brand_id
  JOIN c_influencers i ON c.influencer_id = i.influencer_id
),
v_camp AS (
  SELECT p.date, p.performance_id, p.campaign_id, c.brand_id, c.influencer_id, c.campaign_type, c.campaign_status,
         c.campaign_budget, p.impressions, p.clicks, p.conversions, p.revenue_generated,
         {xpct('p.clicks', 'p.impressions')} AS ctr_pct,
         {xpct('p.conversions', 'p.clicks')} AS conversion_rate_pct,
         {xratio('p.revenue_generated', 'c.campaign_budget', 2, 2, 2)} AS roi_ratio
  FROM c_performance p JOIN c_campaigns c ON p.campaign_id = c.campaign_id
),
v_value AS (
  SELECT campaign_id, brand_id, brand_name, influencer_id, influencer_name, platform, engagement_rate,
         followers_count, campaign_budget, revenue_generated, impressions, clicks, conversions, likes, comments,
         shares, is_repeat_brand, campaign_status
  FROM v_exec
),
v_aud AS (
  SELECT date, performance_id, campaign_id, brand_id, brand_name, influencer_id, influencer_name, platform,
         followers_count, impressions, clicks, likes, comments, shares, conversions, campaign_budget, campaign_type,
         campaign_status
  FROM v_exec
),
v_growth AS (
  SELECT date, campaign_id, campaign_type, campaign_budget, impressions, clicks, conversions, likes, comments, shares,
         likes + comments + shares AS total_engagement, CAST(conversions * 50 AS DECIMAL(22,2)) AS revenue
  FROM v_aud
)"""


def with_views(body: str) -> str:
    """A full statement: the cleaned-table and view CTEs, then ``body``."""
    return f"WITH {CLEANED_TABLES},{VIEWS}\n{body}"


VW_EXECUTIVE_ANALYTICS = with_views("SELECT * FROM v_exec")
VW_CAMPAIGN_EFFECTIVENESS = with_views("SELECT * FROM v_camp")
VW_BRAND_INFLUENCER_VALUE = with_views("SELECT * FROM v_value")
VW_AUDIENCE_TRAFFIC_QUALITY = with_views("SELECT * FROM v_aud")
VW_GROWTH_STRATEGY = with_views("SELECT * FROM v_growth")
CLEAN_BRANDS = with_views("SELECT * FROM c_brands")
CLEAN_INFLUENCERS = with_views("SELECT * FROM c_influencers")
CLEAN_CAMPAIGNS = with_views("SELECT * FROM c_campaigns")
CLEAN_CAMPAIGN_PERFORMANCE = with_views("SELECT * FROM c_performance")
CLEAN_PAYMENTS = with_views("SELECT * FROM c_payments")
