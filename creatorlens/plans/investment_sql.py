"""DuckDB reference SQL of the investment and history reports (see ``views_sql``)."""

from creatorlens.plans.views_sql import with_views

_SUMS = "CAST(sum(conversions) AS BIGINT) AS conversions, CAST(sum(revenue_generated) AS DOUBLE) AS revenue"
_ROI = "CASE WHEN investment <> 0 THEN 100 * (revenue - investment) / investment END AS roi_pct"
_SEGMENT = "industry, platform, influencer_category"

SEGMENT_PERFORMANCE_CUBE = with_views(
    f", g AS (SELECT concat_ws('+', CASE WHEN GROUPING(industry) = 0 THEN 'industry' END, CASE WHEN GROUPING(platform) = 0 THEN 'platform' END, "
    f"CASE WHEN GROUPING(influencer_category) = 0 THEN 'influencer_category' END) AS by_, {_SEGMENT}, "
    "CAST(count(DISTINCT campaign_id) AS BIGINT) AS campaigns, "
    "list_sum(list_transform(list_distinct(list((campaign_id, campaign_budget)) FILTER (campaign_budget IS NOT NULL)), "
    f"lambda p: CAST(p[2] AS DOUBLE))) AS investment, {_SUMS} FROM v_exec GROUP BY CUBE ({_SEGMENT})) "
    f"SELECT CASE WHEN by_ = '' THEN 'all' ELSE by_ END AS grouped_by, {_SEGMENT}, campaigns, investment, conversions, revenue, {_ROI} FROM g"
)
CAMPAIGN_ROI_BY_MONTH = with_views(
    ", d AS (SELECT strftime(date, '%Y-%m') AS month, campaign_id, campaign_budget, revenue_generated FROM v_exec WHERE date IS NOT NULL), "
    "m AS (SELECT DISTINCT month, campaign_id, campaign_budget FROM d WHERE campaign_budget IS NOT NULL), "
    "n AS (SELECT campaign_id, campaign_budget, count(*) AS months FROM m GROUP BY ALL), "
    "i AS (SELECT month, sum(CAST(campaign_budget AS DOUBLE) / months) AS investment FROM m JOIN n USING (campaign_id, campaign_budget) GROUP BY month), "
    "r AS (SELECT month, CAST(sum(revenue_generated) AS DOUBLE) AS revenue FROM d GROUP BY month) "
    f"SELECT month, revenue, investment, {_ROI} FROM r LEFT JOIN i USING (month)"
)
CAMPAIGN_SPEND_EFFICIENCY = with_views(
    ", b AS (SELECT campaign_id, CAST(sum(campaign_budget) AS DOUBLE) AS investment FROM (SELECT DISTINCT campaign_id, campaign_budget FROM v_exec) p GROUP BY campaign_id), "
    "s AS (SELECT campaign_id, sum(clicks) AS clicks, sum(likes + comments + shares) AS engagement, sum(conversions) AS conversions, "
    "CAST(sum(revenue_generated) AS DOUBLE) AS revenue FROM v_exec GROUP BY campaign_id), "
    "a AS (SELECT campaign_id, investment, clicks, engagement, conversions, revenue FROM s JOIN b USING (campaign_id) UNION ALL "
    "SELECT NULL, sum(investment), sum(clicks), sum(engagement), sum(conversions), sum(revenue) FROM s JOIN b USING (campaign_id) HAVING count(*) > 0) "
    "SELECT campaign_id, investment, CAST(clicks AS BIGINT) AS clicks, CAST(engagement AS BIGINT) AS engagement, CAST(conversions AS BIGINT) AS conversions, "
    "revenue, investment / nullif(clicks, 0) AS cost_per_click, investment / nullif(engagement, 0) AS cost_per_engagement, "
    f"investment / nullif(conversions, 0) AS cost_per_conversion, {_ROI} FROM a"
)
BRAND_COHORT_RETENTION = with_views(
    ", s AS (SELECT DISTINCT brand_id, date_trunc('month', campaign_start_date) AS m FROM c_campaigns WHERE brand_id IS NOT NULL AND campaign_start_date IS NOT NULL), "
    "f AS (SELECT brand_id, min(m) AS c FROM s GROUP BY brand_id), k AS (SELECT c, count(*) AS n FROM f GROUP BY c), "
    "t AS (SELECT c, n, unnest(range(0, 1 + date_diff('month', c, (SELECT max(m) FROM s)))) AS k FROM k) "
    "SELECT strftime(t.c, '%Y-%m') AS cohort_month, CAST(k AS INTEGER) AS months_since, CAST(n AS BIGINT) AS cohort_brands, "
    "CAST(count(s.brand_id) AS BIGINT) AS active_brands, 100.0 * count(s.brand_id) / n AS retention_pct "
    "FROM t JOIN f ON f.c = t.c LEFT JOIN s ON s.brand_id = f.brand_id AND date_diff('month', t.c, s.m) = k GROUP BY t.c, k, n"
)
REVENUE_RESTATEMENT_BY_ARRIVAL = with_views(
    ", v AS (SELECT DISTINCT performance_id, ingested_at, strftime(date, '%Y-%m') AS m, revenue_generated AS r FROM p_parsed), "
    "w AS (SELECT *, strftime(ingested_at AT TIME ZONE 'UTC', '%Y-%m') AS am, lag(m) OVER o AS pm, lag(r) OVER o AS pr FROM v "
    "WINDOW o AS (PARTITION BY performance_id ORDER BY ingested_at)), "
    "e AS (SELECT m, am, r AS change, CAST(pr IS NULL AS BIGINT) AS fresh, CAST(pr IS NOT NULL AS BIGINT) AS corrected FROM w "
    "UNION ALL SELECT pm, am, -pr, 0, 0 FROM w WHERE pr IS NOT NULL), "
    "g AS (SELECT m AS month, am AS arrival_month, CAST(sum(fresh) AS BIGINT) AS new_records, CAST(sum(corrected) AS BIGINT) AS corrected_records, "
    "CAST(sum(change) AS DECIMAL(22,2)) AS revenue_change FROM e GROUP BY ALL) "
    "SELECT *, CAST(sum(revenue_change) OVER (PARTITION BY month ORDER BY arrival_month) AS DECIMAL(22,2)) AS known_revenue FROM g"
)
SPEND_REALLOCATION_PLAN = with_views(
    ", b AS (SELECT brand_id, p, CAST(sum(campaign_budget) AS DOUBLE) AS investment FROM "
    "(SELECT DISTINCT brand_id, lower(platform) AS p, campaign_id, campaign_budget FROM v_exec) d GROUP BY ALL HAVING sum(campaign_budget) > 0), "
    "g AS (SELECT b.brand_id, b.p AS platform, investment, CAST(sum(revenue_generated) AS DOUBLE) AS revenue FROM b JOIN v_exec v "
    "ON v.brand_id IS NOT DISTINCT FROM b.brand_id AND lower(v.platform) IS NOT DISTINCT FROM b.p GROUP BY ALL), "
    "r AS (SELECT *, round(100 * revenue) / round(100 * investment) AS return_per_unit FROM g), "
    # The part of the brand's spend that better platforms took decides between the most, the least and what is left.
    "w AS (SELECT *, sum(investment) OVER (PARTITION BY brand_id) AS total, sum(investment) OVER (PARTITION BY brand_id "
    "ORDER BY return_per_unit DESC, platform NULLS LAST ROWS UNBOUNDED PRECEDING) AS so_far FROM r), "
    "a AS (SELECT *, CASE WHEN 2 * so_far <= total THEN 1.2 * investment WHEN 2 * (so_far - investment) >= total THEN 0.8 * investment "
    "ELSE total - 1.2 * (so_far - investment) - 0.8 * (total - so_far) END AS planned_investment FROM w) "
    "SELECT brand_id, platform, investment, revenue, return_per_unit, planned_investment, return_per_unit * planned_investment AS expected_revenue FROM a"
)
