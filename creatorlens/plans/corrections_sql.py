"""DuckDB reference SQL of the corrected reports (see ``views_sql``).

The approximate reports have no reference SQL: their tests check the
stated error bounds instead.
"""

from creatorlens.plans.sqltext import xpct, xratio
from creatorlens.plans.views_sql import with_views

REVENUE_MONTH_OVER_MONTH = with_views(
    f"SELECT month, CAST(t AS DOUBLE) AS monthly_revenue, {xpct('t - p', 'p', 2, 2, 2)} AS revenue_mom_growth_pct "
    "FROM (SELECT month, t, lag(t) OVER (ORDER BY month) AS p FROM ("
    "SELECT strftime(date, '%Y-%m') AS month, sum(revenue_generated) AS t FROM v_camp WHERE date IS NOT NULL "
    "GROUP BY month) a) b ORDER BY month"
)
REVENUE_GROWTH_BY_YEAR = with_views(
    f"SELECT CAST(y AS INTEGER) AS year, CAST(t AS DOUBLE) AS yearly_revenue, {xpct('t - p', 'p', 2, 2, 2)} "
    "AS revenue_yoy_growth_pct FROM (SELECT y, t, lag(t) OVER (ORDER BY y) AS p FROM ("
    "SELECT year(date) AS y, sum(revenue) AS t FROM v_growth WHERE date IS NOT NULL GROUP BY y) a) b ORDER BY year"
)
CAMPAIGN_BASIS_ROI = with_views(
    ", inv AS (SELECT sum(campaign_budget) AS b FROM (SELECT DISTINCT campaign_id, campaign_budget FROM v_exec "
    "WHERE campaign_budget IS NOT NULL) d), rev AS (SELECT sum(revenue_generated) AS r FROM v_exec) "
    f"SELECT CAST(b AS DOUBLE) AS total_investment, CAST(r AS DOUBLE) AS total_revenue, {xpct('r - b', 'b', 2, 2, 2)} "
    "AS overall_roi_pct FROM inv, rev"
)
CAMPAIGN_KPI_ROLLUP = with_views(
    "SELECT campaign_id, CAST(count(*) AS BIGINT) AS performance_rows, CAST(sum(impressions) AS BIGINT) AS total_impressions, "
    "CAST(sum(clicks) AS BIGINT) AS total_clicks, CAST(sum(likes + comments + shares) AS BIGINT) AS total_engagement, "
    "CAST(sum(conversions) AS BIGINT) AS total_conversions, CAST(sum(revenue_generated) AS DOUBLE) AS total_revenue, "
    f"{xpct('sum(clicks)', 'sum(impressions)')} AS ctr_pct, {xpct('sum(conversions)', 'sum(clicks)')} AS conversion_rate_pct "
    "FROM v_exec GROUP BY campaign_id"
)
PERFORMANCE_LATEST_VERSION = with_views(
    "SELECT DISTINCT * FROM p_parsed QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY performance_id)"
)
CAMPAIGN_BASIS_COST_PER_CONVERSION = with_views(
    ", b AS (SELECT sum(campaign_budget) AS b FROM (SELECT DISTINCT campaign_id, campaign_budget FROM v_camp "
    "WHERE campaign_budget IS NOT NULL) d), v AS (SELECT sum(conversions) AS v FROM v_camp) "
    f"SELECT CAST(b AS DOUBLE) AS total_budget, CAST(v AS BIGINT) AS total_conversions, {xratio('b', 'v', 2, 2, 0)} "
    "AS cost_per_conversion FROM b, v"
)
AVG_SPEND_PER_ACTIVE_MONTH = with_views(
    "SELECT CAST(count(DISTINCT strftime(date, '%Y-%m')) AS BIGINT) AS active_months, "
    f"{xratio('sum(campaign_budget)', 'count(DISTINCT strftime(date, ' + chr(39) + '%Y-%m' + chr(39) + '))', 2, 2, 0)} "
    "AS avg_spend_per_active_month FROM v_growth"
)
CAMPAIGN_PAYMENT_STATUS = with_views(
    ", p AS (SELECT campaign_id, count(*) AS n, "
    "sum(amount_paid) FILTER (payment_status = 'Paid') AS paid, "
    "sum(amount_paid) FILTER (payment_status = 'Pending') AS pending, "
    "sum(amount_paid) FILTER (payment_status = 'Partly paid') AS partly, "
    "sum(amount_paid) FILTER (payment_status = 'Refunded') AS refunded, "
    "sum(amount_paid) FILTER (payment_status = 'Failed') AS failed, "
    "sum(amount_paid) AS total FROM c_payments WHERE campaign_id IS NOT NULL GROUP BY campaign_id), "
    "c AS (SELECT DISTINCT campaign_id, campaign_budget FROM c_campaigns WHERE campaign_id IS NOT NULL) "
    "SELECT c.campaign_id, c.campaign_budget, CAST(COALESCE(p.n, 0) AS BIGINT) AS payments, "
    "CAST(COALESCE(p.paid, 0) AS DOUBLE) AS amount_paid, CAST(COALESCE(p.pending, 0) AS DOUBLE) AS amount_pending, "
    "CAST(COALESCE(p.partly, 0) AS DOUBLE) AS amount_partly_paid, "
    "CAST(COALESCE(p.refunded, 0) AS DOUBLE) AS amount_refunded, CAST(COALESCE(p.failed, 0) AS DOUBLE) AS amount_failed, "
    "CAST(COALESCE(total, 0) - COALESCE(paid, 0) - COALESCE(pending, 0) - COALESCE(partly, 0) - COALESCE(refunded, 0) "
    "- COALESCE(failed, 0) AS DOUBLE) AS amount_other, "
    f"{xpct('COALESCE(p.paid, 0)', 'c.campaign_budget', 2, 2, 2)} AS paid_pct_of_budget "
    "FROM c LEFT JOIN p ON c.campaign_id = p.campaign_id"
)
