"""DuckDB reference SQL of the revenue forecast, over a full calendar of months per brand (see ``views_sql``)."""

from creatorlens.plans.views_sql import with_views

BRAND_REVENUE_FORECAST = with_views(
    ", r AS (SELECT brand_id, date_trunc('month', date) AS m, CAST(sum(revenue_generated) AS DOUBLE) AS v FROM v_exec WHERE date IS NOT NULL GROUP BY ALL), "
    "z AS (SELECT max(m) AS z FROM r), f AS (SELECT brand_id, min(m) AS f FROM r GROUP BY brand_id), "
    "c AS (SELECT brand_id, unnest(generate_series(CAST(f AS TIMESTAMP), CAST(z AS TIMESTAMP), INTERVAL 1 MONTH)) AS m FROM f, z), "
    "h AS (SELECT c.brand_id, c.m, coalesce(v, 0) AS v FROM c LEFT JOIN r ON r.brand_id = c.brand_id AND r.m = c.m), "
    "t AS (SELECT unnest(generate_series(CAST(z - INTERVAL 5 MONTH AS TIMESTAMP), CAST(z + INTERVAL 3 MONTH AS TIMESTAMP), INTERVAL 1 MONTH)) AS t, z FROM z), "
    "p AS (SELECT brand_id, t, z, (avg(v) + avg(v) FILTER (m >= least(t, z + INTERVAL 1 MONTH) - INTERVAL 12 MONTH)) / 2 AS forecast "
    "FROM t JOIN h ON h.m < t GROUP BY ALL) "
    "SELECT p.brand_id, strftime(t, '%Y-%m') AS month, h.v AS actual_revenue, forecast AS forecast_revenue "
    "FROM p LEFT JOIN h ON h.brand_id = p.brand_id AND h.m = t"
)
