"""DuckDB reference SQL of the RFM segmentations, ranking with plain unpartitioned windows."""

from creatorlens.plans.views_sql import with_views


def _score(rank: str) -> str:
    return f"CAST(CASE WHEN n >= 2 THEN greatest(1, (5 * ({rank} - 1) + n - 2) // (n - 1)) ELSE 1 END AS INTEGER)"


def rfm_sql(source: str, key: str) -> str:
    """RFM scores and segments keyed by ``key`` over the rows of CTE ``source``."""
    return with_views(
        f", m AS (SELECT {key}, CAST((SELECT max(date) + 1 FROM {source}) - max(date) AS BIGINT) AS Recency, "
        f"CAST(count(performance_id) AS BIGINT) AS Frequency, CAST(sum(revenue_generated) AS DECIMAL(22,2)) AS Monetary "
        f"FROM {source} WHERE {key} IS NOT NULL GROUP BY {key} HAVING max(date) IS NOT NULL), "
        f"r AS (SELECT *, row_number() OVER (ORDER BY Recency DESC, {key}) AS rr, "
        f"row_number() OVER (ORDER BY Frequency, {key}) AS fr, row_number() OVER (ORDER BY Monetary, {key}) AS mr, "
        f"count(*) OVER () AS n FROM m), "
        f"s AS (SELECT {key}, Recency, Frequency, Monetary, {_score('rr')} AS R_Score, {_score('fr')} AS F_Score, "
        f"{_score('mr')} AS M_Score FROM r) "
        f"SELECT {key}, Recency, Frequency, Monetary, R_Score, F_Score, M_Score, "
        "CAST(R_Score AS VARCHAR) || CAST(F_Score AS VARCHAR) || CAST(M_Score AS VARCHAR) AS RFM_Score, "
        "CASE WHEN R_Score >= 4 AND F_Score >= 4 AND M_Score >= 4 THEN 'Champions' "
        "WHEN F_Score >= 4 AND M_Score >= 4 THEN 'Loyal Customers' WHEN R_Score >= 4 THEN 'Recent Customers' "
        "WHEN R_Score <= 2 AND F_Score >= 3 THEN 'At Risk' ELSE 'Others' END AS Segment FROM s"
    )


RFM_CAMPAIGN_SEGMENTS = rfm_sql("c_performance", "campaign_id")
RFM_BRAND_SEGMENTS = rfm_sql("v_exec", "brand_id")
RFM_INFLUENCER_SEGMENTS = rfm_sql("v_exec", "influencer_id")


def _segment(m: str) -> str:
    return (
        f"CASE WHEN R_Score >= 4 AND F_Score >= 4 AND {m} >= 4 THEN 'Champions' WHEN F_Score >= 4 AND {m} >= 4 THEN 'Loyal Customers' "
        "WHEN R_Score >= 4 THEN 'Recent Customers' WHEN R_Score <= 2 AND F_Score >= 3 THEN 'At Risk' ELSE 'Others' END"
    )


RFM_CAMPAIGN_SEGMENTS_BY_BASIS = with_views(
    ", m AS (SELECT campaign_id, CAST((SELECT max(date) + 1 FROM c_performance) - max(date) AS BIGINT) AS Recency, "
    "CAST(count(performance_id) AS BIGINT) AS Frequency, "
    "CAST(coalesce(sum(revenue_generated) FILTER (revenue_generated >= 0), 0) AS DECIMAL(22,2)) AS Monetary_Gross, "
    "CAST(coalesce(-sum(revenue_generated) FILTER (revenue_generated < 0), 0) AS DECIMAL(22,2)) AS Refunds "
    "FROM c_performance WHERE campaign_id IS NOT NULL GROUP BY campaign_id HAVING max(date) IS NOT NULL), "
    "r AS (SELECT *, row_number() OVER (ORDER BY Recency DESC, campaign_id) AS rr, row_number() OVER (ORDER BY Frequency, campaign_id) AS fr, "
    "row_number() OVER (ORDER BY Monetary_Gross, campaign_id) AS gr, row_number() OVER (ORDER BY Monetary_Gross - Refunds, campaign_id) AS nr, "
    "count(*) OVER () AS n FROM m), "
    "s AS (SELECT campaign_id, Recency, Frequency, Monetary_Gross, Refunds, CAST(Monetary_Gross - Refunds AS DECIMAL(22,2)) AS Monetary_Net, "
    f"{_score('rr')} AS R_Score, {_score('fr')} AS F_Score, {_score('gr')} AS M_Score_Gross, {_score('nr')} AS M_Score_Net FROM r) "
    f"SELECT *, {_segment('M_Score_Gross')} AS Segment_Gross, {_segment('M_Score_Net')} AS Segment_Net FROM s"
)
