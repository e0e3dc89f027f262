"""Recency, frequency and monetary (RFM) segmentation of campaigns, brands or influencers.

Measures come from one grouped aggregation; the snapshot date (latest date
plus one day) is a scalar subquery. Each measure is then ranked over all
entities with a distributed global rank and cut into rank quintiles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorlens.operators.ranking import global_rank, quintile_score

SEGMENT_CHAMPIONS = "Champions"
SEGMENT_LOYAL = "Loyal Customers"
SEGMENT_RECENT = "Recent Customers"
SEGMENT_AT_RISK = "At Risk"
SEGMENT_OTHERS = "Others"

RFM_COLUMNS = ("Recency", "Frequency", "Monetary", "R_Score", "F_Score", "M_Score", "RFM_Score", "Segment")


def rfm_measures(rows: DataFrame, id_col: str, refunds: bool = False) -> DataFrame:
    """Recency (days before the snapshot), Frequency (records) and Monetary (revenue) per entity.

    Only entities with a non-NULL id and at least one dated record appear.
    With ``refunds``, a column Refunds adds up negative revenue, as a positive amount.
    """
    snapshot = F.date_add(rows.agg(F.max("date")).scalar(), 1)
    per_entity = rows.filter(F.col(id_col).isNotNull()).groupBy(id_col).agg(
        F.max("date").alias("_last"),
        F.count("performance_id").alias("Frequency"),
        F.sum("revenue_generated").alias("Monetary"),
        *([F.sum(F.greatest(-F.col("revenue_generated"), F.lit(0))).alias("Refunds")] if refunds else []),
    )
    amounts = ("Monetary", "Refunds") if refunds else ("Monetary",)
    return per_entity.filter(F.col("_last").isNotNull()).select(
        id_col,
        F.datediff(snapshot, F.col("_last")).cast("bigint").alias("Recency"),
        F.col("Frequency").cast("bigint"),
        *[F.coalesce(F.col(amount), F.lit(0)).cast("decimal(22,2)").alias(amount) for amount in amounts],
    )


def with_score(measures: DataFrame, id_col: str, order: Column, score: str) -> DataFrame:
    """Add ``score``, the quintile of each entity's rank in ``order``; equal measures rank by id."""
    ranked = global_rank(measures, [order, F.col(id_col).asc()], name="_rank")
    return ranked.withColumn(score, quintile_score("_rank", "_n")).drop("_rank", "_n")


def rfm_scores(measures: DataFrame, id_col: str) -> DataFrame:
    """Add R, F and M quintile scores (recency ranked descending) and the three-digit RFM_Score."""
    scored = with_score(measures, id_col, F.col("Recency").desc(), "R_Score")
    scored = with_score(scored, id_col, F.col("Frequency").asc(), "F_Score")
    scored = with_score(scored, id_col, F.col("Monetary").asc(), "M_Score")
    return scored.withColumn(
        "RFM_Score", F.concat(F.col("R_Score").cast("string"), F.col("F_Score").cast("string"), F.col("M_Score").cast("string"))
    )


def rfm_segment(scores: DataFrame, m_score: str = "M_Score", name: str = "Segment") -> DataFrame:
    """Add the first matching segment label, with the monetary score of column ``m_score``."""
    r, f, m = F.col("R_Score"), F.col("F_Score"), F.col(m_score)
    segment = (
        F.when((r >= 4) & (f >= 4) & (m >= 4), F.lit(SEGMENT_CHAMPIONS))
        .when((f >= 4) & (m >= 4), F.lit(SEGMENT_LOYAL))
        .when(r >= 4, F.lit(SEGMENT_RECENT))
        .when((r <= 2) & (f >= 3), F.lit(SEGMENT_AT_RISK))
        .otherwise(F.lit(SEGMENT_OTHERS))
    )
    return scores.withColumn(name, segment)


def rfm_segments(rows: DataFrame, id_col: str) -> DataFrame:
    """RFM measures, scores and segments keyed by ``id_col`` over performance-level rows."""
    segmented = rfm_segment(rfm_scores(rfm_measures(rows, id_col), id_col))
    return segmented.select(id_col, *RFM_COLUMNS)


def rfm_segments_by_basis(rows: DataFrame, id_col: str) -> DataFrame:
    """Scores and segments by revenue before refunds (gross) and after them (net), side by side."""
    measures = rfm_measures(rows, id_col, refunds=True)
    gross = measures.withColumn("Monetary_Gross", (F.col("Monetary") + F.col("Refunds")).cast("decimal(22,2)"))
    scored = with_score(rfm_scores(gross, id_col), id_col, F.col("Monetary_Gross").asc(), "M_Score_Gross")
    segmented = rfm_segment(rfm_segment(scored, "M_Score_Gross", "Segment_Gross"), "M_Score", "Segment_Net")
    return segmented.select(
        id_col, "Recency", "Frequency", "Monetary_Gross", "Refunds", F.col("Monetary").alias("Monetary_Net"), "R_Score", "F_Score",
        "M_Score_Gross", F.col("M_Score").alias("M_Score_Net"), "Segment_Gross", "Segment_Net",
    )
