"""Segments before and after refunds."""

import datetime as dt
from decimal import Decimal

from creatorlens.plans import rfm

ROWS = "performance_id string, campaign_id string, date date, revenue_generated decimal(12,2)"


def _rows(spark, amounts):
    day = dt.date(2024, 1, 1)
    return spark.createDataFrame([(f"p{i}", c, day, None if a is None else Decimal(a)) for i, (c, a) in enumerate(amounts)], ROWS)


def test_refunds_lower_only_the_net_score(spark):
    amounts = [("a", 10), ("b", 20), ("c", 30), ("d", 40), ("e", 50), ("e", -45), ("a", None)]
    found = {r.campaign_id: r for r in rfm.rfm_segments_by_basis(_rows(spark, amounts), "campaign_id").collect()}
    e = found["e"]
    assert (e.Monetary_Gross, e.Refunds, e.Monetary_Net, e.M_Score_Gross, e.M_Score_Net) == (50, 45, 5, 5, 1)
    assert (found["a"].Monetary_Gross, found["a"].Refunds, found["a"].M_Score_Gross, found["a"].M_Score_Net) == (10, 0, 1, 2)


def test_both_bases_agree_without_refunds_and_net_is_the_plain_segmentation(spark):
    rows = _rows(spark, [(f"c{i % 9}", i * 7 % 11) for i in range(40)])
    plain = {r.campaign_id: (r.Monetary, r.M_Score, r.Segment) for r in rfm.rfm_segments(rows, "campaign_id").collect()}
    for r in rfm.rfm_segments_by_basis(rows, "campaign_id").collect():
        assert (r.Monetary_Net, r.M_Score_Net, r.Segment_Net) == (r.Monetary_Gross, r.M_Score_Gross, r.Segment_Gross) == plain[r.campaign_id]
