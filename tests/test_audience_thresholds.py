"""Threshold and rounding-order cases of the audience reports, on made-up rows."""

from decimal import Decimal

from creatorlens.plans import audience

SCHEMA = (
    "campaign_id string, influencer_id string, impressions bigint, clicks bigint, likes bigint, comments bigint, "
    "shares bigint, conversions bigint, campaign_budget decimal(12,2), followers_count bigint"
)


def _rows(spark, rows):
    return spark.createDataFrame(
        [(c, i, imp, 1, likes, 0, 0, 0, Decimal(b), 1) for c, i, imp, likes, b in rows], SCHEMA
    )


def test_efficiency_is_tested_on_the_rounded_ratio(spark):
    view = _rows(spark, [("C1", "I1", 1, 751, "1000"), ("C2", "I1", 1, 755, "1000"), ("C3", "I1", 1, 745, "1000"), ("C4", "I1", 1, 5, "0")])
    got = {r.campaign_id: r.engagement_per_budget for r in audience.efficient_campaigns(view).collect()}
    assert got == {"C2": 0.76}


def test_high_impact_needs_more_than_five_percent(spark):
    view = _rows(spark, [("C1", "I1", 100, 5, "1"), ("C1", "I2", 100, 6, "1"), ("C1", "I3", 0, 9, "1")])
    assert audience.high_impact_influencer_pct(view).first()[0] == 33.33


def test_interaction_segment_starts_at_eight_percent(spark):
    view = _rows(spark, [("C1", "I1", 100, 8, "1"), ("C1", "I2", 100, 7, "1"), ("C1", "I3", 0, 9, "1")])
    got = {r.influencer_segment: r.influencer_count for r in audience.influencer_impact_segments(view).collect()}
    assert got == {"High Impact": 1, "Others": 2}
