"""Cleaning rules on small made-up raw tables with odd rows."""

import datetime as dt
from decimal import Decimal

from creatorlens.operators import cleaning
from creatorlens.plans import audience, campaign, growth, views
from creatorlens.plans.warehouse import Warehouse
from creatorlens.schemas import RAW_SCHEMAS


def _raw(spark, table, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[table])


def test_median_is_taken_before_removing_copies(spark):
    rows = [("I1", "A", "X", "c", 1, "pune", "1"), ("I2", "B", "X", "c", 1, "pune", "2"),
            ("I3", "C", "X", "c", 1, "pune", "9"), ("I3", "C", "X", "c", 1, "pune", "9"),
            ("I4", "D", "X", "c", 1, "pune", None), ("I5", "E", "X", "c", 1, "pune", "high")]
    out = {r.influencer_id: (r.engagement_rate, r.high_engagement_flag)
           for r in cleaning.clean_influencers(_raw(spark, "influencers", rows)).collect()}
    assert out == {
        "I1": (Decimal("1.00"), "Low"), "I2": (Decimal("2.00"), "Low"), "I3": (Decimal("9.00"), "High"),
        "I4": (Decimal("5.50"), "High"), "I5": (Decimal("5.50"), "High"),
    }


def test_no_parseable_rate_leaves_nulls_and_low_flags(spark):
    rows = [("I1", "A", "X", "c", 1, None, "n/a"), ("I2", "B", "X", "c", 1, None, "4.5%")]
    out = [(r.engagement_rate, r.high_engagement_flag) for r in cleaning.clean_influencers(_raw(spark, "influencers", rows)).collect()]
    assert out == [(None, "Low"), (None, "Low")]


def test_repeat_flag_counts_copies_before_removing_them(spark):
    rows = [("C1", "B1", "I1", "Review", "2024-01-01", "2024-01-05", Decimal("10.00"), "Active")] * 2
    rows.append(("C2", "B2", "I1", "Review", "2024-01-01", "2024-01-05", Decimal("10.00"), "Active"))
    rows.append(("C3", None, "I1", "Review", "2024-01-01", "2024-01-05", Decimal("10.00"), "Active"))
    rows.append(("C4", None, "I1", "Review", "2024-01-01", "2024-01-05", Decimal("10.00"), "Active"))
    out = {r.campaign_id: r.is_repeat_brand for r in cleaning.clean_campaigns(_raw(spark, "campaigns", rows)).collect()}
    assert out == {"C1": "Yes", "C2": "No", "C3": "No", "C4": "No"}


def test_invalid_start_gives_null_dates_and_one_null_curve_day(spark):
    rows = [("C1", "B1", "I1", " ", "2024-02-30", None, Decimal("10.00"), "Active"),
            ("C2", "B1", "I1", "Review", "2024-03-01", None, None, "Active")]
    clean = cleaning.clean_campaigns(_raw(spark, "campaigns", rows))
    got = {r.campaign_id: (r.campaign_start_date, r.campaign_end_date, r.campaign_duration_days) for r in clean.collect()}
    assert got == {"C1": (None, None, None), "C2": (dt.date(2024, 3, 1), dt.date(2024, 3, 8), 7)}
    perf = cleaning.clean_performance(_raw(spark, "campaign_performance", []), _raw(spark, "campaigns", rows))
    curve = [tuple(r) for r in campaign.campaign_maturity_curve(clean, perf).filter("campaign_id = 'C1'").collect()]
    assert curve == [("C1", None, 0.0)]


def test_metrics_parse_or_become_zero(spark):
    ts = dt.datetime(2024, 1, 2)
    rows = [("P1", "C1", "2024-01-01", "10", "12.0", "1", "0", "0", "1", "1.2e3", ts),
            ("P2", "C1", "2024-01-01", "10", "unknown", "0", "0", "0", "1", "₹1,250.00", ts),
            ("P3", "C1", "2024-01-01", "10", "NaN", "0", "0", "0", "1", "-5", ts),
            ("P3", "C1", "2024-01-01", "10", "NaN", "0", "0", "0", "1", "-5", ts)]
    campaigns = [("C1", "B1", "I1", "Review", "2024-01-01", "2024-01-05", Decimal("100.00"), "Active"),
                 ("C1", "B1", "I1", "Review", "2024-01-01", "2024-01-05", Decimal("2000.00"), "Paused")]
    out = cleaning.clean_performance(_raw(spark, "campaign_performance", rows), _raw(spark, "campaigns", campaigns))
    got = sorted((r.performance_id, r.clicks, r.revenue_generated, r.roi_flag, r.revenue_anomaly, r.zero_engagement_flag) for r in out.collect())
    assert got == [
        ("P1", 12, Decimal("1200.00"), "High", "No", "No"),
        ("P1", 12, Decimal("1200.00"), "Low", "No", "No"),
        ("P2", 0, Decimal("0.00"), "Low", "No", "Yes"),
        ("P3", 0, Decimal("-5.00"), "Low", "Yes", "Yes"),
    ]


def test_blank_campaign_type_is_dropped_by_trim_but_kept_when_only_empty_is_excluded(spark):
    ts = dt.datetime(2024, 1, 2)
    raw = {
        "brands": [("B1", "N", "x", "y", None, None)],
        "influencers": [("I1", "N", "X", "c", 1, None, "1")],
        "campaigns": [("C1", "B1", "I1", " ", "2024-01-01", "2024-01-03", Decimal("100.00"), "Active"),
                      ("C2", "B1", "I1", "", "2024-01-01", "2024-01-03", Decimal("100.00"), "Active")],
        "campaign_performance": [("P1", "C1", "2024-01-01", "100", "10", "1", "1", "1", "1", "5", ts),
                                 ("P2", "C2", "2024-01-01", "100", "10", "1", "1", "1", "1", "5", ts)],
        "payments": [],
    }
    wh = Warehouse(spark, {k: _raw(spark, k, v) for k, v in raw.items()}, materialize=False)
    aud = views.audience_traffic_quality(views.executive_analytics(
        wh.clean("campaign_performance"), wh.clean("campaigns"), wh.clean("brands"), wh.clean("influencers")))
    assert audience.engagement_by_campaign_type(aud).count() == 0
    types = [r.campaign_type for r in growth.campaign_type_scalability(views.growth_strategy(aud)).collect()]
    assert types == [" "]
