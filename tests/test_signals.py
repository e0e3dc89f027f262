"""Every branch of the four one-line signals, on tiny made-up views, including exact thresholds."""

from decimal import Decimal

import pytest

from creatorlens.plans import audience, campaign, executive, growth


def _label(df):
    return df.first()[0]


@pytest.mark.parametrize(
    "revenues,expected",
    [
        (["130", "130"], "STRONG & STABLE"),
        (["65", "65"], "STRONG & STABLE"),
        (["0", "200"], "PROFITABLE BUT VOLATILE"),
        (["50", "50"], "PROFITABLE BUT VOLATILE"),
        (["40", "40"], "HIGH RISK"),
    ],
)
def test_executive_revenue_signal(spark, revenues, expected):
    rows = [(Decimal(r), Decimal("100")) for r in revenues]
    view = spark.createDataFrame(rows, "revenue_generated decimal(12,2), campaign_budget decimal(12,2)")
    assert _label(executive.executive_revenue_signal(view)) == expected


@pytest.mark.parametrize(
    "rows,expected",
    [
        ([("C1", "100", "10", 1, 1.0, 1.0), ("C2", "10", "10", 1, 1.0, 1.0)], "REVENUE HIGHLY CONCENTRATED – OPTIMIZATION REQUIRED"),
        ([("C1", "10", "1000", 1, 1.0, 1.0), ("C2", "10", "1000", 1, 1.0, 1.0), ("C3", "10", "1000", 1, 1.0, 1.0)],
         "COST PER CONVERSION CRITICAL – SPEND INEFFICIENCY DETECTED"),
        ([("C1", "10", "10", 1, 1.5, 6.0), ("C2", "10", "10", 1, 1.3, 6.0), ("C3", "10", "10", 1, 1.2, 6.0)],
         "HIGHLY OPTIMIZED CONVERSION ENGINE"),
        ([("C1", "10", "10", 1, 1.0, 6.0), ("C2", "10", "10", 1, 1.0, 6.0), ("C3", "10", "10", 1, 1.0, 6.0)],
         "PERFORMANCE STABLE WITH OPTIMIZATION POTENTIAL"),
    ],
)
def test_conversion_revenue_diagnostic_signal(spark, rows, expected):
    data = [(c, Decimal(r), Decimal(b), v, roi, cr) for c, r, b, v, roi, cr in rows]
    view = spark.createDataFrame(
        data,
        "campaign_id string, revenue_generated decimal(12,2), campaign_budget decimal(12,2), conversions bigint, "
        "roi_ratio double, conversion_rate_pct double",
    )
    assert _label(campaign.conversion_revenue_diagnostic_signal(view)) == expected


@pytest.mark.parametrize(
    "conversions,engagement,budget,expected",
    [
        (1, 100, "10", "ENGAGEMENT HIGH BUT CONVERSION QUALITY WEAK"),
        (10, 100, "2000", "COST PER CONVERSION CRITICAL"),
        (10, 100, "1000", "CONVERSION QUALITY HEALTHY"),
        (3, 100, "10", "CONVERSION QUALITY HEALTHY"),
    ],
)
def test_conversion_quality_signal(spark, conversions, engagement, budget, expected):
    rows = [("C1", conversions, engagement, 0, 0, Decimal(budget))]
    view = spark.createDataFrame(
        rows, "campaign_id string, conversions bigint, likes bigint, comments bigint, shares bigint, campaign_budget decimal(12,2)"
    )
    assert _label(audience.conversion_quality_signal(view)) == expected


@pytest.mark.parametrize(
    "revenue,conversions,clicks,expected",
    [
        ("400", 20, 100, "HIGHLY SCALABLE – STRONG UNIT ECONOMICS & EXECUTION"),
        ("400", 15, 100, "STABLE GROWTH – DISCIPLINED EXECUTION ADVISED"),
        ("300", 20, 100, "STABLE GROWTH – DISCIPLINED EXECUTION ADVISED"),
        ("400", 5, 100, "FUNNEL LEAKAGE RISK – TARGETED OPTIMIZATION REQUIRED"),
        ("200", 8, 100, "STABLE GROWTH – DISCIPLINED EXECUTION ADVISED"),
    ],
)
def test_executive_growth_risk_outlook(spark, revenue, conversions, clicks, expected):
    rows = [(Decimal(revenue), Decimal("100"), conversions, clicks, 3, 2)]
    view = spark.createDataFrame(
        rows,
        "revenue decimal(22,2), campaign_budget decimal(12,2), conversions bigint, clicks bigint, total_engagement bigint, "
        "impressions bigint",
    )
    assert _label(growth.executive_growth_risk_outlook(view)) == expected
