"""A small hand-computed data set: three campaigns, three performance records.

All names, ids and amounts below are made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest

from creatorlens.plans import audience, campaign, executive, growth, rfm, views
from creatorlens.plans.warehouse import Warehouse
from creatorlens.schemas import RAW_SCHEMAS

D = dt.date


def _ts(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, day, 12, 0, 0)


@pytest.fixture(scope="module")
def wh(spark):
    raw = {
        "brands": [("B1", "Brand One", "FinTech", "delhi", "one@brand.example", "2023-01-01"),
                   ("B2", "Brand Two", None, None, None, "2023-02-30")],
        "influencers": [("I1", "Ira", "Instagram", "Food", 1000, "navi-MUMBAI", "5.00"),
                        ("I2", "Ivo", "YouTube", "Tech", 2000, "NAN", "3.00")],
        "campaigns": [("C1", "B1", "I1", "Giveaway", "2024-01-01", "2024-01-03", Decimal("100.00"), "Active"),
                      ("C2", "B1", "I2", "Review", "2024-01-02", "2024-01-01", Decimal("100.00"), "Paused"),
                      ("C3", "B2", "I1", "Review", "2024-01-05", "2024-01-06", Decimal("50.00"), "Cancelled")],
        "campaign_performance": [
            ("P1", "C1", "2024-01-01", "1000", "160", "10", "5", "5", "23", "150", _ts(2)),
            ("P2", "C1", "2024-01-03", "0", "0", "0", "0", "0", "0", "0", _ts(4)),
            ("P3", "C2", "2024-01-03", "500", "40", "4", "3", "3", "2", "90", _ts(4)),
        ],
        "payments": [("Y1", "C1", "2024-01-05", "UPI", "partly PAID", "50.00"), ("Y2", "C9", None, None, None, "tbd")],
    }
    frames = {name: spark.createDataFrame(rows, RAW_SCHEMAS[name]) for name, rows in raw.items()}
    return Warehouse(spark, frames, materialize=False)


def _exec(wh):
    return views.executive_analytics(wh.clean("campaign_performance"), wh.clean("campaigns"), wh.clean("brands"), wh.clean("influencers"))


def _camp(wh):
    return views.campaign_effectiveness(wh.clean("campaign_performance"), wh.clean("campaigns"))


def _scalar(df):
    rows = df.collect()
    assert len(rows) == 1 and len(rows[0]) == 1
    return rows[0][0]


def test_duration_and_return_flags(wh):
    durations = dict(wh.clean("campaigns").select("campaign_id", "campaign_duration_days").collect())
    assert durations == {"C1": 2, "C2": 1, "C3": 1}
    flags = dict(wh.clean("campaign_performance").select("performance_id", "roi_flag").collect())
    assert flags == {"P1": "High", "P2": "Low", "P3": "Low"}


def test_campaign_view_ratios_round_exactly(wh):
    rows = {r.performance_id: r for r in _camp(wh).collect()}
    assert (rows["P1"].ctr_pct, rows["P1"].conversion_rate_pct, rows["P1"].roi_ratio) == (16.0, 14.38, 1.5)
    assert (rows["P2"].ctr_pct, rows["P2"].conversion_rate_pct, rows["P2"].roi_ratio) == (None, None, 0.0)


def test_executive_scalars(wh):
    view = _exec(wh)
    assert _scalar(executive.total_revenue(view)) == 240.0
    assert _scalar(executive.total_investment(view)) == 100.0
    assert _scalar(executive.overall_roi_pct(view)) == 140.0
    assert _scalar(executive.brand_retention_pct(wh.clean("campaigns"))) == 66.67
    assert _scalar(executive.revenue_volatility_score(view)) == 0.77
    assert _scalar(executive.executive_revenue_signal(view)) == "PROFITABLE BUT VOLATILE"
    assert _scalar(executive.campaign_failure_ratio(view)) == 50.0
    assert _scalar(executive.revenue_coverage_index(view)) == 100.0
    assert _scalar(executive.capital_exposed(view)) == 100.0


def test_budget_per_record_and_growth_by_observed_date(wh):
    assert _scalar(campaign.cost_per_conversion(_camp(wh))) == 12.0
    growth_rows = [tuple(r) for r in campaign.revenue_period_growth(_camp(wh)).collect()]
    assert growth_rows == [(D(2024, 1, 1), None), (D(2024, 1, 3), -40.0)]


def test_maturity_curve_fills_gaps_keeps_seed_and_ignores_out_of_range(wh):
    rows = [tuple(r) for r in campaign.campaign_maturity_curve(wh.clean("campaigns"), wh.clean("campaign_performance")).collect()]
    assert rows == [
        ("C1", D(2024, 1, 1), 150.0), ("C1", D(2024, 1, 2), 150.0), ("C1", D(2024, 1, 3), 150.0),
        ("C2", D(2024, 1, 2), 0.0),
        ("C3", D(2024, 1, 5), 0.0), ("C3", D(2024, 1, 6), 0.0),
    ]


def test_proxy_revenue_year_to_date(wh):
    g = views.growth_strategy(views.audience_traffic_quality(_exec(wh)))
    assert _scalar(growth.ytd_revenue(g)) == 1250.0
    assert sorted(r.cumulative_ytd_revenue for r in growth.cumulative_ytd(g).collect()) == [1150.0, 1250.0, 1250.0]


def test_rfm_recency_tie_is_broken_by_id(wh):
    rows = {r.campaign_id: (r.RFM_Score, r.Segment) for r in rfm.rfm_segments(wh.clean("campaign_performance"), "campaign_id").collect()}
    assert rows == {"C1": ("155", "Loyal Customers"), "C2": ("511", "Recent Customers")}


def test_text_defaults(wh):
    brands = {r.brand_id: (r.industry, r.city, r.onboard_date) for r in wh.clean("brands").collect()}
    assert brands == {"B1": ("Fintech", "Delhi", D(2023, 1, 1)), "B2": ("Nan", "Nan", None)}
    cities = dict(wh.clean("influencers").select("influencer_id", "city").collect())
    assert cities == {"I1": "Navi-Mumbai", "I2": "Unknown"}
    payments = {r.payment_id: (r.payment_status, r.amount_paid) for r in wh.clean("payments").collect()}
    assert payments == {"Y1": ("Partly paid", Decimal("50.00")), "Y2": ("Pending", Decimal("0.00"))}


def test_empty_performance_gives_null_sums_zero_counts_and_last_labels(spark):
    empty = {name: spark.createDataFrame([], RAW_SCHEMAS[name]) for name in RAW_SCHEMAS}
    wh = Warehouse(spark, empty, materialize=False)
    view = _exec(wh)
    assert _scalar(executive.total_revenue(view)) is None
    assert _scalar(executive.total_campaigns(view)) == 0
    assert _scalar(executive.overall_roi_pct(view)) is None
    assert _scalar(executive.executive_revenue_signal(view)) == "HIGH RISK"
    aud = views.audience_traffic_quality(view)
    assert _scalar(audience.conversion_quality_signal(aud)) == "CONVERSION QUALITY HEALTHY"
    assert _scalar(campaign.conversion_revenue_diagnostic_signal(_camp(wh))) == "PERFORMANCE STABLE WITH OPTIMIZATION POTENTIAL"
    assert _scalar(growth.executive_growth_risk_outlook(views.growth_strategy(aud))) == "STABLE GROWTH – DISCIPLINED EXECUTION ADVISED"


def test_campaign_budget_basis_counts_equal_budgets_of_two_campaigns(wh):
    from creatorlens.plans import corrections

    view = _exec(wh)
    assert _scalar(executive.total_investment(view, budget_basis="campaign")) == 200.0
    assert _scalar(executive.overall_roi_pct(view, budget_basis="campaign")) == 20.0
    assert _scalar(executive.revenue_efficiency_index(view, budget_basis="campaign")) == 1.2
    assert corrections.campaign_basis_roi(view).first().overall_roi_pct == 20.0
