"""Growth series on made-up growth-view rows with a gap month and an undated record."""

import datetime as dt
from decimal import Decimal

import pytest

from creatorlens.plans import corrections, growth

SCHEMA = (
    "date date, campaign_id string, campaign_type string, campaign_budget decimal(12,2), impressions bigint, "
    "clicks bigint, conversions bigint, likes bigint, comments bigint, shares bigint, total_engagement bigint, "
    "revenue decimal(22,2)"
)


def _row(day, revenue, budget="10.00"):
    return (day, "C1", "Review", Decimal(budget), 10, 5, 1, 1, 1, 1, 3, Decimal(revenue))


@pytest.fixture(scope="module")
def view(spark):
    rows = [
        _row(dt.date(2023, 1, 5), "100"),
        _row(dt.date(2023, 2, 1), "200"),
        _row(dt.date(2023, 2, 9), "100"),
        _row(dt.date(2023, 4, 1), "200"),
        _row(dt.date(2024, 1, 3), "300"),
        _row(None, "50"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_moving_average_over_present_months_with_undated_group_first(view):
    got = [tuple(r) for r in growth.revenue_stability(view).collect()]
    assert got == [(None, 50.0), ("2023-01", 75.0), ("2023-02", 150.0), ("2023-04", 200.0), ("2024-01", 266.67)]


def test_best_against_worst_year_includes_the_undated_group(view):
    assert growth.revenue_growth_yoy_pct(view).first()[0] == 1100.0


def test_year_over_year_can_decline(view):
    got = [tuple(r) for r in corrections.revenue_growth_by_year(view).collect()]
    assert got == [(2023, 600.0, None), (2024, 300.0, -50.0)]


def test_year_to_date_uses_the_latest_year_in_the_data(view):
    assert growth.ytd_revenue(view).first()[0] == 300.0
    assert [r.cumulative_ytd_revenue for r in growth.cumulative_ytd(view).collect()] == [300.0]


def test_month_numbers_against_calendar_months(view):
    assert growth.avg_monthly_marketing_spend(view).first()[0] == 20.0
    active = corrections.avg_spend_per_active_month(view).first()
    assert (active.active_months, active.avg_spend_per_active_month) == (4, 15.0)
