"""Investment and history reports on hand-computed rows."""

import datetime as dt
from decimal import Decimal

import pytest

from creatorlens.plans import investment

VIEW = (
    "campaign_id string, campaign_budget decimal(12,2), date date, industry string, platform string, influencer_category string, "
    "clicks long, likes long, comments long, shares long, conversions long, revenue_generated decimal(12,2)"
)


@pytest.fixture(scope="module")
def view(spark):
    day = dt.date
    rows = [
        ("A", 100, day(2024, 1, 5), "Food", None, "Chef", 10, 1, 1, 1, 2, 50),
        ("A", 100, day(2024, 1, 9), "Food", "Tube", "Chef", 10, 1, 1, 1, 2, 50),
        ("A", 100, day(2024, 2, 1), "Food", "Tube", "Chef", 0, 0, 0, 0, 0, 100),
        ("B", 100, day(2024, 2, 2), "Tech", "Tube", None, 5, 2, 0, 0, 1, 20),
        ("B", 300, day(2024, 2, 2), "Tech", "Tube", None, 5, 2, 0, 0, 1, 20),
        ("C", None, None, "Tech", "Tube", None, 0, 0, 0, 0, 0, 7),
    ]
    return spark.createDataFrame([(c, b and Decimal(b), *rest[:-1], Decimal(rest[-1])) for c, b, *rest in rows], VIEW)


def test_segments_tell_missing_values_from_subtotals(view):
    rows = {tuple(r)[:4]: tuple(r)[4:] for r in investment.segment_performance_cube(view).collect()}
    assert len(rows) == len({*rows}) and {key[0] for key in rows} == {
        "all", "industry", "platform", "influencer_category", "industry+platform", "industry+influencer_category",
        "platform+influencer_category", "industry+platform+influencer_category",
    }
    # Campaign A counts its budget once in every subtotal, B each of its two.
    assert rows["all", None, None, None] == (3, 500.0, 6, 247.0, pytest.approx(-50.6))
    assert rows["platform", None, None, None] == (1, 100.0, 2, 50.0, -50.0)
    assert rows["platform", None, "Tube", None] == (3, 500.0, 4, 197.0, pytest.approx(-60.6))
    assert rows["industry", "Food", None, None] == (1, 100.0, 4, 200.0, 100.0)
    assert rows["influencer_category", None, None, None][:2] == (2, 400.0)


def test_months_share_a_budget(view):
    rows = {r.month: tuple(r)[1:] for r in investment.campaign_roi_by_month(view).collect()}
    assert rows == {"2024-01": (100.0, 50.0, 100.0), "2024-02": (140.0, 450.0, pytest.approx(-68.888888888))}


def test_costs_per_campaign_and_together(view):
    rows = {r.campaign_id: tuple(r)[1:] for r in investment.campaign_spend_efficiency(view).collect()}
    assert rows["A"] == (100.0, 20, 6, 4, 200.0, 5.0, pytest.approx(100 / 6), 25.0, 100.0)
    assert rows["C"] == (None, 0, 0, 0, 7.0, None, None, None, None)
    assert rows[None][:5] == (500.0, 30, 10, 6, 247.0)


def test_spend_moves_to_the_platforms_with_the_best_return(spark):
    rows = [
        ("x", "Tube", "A", 100, 300), ("x", "tube", "A", 100, 100), ("x", "Gram", "B", 100, 100), ("x", None, "C", 300, 300),
        ("y", "Gram", "D", 70, -5), ("z", "Gram", "E", None, 9), ("z", "Tube", "F", 0, 9),
    ]
    table = spark.createDataFrame([(*r[:3], None if r[3] is None else Decimal(r[3]), Decimal(r[4])) for r in rows],
                                  "brand_id string, platform string, campaign_id string, campaign_budget decimal(12,2), revenue_generated decimal(12,2)")
    found = {(r.brand_id, r.platform): (r.investment, r.revenue, r.planned_investment, r.expected_revenue) for r in investment.spend_reallocation_plan(table).collect()}
    # Tube takes all it may, Gram comes before the missing platform at the same return.
    assert found == {
        ("x", "tube"): (100.0, 400.0, 120.0, 480.0), ("x", "gram"): (100.0, 100.0, 120.0, 120.0), ("x", None): (300.0, 300.0, 260.0, 260.0),
        ("y", "gram"): (70.0, -5.0, 70.0, pytest.approx(-5)),
    }
