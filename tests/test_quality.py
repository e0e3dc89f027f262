"""Audits find defects planted in small made-up tables, and never drop rows."""

import datetime as dt
from decimal import Decimal

import pytest

from creatorlens.operators import cleaning, quality
from creatorlens.schemas import RAW_SCHEMAS

TS = dt.datetime(2024, 1, 2)


@pytest.fixture(scope="module")
def raw(spark):
    rows = {
        "brands": [("B1", "One", "x", "y", None, None), ("B2", None, "x", "y", None, None), (None, "Ghost", "x", "y", None, None)],
        "influencers": [("I1", "Ira", "X", "c", 1, None, "1"), ("I1", "Ira", "X", "c", 1, None, "1"), ("I2", None, "X", "c", 1, None, "2")],
        "campaigns": [
            ("C1", "B1", "I1", "Review", "2024-01-01", "2024-01-05", Decimal("100.00"), "Active"),
            ("C1", "B1", "I1", "Review", "2024-01-01", "2024-01-05", Decimal("100.00"), "Active"),
            ("C1", "B1", "I1", "Review", "2024-01-01", "2024-01-05", Decimal("200.00"), "Paused"),
            ("C2", "B1 ", "I9", "Review", "2024-01-05", "2024-01-01", None, "Active"),
            ("C3", "NA", None, "Review", "2024-01-05", None, Decimal("0.00"), "Active"),
            ("C4", "B7", "I2", "Review", "2024-01-05", "2024-01-05", Decimal("10.00"), "Active"),
        ],
        "campaign_performance": [
            ("P1", "C1", "2024-01-02", "0", "1", "1", "1", "1", "1", "150", TS),
            ("P1", "C1", "2024-01-02", "0", "1", "1", "1", "1", "1", "150", TS),
            ("P2-R01-EXTRA-LONG", "C2", "2024-01-02", "10", "1", "1", "1", "1", "1", "-5", TS),
            ("P3", "C9", None, "10", "1", "1", "1", "1", "1", "unknown", TS),
        ],
        "payments": [("Y1", "C1", None, None, "paid", "10"), ("Y2", "C8", None, None, None, "5"), ("Y3", "C8", None, None, None, "5"),
                     ("Y4", None, None, None, None, "5")],
    }
    return {name: spark.createDataFrame(r, RAW_SCHEMAS[name]) for name, r in rows.items()}


@pytest.fixture(scope="module")
def clean(raw):
    return cleaning.clean_all(raw)


def test_orphans_are_exact_text_and_ignore_missing_ids(raw):
    brands = {r[0] for r in quality.orphan_ids(raw["campaigns"], "brand_id", raw["brands"], "brand_id").collect()}
    assert brands == {"B1 ", "B7"}
    influencers = {r[0] for r in quality.orphan_ids(raw["campaigns"], "influencer_id", raw["influencers"], "influencer_id").collect()}
    assert influencers == {"I9"}
    payments = [r[0] for r in quality.orphan_ids(raw["payments"], "campaign_id", raw["campaigns"], "campaign_id").collect()]
    assert payments == ["C8"]


def test_duplicates_of_ids_and_whole_rows(raw):
    assert {tuple(r) for r in quality.duplicate_ids(raw["campaigns"], "campaign_id").collect()} == {("C1", 3)}
    counts = dict(quality.duplicate_row_counts(
        {name: raw[name] for name in ("influencers", "campaigns", "campaign_performance")}).collect())
    assert counts == {"influencers": 1, "campaigns": 1, "campaign_performance": 1}


def test_row_level_audits_keep_every_column(clean):
    assert [r.campaign_id for r in quality.null_budgets(clean["campaigns"]).collect()] == ["C2"]
    assert [r.campaign_id for r in quality.inverted_campaign_dates(clean["campaigns"]).collect()] == ["C2"]
    negative = quality.negative_revenue(clean["campaign_performance"])
    assert negative.columns == clean["campaign_performance"].columns
    assert [r.performance_id for r in negative.collect()] == ["P2-R01-EXTRA-LONG"]
    # Revenue 150 against budgets 100 and 200 gives one record with both return flags.
    assert sorted(r.roi_flag for r in quality.revenue_without_impressions(clean["campaign_performance"]).collect()) == ["High", "Low"]


def test_counts_and_critical_nulls(clean):
    counts = dict(quality.row_counts(clean).collect())
    assert counts == {"brands": 3, "influencers": 2, "campaigns": 5, "campaign_performance": 4, "payments": 4}
    nulls = {r.table_name: (r.total_rows, r.critical_null_rows) for r in quality.critical_null_counts(
        {"brands": clean["brands"], "payments": clean["payments"], "influencers": clean["influencers"]}).collect()}
    assert nulls == {"brands": (3, 2), "payments": (4, 1), "influencers": (2, 1)}


def test_constraints(clean):
    found = {(r.table_name, r.constraint_name): r.violations for r in quality.constraint_audit(clean).collect()}
    assert found[("brands", "primary_key")] == 1
    assert found[("campaigns", "primary_key")] == 1
    assert found[("campaign_performance", "primary_key")] == 1
    assert found[("campaign_performance", "length_performance_id")] == 1
    assert found[("campaigns", "foreign_key_brand_id")] == 2
    assert found[("campaigns", "foreign_key_influencer_id")] == 1
    assert found[("campaign_performance", "foreign_key_campaign_id")] == 1
    assert found[("payments", "foreign_key_campaign_id")] == 2
    assert found[("influencers", "length_influencer_id")] == 0


def test_column_profile_types_and_fill(clean):
    profile = {(r.table_name, r.column_name): (r.data_type, r.non_null_rows, r.total_rows)
               for r in quality.column_profile(clean).collect()}
    assert profile[("influencers", "engagement_rate")] == ("decimal(5,2)", 2, 2)
    assert profile[("campaign_performance", "ingested_at")] == ("timestamp", 4, 4)
    assert profile[("campaigns", "campaign_budget")] == ("decimal(12,2)", 4, 5)


def test_rejected_values_name_their_reason(spark):
    rows = [("p1", "2024-02-30", "12"), ("p1", "2024-02-30", "12"), ("p2", "", "1,5"), ("p3", None, "1e12"), (None, "2024-02-29", "nan")]
    payments = spark.createDataFrame(rows, "payment_id string, payment_date string, amount_paid string")
    assert {tuple(r) for r in quality.rejected_values({"payments": payments}).collect()} == {
        ("payments", "p1", "payment_date", "2024-02-30", "not a date", 2),
        ("payments", "p2", "amount_paid", "1,5", "not a number", 1),
        ("payments", "p3", "amount_paid", "1e12", "out of range", 1),
    }
