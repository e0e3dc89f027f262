"""Payments by status, and distinct counts, on hand-computed rows."""

from decimal import Decimal

from creatorlens.plans.corrections import approx_platform_influencer_counts
from creatorlens.plans.payments import campaign_payment_status


def test_every_payment_is_in_one_amount(spark):
    campaigns = spark.createDataFrame([("C1", Decimal(200)), ("C2", None)], "campaign_id string, campaign_budget decimal(12,2)")
    statuses = ["Paid", "Paid", "Pending", "Partly paid", "Refunded", "Failed", "Disputed", None]
    rows = [("C1", status, Decimal(2**i)) for i, status in enumerate(statuses)] + [(None, "Paid", Decimal(9))]
    payments = spark.createDataFrame(rows, "campaign_id string, payment_status string, amount_paid decimal(12,2)")
    found = {r.campaign_id: tuple(r)[2:] for r in campaign_payment_status(campaigns, payments).collect()}
    assert found["C1"] == (8, 3.0, 4.0, 8.0, 16.0, 32.0, 192.0, 1.5)
    assert found["C2"] == (0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, None)


def test_distinct_influencers_are_exact_for_thousands(spark):
    view = spark.range(12_000).selectExpr("if(id % 3 = 0, 'A', null) as platform", "concat('I', id % 5000) as influencer_id")
    view = view.unionByName(spark.sql("select 'B' as platform, cast(null as string) as influencer_id"))
    assert {tuple(r) for r in approx_platform_influencer_counts(view).collect()} == {("A", 4000), (None, 5000), ("B", 0)}
