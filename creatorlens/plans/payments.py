"""Payment reconciliation: what each campaign has paid, is owed and has pending, against its budget."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.functions import exact_pct

# Cleaned payment statuses and the column that adds up their amounts; all others go to amount_other.
STATUS_AMOUNTS = {
    "Paid": "amount_paid",
    "Pending": "amount_pending",
    "Partly paid": "amount_partly_paid",
    "Refunded": "amount_refunded",
    "Failed": "amount_failed",
}


def campaign_payment_status(campaigns: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per clean campaign id and budget: payment count, amount by status, share of budget paid.

    Every payment is in one of the amounts, so they add up to all payments.

    Payments are summed per campaign before the join, so a campaign with many
    payments adds one row to the shuffle per task. Payments of unknown
    campaigns are left out (``orphan_payments`` reports them); campaigns
    without payments show zero.
    """
    amount = lambda counted: F.sum(F.when(counted, F.col("amount_paid")).otherwise(F.lit(0)))
    per_campaign = payments.filter(F.col("campaign_id").isNotNull()).groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("payments"),
        *(amount(F.col("payment_status") == status).alias(name) for status, name in STATUS_AMOUNTS.items()),
        amount(~F.coalesce(F.col("payment_status").isin(*STATUS_AMOUNTS), F.lit(False))).alias("amount_other"),
    )
    budgets = campaigns.filter(F.col("campaign_id").isNotNull()).select("campaign_id", "campaign_budget").distinct()
    joined = budgets.join(per_campaign, "campaign_id", "left")
    paid = F.coalesce(F.col("amount_paid"), F.lit(0)).cast("decimal(22,2)")
    return joined.select(
        "campaign_id",
        "campaign_budget",
        F.coalesce(F.col("payments"), F.lit(0)).alias("payments"),
        *(F.coalesce(F.col(name), F.lit(0)).cast("double").alias(name) for name in (*STATUS_AMOUNTS.values(), "amount_other")),
        exact_pct(paid, "campaign_budget", 2, num_scale=2, den_scale=2).alias("paid_pct_of_budget"),
    )
