"""Monthly revenue of each brand for the months to come, and how the same forecast did lately.

The forecast for a month lies halfway between the brand's mean over its whole
history and its mean over the last year, both up to the month before. Months
without records count as zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECENT_MONTHS = 12


def brand_revenue_forecast(view: DataFrame, ahead: int = 3, back: int = 6) -> DataFrame:
    """(brand_id, month, actual_revenue, forecast_revenue) for the last ``back`` months with records and the ``ahead`` next ones.

    A brand's first month has no forecast, as nothing is known before it.
    Records are added up per brand and month first; only these sums are
    repeated for every later month that they help to forecast.
    """
    number = (12 * F.year("date") + F.month("date") - 1).alias("known")
    months = view.where(F.col("date").isNotNull()).groupBy("brand_id", number).agg(F.sum("revenue_generated").alias("revenue"))
    dates = view.agg(F.max("date").alias("last"))
    last = dates.select(12 * F.year("last") + F.month("last") - 1).scalar()
    timed = months.withColumn("last", last)
    targets = F.sequence(F.greatest("known", F.col("last") - (back - 1)), F.col("last") + ahead)
    # The month up to which records are known when a target is forecast, itself left out.
    until = F.least("target", F.col("last") + 1)
    before = F.col("known") < F.col("target")
    sums = timed.withColumn("target", F.explode(targets)).groupBy("brand_id", "target", "last").agg(
        F.min("known").alias("first"),
        F.sum(F.when(~before, F.col("revenue"))).alias("actual"),
        F.sum(F.when(before, F.col("revenue"))).cast("double").alias("all"),
        F.coalesce(F.sum(F.when(before & (F.col("known") >= until - RECENT_MONTHS), F.col("revenue"))), F.lit(0)).cast("double").alias("recent"),
    )
    length = until - F.col("first")
    forecast = (F.col("all") / length + F.col("recent") / F.least(length, F.lit(RECENT_MONTHS))) / 2
    return sums.where("first < target").select(
        "brand_id",
        F.format_string("%04d-%02d", F.floor(F.col("target") / 12), F.col("target") % 12 + 1).alias("month"),
        F.when(F.col("target") <= F.col("last"), F.coalesce("actual", F.lit(0))).cast("double").alias("actual_revenue"),
        forecast.alias("forecast_revenue"),
    )
