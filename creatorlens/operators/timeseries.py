"""Date spines, running totals and period-over-period changes.

A spine lists every day of a span so that days without records show up with
zero. Spans are expanded with ``sequence`` on each row (no recursion, no
driver loop), facts are summed per (key, day) before they meet the spine,
and running totals are windows partitioned by the entity, whose size is
bounded by the days of its span. Windows without a partition only ever run
over per-date or per-month totals, which the calendar bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.functions import exact_pct


def day_span(start: str | Column, end: str | Column) -> Column:
    """Days from start to end inclusive; only the start when end is not after it or is NULL;
    one NULL day when start is NULL. Use with ``explode_outer``."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return F.sequence(start, F.greatest(start, end))


def expand_days(df: DataFrame, keys: list[str], start: str, end: str, day: str = "day_date") -> DataFrame:
    """One row per key row and day of its span (see ``day_span``)."""
    return df.select(*keys, F.explode_outer(day_span(start, end)).alias(day))


def daily_totals(facts: DataFrame, key: str, date: str, value: Column, name: str = "daily") -> DataFrame:
    """Sum of ``value`` per (key, date) for rows with a non-NULL date."""
    return facts.filter(F.col(date).isNotNull()).groupBy(key, date).agg(F.sum(value).alias(name))


def running_total(df: DataFrame, partition: list[str], order: str, value: str, name: str) -> DataFrame:
    """Add the running sum of ``value`` within each partition, ordered ascending by ``order`` (NULL first)."""
    w = Window.partitionBy(*partition).orderBy(F.col(order).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return df.withColumn(name, F.sum(value).over(w))


def fill_and_accumulate(spine: DataFrame, daily: DataFrame, join_keys: list[str], group_keys: list[str], day: str, name: str) -> DataFrame:
    """Left-join per-day totals onto a spine, add up per group and day, and accumulate per group.

    ``daily`` has columns ``join_keys`` (with ``day`` among them) plus ``daily``.
    """
    joined = spine.join(daily, join_keys, "left")
    per_day = joined.groupBy(*group_keys, day).agg(F.sum(F.coalesce(F.col("daily"), F.lit(0))).alias("daily"))
    return running_total(per_day, group_keys, day, "daily", name).drop("daily")


def change_from_previous(totals: DataFrame, order: str, value: str, name: str, digits: int = 2, scale: int = 0) -> DataFrame:
    """Percent change of ``value`` from the previous row in ``order`` (NULL first), exactly rounded.

    NULL for the first row and when the previous value is 0. ``totals`` is a
    per-period table, so the unpartitioned window runs over one row per period.
    """
    w = Window.orderBy(F.col(order).asc_nulls_first())
    prev = F.lag(value).over(w)
    with_prev = totals.withColumn("_previous", prev)
    return with_prev.withColumn(
        name, exact_pct(F.col(value) - F.col("_previous"), "_previous", digits, num_scale=scale, den_scale=scale)
    ).drop("_previous")
