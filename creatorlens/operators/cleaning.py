"""Cleaning jobs: raw exports in, typed and de-duplicated tables out.

Each job parses text with strict rules (anything unparseable becomes NULL or
a stated default), derives its flags, and then removes rows that are equal in
every output column. Statistics that the rules define over the raw input
(the engagement median, the per-brand campaign count) are taken before
de-duplication, exactly as the rules say.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.functions import (
    blank_to_null,
    capitalize,
    parse_count,
    parse_date,
    parse_money,
    parse_number,
    title_case,
)
from creatorlens.schemas import CLEAN_SCHEMAS, PERFORMANCE_METRICS

# Label given to a missing brand city or industry.
BRAND_MISSING_LABEL = "Nan"
# Label given to a missing or 'nan' influencer city.
INFLUENCER_MISSING_CITY = "Unknown"
# Status given to a payment whose status is missing or 'nan'.
DEFAULT_PAYMENT_STATUS = "Pending"
# Days added to a campaign start when its end date is missing.
DEFAULT_CAMPAIGN_DAYS = 7


def _in_clean_order(df: DataFrame, table: str, keep: Sequence[str] = ()) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CLEAN_SCHEMAS[table].fields], *keep)


def drop_copies(df: DataFrame) -> DataFrame:
    """``df`` without rows that equal another in every column.

    Rows are dealt out by their whole content first. Nearly all of them
    differ, so grouping them before that shuffle as well would remove next to
    nothing, and fill the memory of the tasks that read large files.
    """
    return df.repartition(*df.columns).dropDuplicates()


def _missing_or_nan(c: Column) -> Column:
    return c.isNull() | (F.lower(c) == "nan")


def clean_brands(raw: DataFrame, missing_label: str = BRAND_MISSING_LABEL) -> DataFrame:
    """Parse onboarding dates, normalise city (title case) and industry (capitalised), drop exact copies."""
    out = raw.select(
        blank_to_null("brand_id").alias("brand_id"),
        blank_to_null("brand_name").alias("brand_name"),
        F.coalesce(capitalize(blank_to_null("industry")), F.lit(missing_label)).alias("industry"),
        F.coalesce(title_case(blank_to_null("city")), F.lit(missing_label)).alias("city"),
        blank_to_null("contact_email").alias("contact_email"),
        parse_date(blank_to_null("onboard_date")).alias("onboard_date"),
    )
    return drop_copies(_in_clean_order(out, "brands"))


def parsed_engagement_rate(raw_influencers: DataFrame) -> Column:
    """The engagement rate text parsed as a number, NULL when it is not a plain numeral."""
    return parse_number(blank_to_null(raw_influencers["engagement_rate"]))


def middle_rates(raw_influencers: DataFrame) -> DataFrame:
    """The two middle engagement rates over all raw rows, as ``lower`` and ``upper``; NULL when no rate parses.

    Rows are counted per distinct rate first, and the middle is where the
    running count passes half of them. No rate is rounded or left out.
    """
    rates = raw_influencers.select(parsed_engagement_rate(raw_influencers).alias("rate")).filter("rate IS NOT NULL")
    counts = rates.groupBy("rate").agg(F.count(F.lit(1)).alias("n"))
    running = counts.select(
        "rate",
        (F.lit(2) * F.sum("n").over(Window.orderBy("rate"))).alias("twice"),
        F.sum("n").over(Window.partitionBy()).alias("all"),
    )
    return running.agg(
        F.min(F.when(F.col("twice") >= F.col("all"), F.col("rate"))).alias("lower"),
        F.min(F.when(F.col("twice") > F.col("all"), F.col("rate"))).alias("upper"),
    )


def engagement_median(raw_influencers: DataFrame) -> Column:
    """Exact median of the parsed engagement rates over all raw rows, as a scalar subquery."""
    # Rates have ten decimals, so the midpoint of two has eleven; these types hold it unrounded.
    lower, upper = (F.col(name).try_cast("decimal(35,11)") for name in ("lower", "upper"))
    middle = (lower + upper) * F.lit(Decimal("0.5"))
    return middle_rates(raw_influencers).select(middle.alias("m")).scalar()


def clean_influencers(raw: DataFrame) -> DataFrame:
    """Parse and median-impute engagement rates, flag high engagement, normalise city, drop exact copies."""
    with_median = raw.withColumn("_median", engagement_median(raw))
    median = F.col("_median")
    rate = F.coalesce(parsed_engagement_rate(raw), median)
    city = blank_to_null("city")
    out = with_median.select(
        blank_to_null("influencer_id").alias("influencer_id"),
        blank_to_null("influencer_name").alias("influencer_name"),
        blank_to_null("platform").alias("platform"),
        blank_to_null("category").alias("category"),
        F.col("followers_count"),
        F.when(_missing_or_nan(city), F.lit(INFLUENCER_MISSING_CITY)).otherwise(title_case(city)).alias("city"),
        F.round(rate, 2).try_cast("decimal(5,2)").alias("engagement_rate"),
        F.when(rate >= median, F.lit("High")).otherwise(F.lit("Low")).alias("high_engagement_flag"),
    )
    return drop_copies(_in_clean_order(out, "influencers"))


def brand_campaign_counts(parsed_campaigns: DataFrame) -> DataFrame:
    """Rows with a campaign id per brand id, counted over every input row (copies included).

    A grouped count is partially aggregated on each executor before the
    shuffle, so a brand that owns a large share of all campaigns costs one
    row per task rather than one task holding all its rows.
    """
    return (
        parsed_campaigns.filter(F.col("brand_id").isNotNull() & F.col("campaign_id").isNotNull())
        .groupBy("brand_id")
        .agg(F.count(F.lit(1)).alias("brand_campaign_rows"))
    )


def parse_campaigns(raw: DataFrame, default_days: int = DEFAULT_CAMPAIGN_DAYS) -> DataFrame:
    """Campaign rows with missing markers removed, dates parsed and the end date defaulted."""
    start = parse_date(blank_to_null("campaign_start_date"))
    end = parse_date(blank_to_null("campaign_end_date"))
    return raw.select(
        blank_to_null("campaign_id").alias("campaign_id"),
        blank_to_null("brand_id").alias("brand_id"),
        blank_to_null("influencer_id").alias("influencer_id"),
        blank_to_null("campaign_type").alias("campaign_type"),
        start.alias("campaign_start_date"),
        F.coalesce(end, F.date_add(start, default_days)).alias("campaign_end_date"),
        F.col("campaign_budget"),
        blank_to_null("campaign_status").alias("campaign_status"),
    )


def clean_campaigns(raw: DataFrame, default_days: int = DEFAULT_CAMPAIGN_DAYS, counts: DataFrame | None = None) -> DataFrame:
    """Parse dates, default missing ends, derive duration and the repeat-brand flag, drop exact copies.

    Brand rows are counted over every input row, then copies are removed, and
    only then are the counts joined on. The derived columns are functions of
    the parsed row, so removing copies first gives the same table, and the
    de-duplication shuffle (hashed on the whole row) never inherits the
    brand_id partitioning of the join, where one brand can own a large share
    of all campaigns. ``counts`` is ``brand_campaign_counts`` of the parsed
    rows; pass a written copy so that adaptive execution can split such a brand.
    """
    parsed = parse_campaigns(raw, default_days)
    if counts is None:
        counts = brand_campaign_counts(parsed)
    days = F.datediff("campaign_end_date", "campaign_start_date")
    out = (
        drop_copies(parsed)
        .join(counts, "brand_id", "left")
        .withColumn("campaign_duration_days", F.when(days < 1, F.lit(1)).otherwise(days))
        .withColumn(
            "is_repeat_brand",
            F.when(F.col("brand_campaign_rows") > 1, F.lit("Yes")).otherwise(F.lit("No")),
        )
    )
    return _in_clean_order(out, "campaigns")


def parse_performance(raw: DataFrame) -> DataFrame:
    """Performance rows parsed and zero-filled, without flags."""
    return raw.select(
        blank_to_null("performance_id").alias("performance_id"),
        blank_to_null("campaign_id").alias("campaign_id"),
        parse_date(blank_to_null("date")).alias("date"),
        *[parse_count(F.col(m)).alias(m) for m in PERFORMANCE_METRICS],
        parse_money(F.col("revenue_generated")).alias("revenue_generated"),
        F.col("ingested_at"),
    )


def distinct_performance(raw: DataFrame) -> DataFrame:
    """Parsed performance rows without exact copies, not flagged yet."""
    return drop_copies(parse_performance(raw))


def campaign_budget_bounds(raw_campaigns: DataFrame) -> DataFrame:
    """Per campaign id in the campaigns export: smallest and largest budget, and whether a budget is missing.

    One row per campaign, partially aggregated before the shuffle. A record's
    set of return flags over all budgets of its campaign follows from these
    three values alone.
    """
    return (
        raw_campaigns.select(blank_to_null("campaign_id").alias("campaign_id"), F.col("campaign_budget"))
        .filter(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id")
        .agg(
            F.min("campaign_budget").alias("_lowest_budget"),
            F.max("campaign_budget").alias("_highest_budget"),
            F.bool_or(F.col("campaign_budget").isNull()).alias("_missing_budget"),
            F.lit(True).alias("_known_campaign"),
        )
    )


def flag_performance(parsed: DataFrame, bounds: DataFrame, how: str = "left", keep: Sequence[str] = ()) -> DataFrame:
    """Attach the return-on-budget, negative-revenue and zero-engagement flags.

    A record gets one return flag per distinct budget recorded for its
    campaign: 'High' when its revenue exceeds that budget, else 'Low' (also
    for a missing budget or an unknown campaign). So it carries 'High' when
    revenue exceeds the smallest budget, and 'Low' when the campaign is
    unknown, has a missing budget, or revenue does not exceed the largest
    budget; a campaign exported with two budgets can give both. The budget
    lookup has one row per campaign, so the join never repeats a record, and
    nothing after it depends on its partitioning, which lets adaptive
    execution split the partition of a hot campaign.

    ``keep`` names further columns of ``bounds`` to append to each record;
    with ``how="inner"`` records of other campaigns are left out.
    """
    rev = F.col("revenue_generated")
    high = F.coalesce(rev > F.col("_lowest_budget"), F.lit(False))
    low = (
        F.col("_known_campaign").isNull()
        | F.coalesce(F.col("_missing_budget"), F.lit(False))
        | F.coalesce(rev <= F.col("_highest_budget"), F.lit(False))
    )
    flags = F.filter(F.array(F.when(high, F.lit("High")), F.when(low, F.lit("Low"))), lambda f: f.isNotNull())
    joined = parsed.join(bounds, "campaign_id", how)
    return _in_clean_order(
        joined.withColumn("roi_flag", F.explode(flags))
        .withColumn("revenue_anomaly", F.when(rev < 0, F.lit("Yes")).otherwise(F.lit("No")))
        .withColumn(
            "zero_engagement_flag",
            F.when((F.col("likes") == 0) & (F.col("comments") == 0) & (F.col("shares") == 0), F.lit("Yes")).otherwise(
                F.lit("No")
            ),
        ),
        "campaign_performance",
        keep,
    )


def clean_performance(raw: DataFrame, raw_campaigns: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Parse and zero-fill metrics, drop exact copies, flag each record.

    Copies are removed on the parsed rows (hashed on the whole row) before the
    flags are attached; the flags are a function of the row and its
    campaign's budgets, so the result equals flagging first and removing
    copies after. ``bounds`` is ``campaign_budget_bounds(raw_campaigns)``;
    passing a written copy of it lets the join read both sides from plain
    shuffles, the shape in which adaptive execution splits a hot campaign.
    """
    if bounds is None:
        bounds = campaign_budget_bounds(raw_campaigns)
    return flag_performance(distinct_performance(raw), bounds)


def clean_payments(raw: DataFrame) -> DataFrame:
    """Parse dates and amounts, normalise status with a Pending default, drop exact copies."""
    status = blank_to_null("payment_status")
    out = raw.select(
        blank_to_null("payment_id").alias("payment_id"),
        blank_to_null("campaign_id").alias("campaign_id"),
        parse_date(blank_to_null("payment_date")).alias("payment_date"),
        blank_to_null("payment_mode").alias("payment_mode"),
        F.when(_missing_or_nan(status), F.lit(DEFAULT_PAYMENT_STATUS)).otherwise(capitalize(status)).alias(
            "payment_status"
        ),
        parse_money(F.col("amount_paid")).alias("amount_paid"),
    )
    return drop_copies(_in_clean_order(out, "payments"))


def clean_all(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five clean tables from the five raw tables."""
    return {
        "brands": clean_brands(raw["brands"]),
        "influencers": clean_influencers(raw["influencers"]),
        "campaigns": clean_campaigns(raw["campaigns"]),
        "campaign_performance": clean_performance(raw["campaign_performance"], raw["campaigns"]),
        "payments": clean_payments(raw["payments"]),
    }
