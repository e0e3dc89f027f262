"""Schemas of the raw exports and of the cleaned tables.

Raw tables hold text as exported (numbers and dates too); the few columns that
the export already types are typed here as well. Clean tables carry the types
the reports rely on, with derived columns appended.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
DATE = T.DateType()
LONG = T.LongType()
MONEY = T.DecimalType(12, 2)
RATE = T.DecimalType(5, 2)
TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "brands": _struct(
        ("brand_id", S), ("brand_name", S), ("industry", S), ("city", S), ("contact_email", S), ("onboard_date", S)
    ),
    "influencers": _struct(
        ("influencer_id", S), ("influencer_name", S), ("platform", S), ("category", S),
        ("followers_count", LONG), ("city", S), ("engagement_rate", S),
    ),
    "campaigns": _struct(
        ("campaign_id", S), ("brand_id", S), ("influencer_id", S), ("campaign_type", S),
        ("campaign_start_date", S), ("campaign_end_date", S), ("campaign_budget", MONEY), ("campaign_status", S),
    ),
    "campaign_performance": _struct(
        ("performance_id", S), ("campaign_id", S), ("date", S), ("impressions", S), ("clicks", S), ("likes", S),
        ("comments", S), ("shares", S), ("conversions", S), ("revenue_generated", S), ("ingested_at", TS),
    ),
    "payments": _struct(
        ("payment_id", S), ("campaign_id", S), ("payment_date", S), ("payment_mode", S), ("payment_status", S),
        ("amount_paid", S),
    ),
}

RAW_TABLES = tuple(RAW_SCHEMAS)

CLEAN_SCHEMAS: dict[str, T.StructType] = {
    "brands": _struct(
        ("brand_id", S), ("brand_name", S), ("industry", S), ("city", S), ("contact_email", S), ("onboard_date", DATE)
    ),
    "influencers": _struct(
        ("influencer_id", S), ("influencer_name", S), ("platform", S), ("category", S), ("followers_count", LONG),
        ("city", S), ("engagement_rate", RATE), ("high_engagement_flag", S),
    ),
    "campaigns": _struct(
        ("campaign_id", S), ("brand_id", S), ("influencer_id", S), ("campaign_type", S),
        ("campaign_start_date", DATE), ("campaign_end_date", DATE), ("campaign_budget", MONEY),
        ("campaign_status", S), ("campaign_duration_days", LONG), ("is_repeat_brand", S),
    ),
    "campaign_performance": _struct(
        ("performance_id", S), ("campaign_id", S), ("date", DATE), ("impressions", LONG), ("clicks", LONG),
        ("likes", LONG), ("comments", LONG), ("shares", LONG), ("conversions", LONG), ("revenue_generated", MONEY),
        ("ingested_at", TS), ("roi_flag", S), ("revenue_anomaly", S), ("zero_engagement_flag", S),
    ),
    "payments": _struct(
        ("payment_id", S), ("campaign_id", S), ("payment_date", DATE), ("payment_mode", S), ("payment_status", S),
        ("amount_paid", MONEY),
    ),
}

PERFORMANCE_METRICS = ("impressions", "clicks", "likes", "comments", "shares", "conversions")

# Primary key of each clean table (its first column).
PRIMARY_KEYS = {name: schema.fieldNames()[0] for name, schema in CLEAN_SCHEMAS.items()}

# (child table, child column, parent table, parent column) for every declared foreign key.
FOREIGN_KEYS = (
    ("campaigns", "brand_id", "brands", "brand_id"),
    ("campaigns", "influencer_id", "influencers", "influencer_id"),
    ("campaign_performance", "campaign_id", "campaigns", "campaign_id"),
    ("payments", "campaign_id", "campaigns", "campaign_id"),
)

# Declared maximum text lengths of the clean tables' string columns.
DECLARED_LENGTHS = {
    "brands": {"brand_id": 10, "brand_name": 100, "industry": 50, "city": 50, "contact_email": 100},
    "influencers": {
        "influencer_id": 10, "influencer_name": 100, "platform": 30, "category": 50, "city": 50,
        "high_engagement_flag": 10,
    },
    "campaigns": {
        "campaign_id": 10, "brand_id": 10, "influencer_id": 10, "campaign_type": 30, "campaign_status": 20,
        "is_repeat_brand": 10,
    },
    "campaign_performance": {
        "performance_id": 15, "campaign_id": 10, "roi_flag": 10, "revenue_anomaly": 5, "zero_engagement_flag": 5,
    },
    "payments": {"payment_id": 10, "campaign_id": 10, "payment_mode": 30, "payment_status": 20},
}
