"""Data-quality audits. They report problems and never drop or change rows.

Audits that compare ids treat missing markers as NULL and never report a
NULL id; anti-joins on equality also keep a NULL parent key from hiding
orphans. The child side of each anti-join is aggregated first (distinct ids,
or row counts per id), so a key that fills a third of a table costs one row
per task before the shuffle. Counting audits return one row per table or
constraint, zeros included, built from one aggregation per table and a union.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.functions import blank_to_null, does_not_fit, parse_date
from creatorlens.functions.parsing import NUMERAL_PATTERN
from creatorlens.schemas import DECLARED_LENGTHS, FOREIGN_KEYS, PERFORMANCE_METRICS, PRIMARY_KEYS

# Columns whose absence makes a row useless to the reports.
CRITICAL_COLUMNS = {
    "brands": ("brand_id", "brand_name"),
    "campaigns": ("campaign_id", "brand_id", "influencer_id"),
    "performance": ("campaign_id", "date"),
    "payments": ("campaign_id", "amount_paid"),
    "influencers": ("influencer_id", "influencer_name"),
    "vw_campaign_effectiveness": ("campaign_id", "revenue_generated"),
    "vw_executive_analytics": ("campaign_id", "revenue_generated"),
}

# Numbers that arrive as text, with the places and type of their clean columns.
PARSED_NUMBERS = {
    "influencers": {"engagement_rate": (2, "decimal(5,2)")},
    "campaign_performance": {name: (0, "bigint") for name in PERFORMANCE_METRICS} | {"revenue_generated": (2, "decimal(12,2)")},
    "payments": {"amount_paid": (2, "decimal(12,2)")},
}

# Dates that arrive as text.
PARSED_DATES = {
    "brands": ("onboard_date",),
    "campaigns": ("campaign_start_date", "campaign_end_date"),
    "campaign_performance": ("date",),
    "payments": ("payment_date",),
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, total_rows) for each named table, every row counted."""
    return _union(
        [df.agg(F.count(F.lit(1)).alias("total_rows")).select(F.lit(name).alias("table_name"), "total_rows")
         for name, df in tables.items()]
    )


def orphan_ids(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Distinct non-missing child ids that equal no parent id (exact text)."""
    ids = child.select(blank_to_null(child_col).alias(child_col)).filter(F.col(child_col).isNotNull()).distinct()
    parents = parent.select(blank_to_null(parent_col).alias("_parent")).filter(F.col("_parent").isNotNull())
    return ids.join(parents, ids[child_col] == parents["_parent"], "left_anti")


def null_budgets(campaigns: DataFrame) -> DataFrame:
    return campaigns.filter(F.col("campaign_budget").isNull())


def duplicate_ids(raw: DataFrame, key: str) -> DataFrame:
    """Ids on two or more raw rows, with their row count."""
    return raw.groupBy(key).agg(F.count(F.lit(1)).alias("row_count")).filter(F.col("row_count") > 1)


def negative_revenue(performance: DataFrame) -> DataFrame:
    return performance.filter(F.col("revenue_generated") < 0)


def revenue_without_impressions(performance: DataFrame) -> DataFrame:
    return performance.filter((F.col("impressions") == 0) & (F.col("revenue_generated") > 0))


def critical_null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, total_rows, critical_null_rows); the latter is NULL for an empty table."""
    frames = []
    for name, df in tables.items():
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in CRITICAL_COLUMNS[name]])
        frames.append(
            df.agg(
                F.count(F.lit(1)).alias("total_rows"),
                F.sum(F.when(any_null, F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias("critical_null_rows"),
            ).select(F.lit(name).alias("table_name"), "total_rows", "critical_null_rows")
        )
    return _union(frames)


def inverted_campaign_dates(campaigns: DataFrame) -> DataFrame:
    return campaigns.filter(F.col("campaign_end_date") < F.col("campaign_start_date"))


def duplicate_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, duplicate_rows): copies beyond the first of rows equal in every column."""
    frames = []
    for name, df in tables.items():
        # Few rows repeat: counting them before the shuffle too would only hold each task's whole input in memory.
        groups = df.repartition(*df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        frames.append(
            groups.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows")).select(
                F.lit(name).alias("table_name"), "duplicate_rows"
            )
        )
    return _union(frames)


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, data_type, non_null_rows, total_rows) for every column."""
    frames = []
    for name, df in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("_total"), *[F.count(F.col(c)).alias(c) for c in df.columns])
        entries = [
            F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.col(f.name).alias("non_null_rows"))
            for f in df.schema.fields
        ]
        frames.append(
            counts.select(F.col("_total").alias("total_rows"), F.explode(F.array(*entries)).alias("e")).select(
                F.lit(name).alias("table_name"), "e.column_name", "e.data_type", "e.non_null_rows", "total_rows"
            )
        )
    return _union(frames)


def constraint_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, constraint_name, violations) for primary keys, foreign keys and text lengths."""
    frames = []
    for name, df in tables.items():
        key = PRIMARY_KEYS[name]
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        frames.append(
            per_key.agg(
                F.coalesce(
                    F.sum(F.when(F.col(key).isNull(), F.col("n")).otherwise(F.col("n") - 1)), F.lit(0)
                ).cast("bigint").alias("violations")
            ).select(F.lit(name).alias("table_name"), F.lit("primary_key").alias("constraint_name"), "violations")
        )
        lengths = DECLARED_LENGTHS[name]
        counts = df.agg(*[F.count_if(F.length(c) > n).alias(c) for c, n in lengths.items()])
        entries = [F.struct(F.lit(f"length_{c}").alias("constraint_name"), F.col(c).alias("violations")) for c in lengths]
        frames.append(
            counts.select(F.explode(F.array(*entries)).alias("e")).select(
                F.lit(name).alias("table_name"), "e.constraint_name", "e.violations"
            )
        )
    for child, child_col, parent, parent_col in FOREIGN_KEYS:
        values = tables[child].filter(F.col(child_col).isNotNull()).groupBy(child_col).agg(F.count(F.lit(1)).alias("n"))
        keys = tables[parent].select(F.col(parent_col).alias("_parent")).filter(F.col("_parent").isNotNull())
        missing = values.join(keys, values[child_col] == keys["_parent"], "left_anti")
        frames.append(
            missing.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations")).select(
                F.lit(child).alias("table_name"), F.lit(f"foreign_key_{child_col}").alias("constraint_name"), "violations"
            )
        )
    return _union(frames).select("table_name", "constraint_name", F.col("violations").cast("bigint"))


def oversized_numbers(raw: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_id, column_name, value) for every raw number too large for its clean column.

    Cleaning gives such a value the column's default, so this is where it
    shows. Each table is read once, without a shuffle.
    """
    frames = []
    for name, columns in PARSED_NUMBERS.items():
        found = [
            F.when(does_not_fit(c, *target), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
            for c, target in columns.items()
        ]
        rows = raw[name].select(F.col(PRIMARY_KEYS[name]).alias("row_id"), F.inline(F.filter(F.array(*found), lambda x: x.isNotNull())))
        frames.append(rows.select(F.lit(name).alias("table_name"), "row_id", "column_name", "value"))
    return _union(frames)


def rejected_values(raw: dict[str, DataFrame]) -> DataFrame:
    """(table_name, record_id, column_name, raw_value, reason, occurrences) for every date or number that cleaning replaces.

    Missing values aren't listed. Each table is read once, and only the
    rejected values are shuffled, counted per task first.
    """
    frames = []
    for name, df in raw.items():
        reasons = {c: F.when(parse_date(c).isNull(), F.lit("not a date")) for c in PARSED_DATES.get(name, ())}
        for c, target in PARSED_NUMBERS.get(name, {}).items():
            reasons[c] = F.when(~F.col(c).rlike(NUMERAL_PATTERN), F.lit("not a number")).when(does_not_fit(c, *target), F.lit("out of range"))
        found = [
            F.when(blank_to_null(c).isNotNull(), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"), reason.alias("reason")))
            for c, reason in reasons.items()
        ]
        rejected = F.filter(F.array(*found), lambda x: x["reason"].isNotNull())
        frames.append(df.select(F.lit(name).alias("table_name"), F.col(PRIMARY_KEYS[name]).alias("record_id"), F.inline(rejected)))
    return _union(frames).groupBy("table_name", "record_id", "column_name", "raw_value", "reason").agg(F.count(F.lit(1)).alias("occurrences"))
