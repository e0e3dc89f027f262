"""DuckDB reference SQL of the data-quality audits (see ``creatorlens.plans.views_sql``)."""

from creatorlens.plans.sqltext import nz, pdate, pnum
from creatorlens.plans.views_sql import with_views
from creatorlens.schemas import CLEAN_SCHEMAS, DECLARED_LENGTHS, FOREIGN_KEYS, PRIMARY_KEYS, RAW_SCHEMAS

_CLEAN_CTE = {
    "brands": "c_brands",
    "influencers": "c_influencers",
    "campaigns": "c_campaigns",
    "campaign_performance": "c_performance",
    "payments": "c_payments",
}


def _orphans(child: str, child_col: str, parent: str, parent_col: str) -> str:
    return (
        f"SELECT DISTINCT {nz('c.' + child_col)} AS {child_col} FROM {child} c "
        f"WHERE {nz('c.' + child_col)} IS NOT NULL AND NOT EXISTS "
        f"(SELECT 1 FROM {parent} p WHERE {nz('p.' + parent_col)} = {nz('c.' + child_col)})"
    )


TABLE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS total_rows FROM {t}" for t in RAW_SCHEMAS
)
ORPHAN_BRANDS = _orphans("campaigns", "brand_id", "brands", "brand_id")
ORPHAN_INFLUENCERS = _orphans("campaigns", "influencer_id", "influencers", "influencer_id")
ORPHAN_PAYMENTS = _orphans("payments", "campaign_id", "campaigns", "campaign_id")
NULL_BUDGETS = with_views("SELECT * FROM c_campaigns WHERE campaign_budget IS NULL")
DUPLICATE_CAMPAIGN_IDS = (
    "SELECT campaign_id, CAST(count(*) AS BIGINT) AS row_count FROM campaigns GROUP BY campaign_id HAVING count(*) > 1"
)
NEGATIVE_REVENUE = with_views("SELECT * FROM c_performance WHERE revenue_generated < 0")
REVENUE_WITHOUT_IMPRESSIONS = with_views(
    "SELECT * FROM c_performance WHERE impressions = 0 AND revenue_generated > 0"
)
INVERTED_CAMPAIGN_DATES = with_views("SELECT * FROM c_campaigns WHERE campaign_end_date < campaign_start_date")

_AUDITED = (
    ("brands", "c_brands", ("brand_id", "brand_name")),
    ("campaigns", "c_campaigns", ("campaign_id", "brand_id", "influencer_id")),
    ("performance", "c_performance", ("campaign_id", "date")),
    ("payments", "c_payments", ("campaign_id", "amount_paid")),
    ("influencers", "c_influencers", ("influencer_id", "influencer_name")),
    ("vw_campaign_effectiveness", "v_camp", ("campaign_id", "revenue_generated")),
    ("vw_executive_analytics", "v_exec", ("campaign_id", "revenue_generated")),
)

ROW_COUNT_RECONCILIATION = with_views(
    " UNION ALL ".join(f"SELECT '{label}' AS table_name, CAST(count(*) AS BIGINT) AS total_rows FROM {cte}"
                       for label, cte, _ in _AUDITED)
)
CRITICAL_NULL_AUDIT = with_views(
    " UNION ALL ".join(
        f"SELECT '{label}' AS table_name, CAST(count(*) AS BIGINT) AS total_rows, "
        f"CAST(sum(CASE WHEN {' OR '.join(c + ' IS NULL' for c in cols)} THEN 1 ELSE 0 END) AS BIGINT) "
        f"AS critical_null_rows FROM {cte}"
        for label, cte, cols in _AUDITED
    )
)
DUPLICATE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(COALESCE(sum(n - 1), 0) AS BIGINT) AS duplicate_rows FROM "
    f"(SELECT count(*) AS n FROM {t} GROUP BY {', '.join(RAW_SCHEMAS[t].fieldNames())}) g"
    for t in ("influencers", "campaigns", "campaign_performance")
)
COLUMN_PROFILE = with_views(
    " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
        f"CAST(count({f.name}) AS BIGINT) AS non_null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM {_CLEAN_CTE[t]}"
        for t, schema in CLEAN_SCHEMAS.items()
        for f in schema.fields
    )
)


def _constraints() -> list[str]:
    parts = []
    for t, cte in _CLEAN_CTE.items():
        key = PRIMARY_KEYS[t]
        parts.append(
            f"SELECT '{t}' AS table_name, 'primary_key' AS constraint_name, "
            f"CAST(COALESCE(sum(CASE WHEN k IS NULL THEN n ELSE n - 1 END), 0) AS BIGINT) AS violations "
            f"FROM (SELECT {key} AS k, count(*) AS n FROM {cte} GROUP BY {key}) g"
        )
        for col, limit in DECLARED_LENGTHS[t].items():
            parts.append(
                f"SELECT '{t}', 'length_{col}', CAST(count(*) FILTER (WHERE length({col}) > {limit}) AS BIGINT) FROM {cte}"
            )
    for child, col, parent, parent_col in FOREIGN_KEYS:
        parts.append(
            f"SELECT '{child}', 'foreign_key_{col}', CAST(count(*) AS BIGINT) FROM {_CLEAN_CTE[child]} c "
            f"WHERE c.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {_CLEAN_CTE[parent]} p WHERE p.{parent_col} = c.{col})"
        )
    return parts


CONSTRAINT_AUDIT = with_views(" UNION ALL ".join(_constraints()))

# The least absolute value that no longer fits, by table, id and column.
_TOO_LARGE = [
    ("influencers", "influencer_id", "engagement_rate", "999.995"),
    *[("campaign_performance", "performance_id", c, "9.223372036854775e18")
      for c in ("impressions", "clicks", "likes", "comments", "shares", "conversions")],
    ("campaign_performance", "performance_id", "revenue_generated", "9999999999.995"),
    ("payments", "payment_id", "amount_paid", "9999999999.995"),
]

OVERSIZED_NUMBERS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, {key} AS row_id, '{column}' AS column_name, {column} AS value FROM {table} "
    f"WHERE regexp_full_match({column}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    f"AND abs(TRY_CAST({column} AS DOUBLE)) >= {least}"
    for table, key, column, least in _TOO_LARGE
)

_DATES = [
    ("brands", "brand_id", "onboard_date"), ("campaigns", "campaign_id", "campaign_start_date"), ("campaigns", "campaign_id", "campaign_end_date"),
    ("campaign_performance", "performance_id", "date"), ("payments", "payment_id", "payment_date"),
]

REJECTED_VALUES_AUDIT = "SELECT *, count(*) AS occurrences FROM (" + " UNION ALL ".join(
    [f"SELECT '{table}' AS table_name, {key} AS record_id, '{c}' AS column_name, {c} AS raw_value, 'not a date' AS reason "
     f"FROM {table} WHERE {nz(c)} IS NOT NULL AND {pdate(c)} IS NULL" for table, key, c in _DATES]
    + [f"SELECT '{table}', {key}, '{c}', {c}, CASE WHEN {pnum(c)} IS NULL THEN 'not a number' ELSE 'out of range' END "
       f"FROM {table} WHERE {nz(c)} IS NOT NULL AND ({pnum(c)} IS NULL OR abs({pnum(c)}) >= {least})" for table, key, c, least in _TOO_LARGE]
) + ") r GROUP BY ALL"
