"""DuckDB reference SQL of the load into the declared schema (see ``views_sql``)."""

from creatorlens.plans.views_sql import with_views
from creatorlens.schemas import DECLARED_LENGTHS, FOREIGN_KEYS, PRIMARY_KEYS

_CLEANED = {"brands": "c_brands", "influencers": "c_influencers", "campaigns": "c_campaigns", "campaign_performance": "c_performance", "payments": "c_payments"}


def _checked(table: str, source: str) -> str:
    """One CTE: all rows of a table with the list of constraints they break."""
    key = PRIMARY_KEYS[table]
    shared = f"{key} IS NULL OR count(*) OVER (PARTITION BY {key}) > 1"
    if table == "campaign_performance":
        later = f"count(*) OVER (PARTITION BY {key} ORDER BY ingested_at DESC RANGE UNBOUNDED PRECEDING)"
        shared = f"{key} IS NULL OR {later} > 1"
    tests = {"primary_key": shared} | {f"length_{c}": f"length({c}) > {n}" for c, n in DECLARED_LENGTHS[table].items()}
    for child, column, parent, parent_key in FOREIGN_KEYS:
        if child == table:
            tests[f"foreign_key_{column}"] = (
                f"{column} IS NOT NULL AND {column} NOT IN (SELECT {parent_key} FROM l_{parent} WHERE len(broken) = 0)"
            )
    cases = ", ".join(f"CASE WHEN {test} THEN '{name}' END" for name, test in tests.items())
    return f"l_{table} AS MATERIALIZED (SELECT *, list_filter([{cases}], lambda x: x IS NOT NULL) AS broken FROM {source})"


LOAD_DECLARED_WAREHOUSE = with_views(
    ", " + ", ".join(_checked(table, source) for table, source in _CLEANED.items())
    + ", b AS (" + " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, {PRIMARY_KEYS[table]} AS record_id, unnest(broken) AS constraint_name FROM l_{table}" for table in _CLEANED
    ) + ") SELECT table_name, record_id, constraint_name, count(*) AS rejected_rows FROM b GROUP BY ALL"
)
