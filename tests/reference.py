"""Run reference SQL in DuckDB over the raw Parquet tables and compare results with Spark's."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb

from creatorlens.schemas import RAW_TABLES

from creatorlens.plans import (
    audience_sql,
    brand_sql,
    campaign_sql,
    corrections_sql,
    executive_sql,
    forecast_sql,
    growth_sql,
    investment_sql,
    loading_sql,
    rfm_sql,
    views_sql,
)
from creatorlens.operators import quality_sql

SQL_MODULES = (views_sql, executive_sql, campaign_sql, brand_sql, audience_sql, forecast_sql, growth_sql, investment_sql, loading_sql, corrections_sql, rfm_sql, quality_sql)


def reference_sql(name: str) -> str | None:
    for module in SQL_MODULES:
        value = getattr(module, name.upper(), None)
        if isinstance(value, str):
            return value
    return None


def run_duckdb(folder: Path, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in RAW_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(value):
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def _sort_key(row):
    return tuple((v is None, "" if v is None else (str(type(v)), v)) for v in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_sort_key)


def close(a, b, tolerance: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= tolerance * max(1.0, abs(a), abs(b)) or abs(a - b) <= tolerance
    return a == b


def compare(spark_rows, duck_rows, tolerance: float = 1e-9) -> list[str]:
    """Differences between two result sets, ignoring row order."""
    left, right = normalise(spark_rows), normalise(duck_rows)
    problems = []
    if len(left) != len(right):
        problems.append(f"row count {len(left)} != {len(right)}")
    for i, (a, b) in enumerate(zip(left, right)):
        if len(a) != len(b) or not all(close(x, y, tolerance) for x, y in zip(a, b)):
            problems.append(f"row {i}: {a} != {b}")
            if len(problems) > 5:
                break
    return problems
