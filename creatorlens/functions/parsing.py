"""Lenient parsing of exported text into typed values.

Exports from spreadsheets and CSV tools mark a missing value in several ways.
Every helper here treats those markers as NULL first, then parses the rest
with a strict grammar, so a value is either a clean typed value or NULL.
All helpers are JVM-side column expressions; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-value texts that mean "missing" in an export (case-sensitive), besides NULL.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None", "#N/A", "<NA>")

# An optionally signed decimal numeral with optional fraction and exponent.
NUMERAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A calendar date written as year-month-day with fixed widths.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """The text itself, or NULL when it is NULL or one of the missing markers."""
    c = _col(c)
    return F.when(c.isin(*MISSING_MARKERS), F.lit(None).cast("string")).otherwise(c)


def parse_date(c: str | Column) -> Column:
    """A date when the text is yyyy-MM-dd naming a real calendar day, else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def parse_number(c: str | Column, scale: int = 10) -> Column:
    """A decimal(38, scale) when the text is a plain numeral, else NULL.

    Parsing goes through decimal so that '12.0' and '1.2e3' are exact and
    'NaN' or 'Infinity' never become floating-point specials.
    """
    c = _col(c)
    return F.when(c.rlike(NUMERAL_PATTERN), c.try_cast(f"decimal(38,{scale})"))


def parse_count(c: str | Column) -> Column:
    """A whole-number metric as bigint; unparseable or missing text gives 0."""
    value = parse_number(c)
    return F.coalesce(F.round(value, 0).try_cast("bigint"), F.lit(0).cast("bigint"))


def parse_money(c: str | Column, precision: int = 12, scale: int = 2) -> Column:
    """A money amount as decimal(precision, scale); unparseable or missing text gives 0."""
    value = parse_number(c)
    target = f"decimal({precision},{scale})"
    return F.coalesce(F.round(value, scale).try_cast(target), F.lit(0).cast(target))


def does_not_fit(c: str | Column, scale: int, target: str) -> Column:
    """Whether a text is a numeral that a ``target`` column, rounded to ``scale`` places, can't hold."""
    c = _col(c)
    return F.coalesce(c.rlike(NUMERAL_PATTERN) & F.round(parse_number(c), scale).try_cast(target).isNull(), F.lit(False))
