"""Column expressions shared by the cleaning jobs and the reports."""

from creatorlens.functions.parsing import (
    MISSING_MARKERS,
    blank_to_null,
    does_not_fit,
    parse_count,
    parse_date,
    parse_money,
    parse_number,
)
from creatorlens.functions.ratios import exact_pct, exact_ratio, ratio_compare, round_double, safe_divide
from creatorlens.functions.text import capitalize, title_case

__all__ = [
    "MISSING_MARKERS",
    "blank_to_null",
    "capitalize",
    "does_not_fit",
    "exact_pct",
    "exact_ratio",
    "parse_count",
    "parse_date",
    "parse_money",
    "parse_number",
    "ratio_compare",
    "round_double",
    "safe_divide",
    "title_case",
]
