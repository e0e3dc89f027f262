"""Exactly rounded ratios and percentages.

Reports round ratios half away from zero. Dividing doubles and rounding the
result gets ties wrong (23/160*100 is 14.374999... as a double, while the
exact value 14.375 must round to 14.38). These helpers scale both operands to
integers and round with integer division, which is exact for any input size
that fits decimal(38,0); only the final value is converted to double.
A zero or NULL divisor gives NULL rather than an error.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _to_units(c: str | Column, scale: int, target_scale: int) -> Column:
    """The value times 10**target_scale as an exact decimal(38,0)."""
    value = _col(c).cast(f"decimal(38,{scale})")
    if target_scale:
        value = value * F.lit(10**target_scale)
    return value.cast("decimal(38,0)")


def exact_ratio(num: str | Column, den: str | Column, digits: int, num_scale: int = 0, den_scale: int = 0) -> Column:
    """num / den rounded half away from zero to ``digits`` places, as double.

    ``num_scale`` and ``den_scale`` are the decimal scales of the operands
    (2 for money columns, 0 for counts); they only need to be large enough to
    hold every digit of the operand exactly.
    """
    common = max(num_scale, den_scale)
    n = _to_units(num, num_scale, common)
    d = _to_units(den, den_scale, common)
    flip = d < 0
    n = F.when(flip, -n).otherwise(n)
    d = F.abs(d)
    magnitude = F.call_function("div", F.abs(n) * F.lit(2 * 10**digits) + d, d * F.lit(2))
    signed = F.when(n < 0, -magnitude).otherwise(magnitude)
    # Scaling back in decimal keeps the conversion to double correctly rounded even past 2**53.
    return F.when(d > 0, (signed.cast("decimal(38,0)") / F.lit(10**digits)).cast("double"))


def exact_pct(num: str | Column, den: str | Column, digits: int = 2, num_scale: int = 0, den_scale: int = 0) -> Column:
    """100 * num / den rounded half away from zero to ``digits`` places, as double."""
    return exact_ratio(_col(num).cast(f"decimal(38,{num_scale})") * F.lit(100), den, digits, num_scale, den_scale)


def round_double(c: str | Column, digits: int = 2) -> Column:
    """Round a double that is already inexact (a standard deviation, a product of means)."""
    return F.round(_col(c).cast("double"), digits)


def safe_divide(num: str | Column, den: str | Column) -> Column:
    """num / den as double; NULL when den is 0 or NULL."""
    d = _col(den).cast("double")
    return F.when(d != 0, _col(num).cast("double") / d)


def ratio_compare(num: str | Column, den: str | Column, op: str, threshold: str) -> Column:
    """Exact test of ``num / den <op> threshold`` without dividing; NULL when den is 0 or NULL.

    ``threshold`` is a decimal literal such as "0.75". The test is
    cross-multiplied, and the comparison flips when the divisor is negative.
    """
    n = _col(num).cast("decimal(38,6)")
    d = _col(den).cast("decimal(38,6)")
    scaled = d * F.lit(Decimal(threshold))
    tests = {
        ">": (n > scaled, n < scaled),
        ">=": (n >= scaled, n <= scaled),
        "<": (n < scaled, n > scaled),
        "<=": (n <= scaled, n >= scaled),
    }
    positive, negative = tests[op]
    return F.when(d > 0, positive).when(d < 0, negative)
