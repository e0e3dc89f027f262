"""Building blocks for the DuckDB reference SQL that the tests compare each job against.

The reference SQL restates every rule in plain SQL over the raw tables
(registered as views named after them). It is written independently of the
Spark code: numbers are parsed through DOUBLE, ranks use a plain window,
spines use generate_series. Exact rounding uses HUGEINT integer division.
"""

from __future__ import annotations

from creatorlens.functions.parsing import MISSING_MARKERS

_MARKERS = ", ".join("'" + m + "'" for m in MISSING_MARKERS)
_NUMERAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_ISO_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def nz(c: str) -> str:
    """The text, or NULL when it is a missing marker."""
    return f"(CASE WHEN {c} IN ({_MARKERS}) THEN NULL ELSE {c} END)"


def pdate(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '{_ISO_DATE}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END)"


def pnum(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '{_NUMERAL}') THEN TRY_CAST({c} AS DOUBLE) END)"


def pcount(c: str) -> str:
    return f"COALESCE(TRY_CAST(round({pnum(c)}) AS BIGINT), 0)"


def pmoney(c: str) -> str:
    return f"COALESCE(TRY_CAST(round({pnum(c)}, 2) AS DECIMAL(12,2)), CAST(0 AS DECIMAL(12,2)))"


def cap(c: str) -> str:
    return f"(upper(left({c}, 1)) || lower(substring({c}, 2)))"


def title(c: str) -> str:
    return (
        rf"array_to_string(list_transform(regexp_extract_all({c}, '\p{{L}}+|\P{{L}}+'), "
        r"lambda x: upper(left(x, 1)) || lower(substring(x, 2))), '')"
    )


def xratio(n: str, d: str, digits: int, ns: int = 0, ds: int = 0) -> str:
    """n / d rounded half away from zero to ``digits`` places as DOUBLE; NULL for a zero or NULL divisor."""
    k = max(ns, ds)
    big_n = f"CAST(({n}) * {10**k} AS HUGEINT)"
    big_d = f"CAST(({d}) * {10**k} AS HUGEINT)"
    sign = f"(CASE WHEN ({big_n} < 0) <> ({big_d} < 0) THEN -1 ELSE 1 END)"
    quotient = f"((2 * abs({big_n}) * {10**digits} + abs({big_d})) // (2 * abs({big_d})))"
    return f"(CASE WHEN {big_d} = 0 THEN NULL ELSE CAST({sign} * {quotient} AS DOUBLE) / {float(10**digits)} END)"


def xpct(n: str, d: str, digits: int = 2, ns: int = 0, ds: int = 0) -> str:
    return xratio(f"({n}) * 100", d, digits, ns, ds)


def span(s: str, e: str) -> str:
    """List of the days from s to e (only s when e is NULL or earlier; [NULL] when s is NULL)."""
    return (
        f"(CASE WHEN {s} IS NULL THEN [CAST(NULL AS DATE)] "
        f"ELSE list_transform(generate_series(CAST({s} AS TIMESTAMP), "
        f"CAST(CASE WHEN {e} IS NULL OR {e} < {s} THEN {s} ELSE {e} END AS TIMESTAMP), INTERVAL 1 DAY), "
        f"lambda t: CAST(t AS DATE)) END)"
    )
