"""Text normalisation used to make category labels group consistently."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c: str | Column) -> Column:
    """Upper-case the first letter of every maximal run of Unicode letters, lower-case the rest.

    Unlike Spark's ``initcap``, which only splits on spaces, this treats any
    non-letter as a word break, so 'navi-MUMBAI' becomes 'Navi-Mumbai'.
    Nothing is trimmed. The text is cut into alternating letter and
    non-letter pieces; capitalising a non-letter piece leaves it unchanged.
    """
    pieces = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    capitalised = F.transform(pieces, lambda p: F.concat(F.upper(F.left(p, F.lit(1))), F.lower(F.substring(p, 2, 1 << 30))))
    return F.when(_col(c).isNotNull(), F.array_join(capitalised, ""))


def capitalize(c: str | Column) -> Column:
    """First character upper-cased and all others lower-cased; nothing trimmed."""
    c = _col(c)
    return F.concat(F.upper(F.left(c, F.lit(1))), F.lower(F.substring(c, 2, 1 << 30)))
