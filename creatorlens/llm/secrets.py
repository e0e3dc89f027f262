"""Secret detection with multipart credential linking.

Some strings give a secret away by themselves: a password assignment, a cloud
access key id, a long hexadecimal string. Others are weak evidence: a mixed
random-looking string, a user name, a host. They are reported only when parts
that complete each other stand in one scope, as an access key id with a
secret, or a user name with a secret and a host. Candidates are found text by
text; an interval join on their scopes links the parts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.llm.common import bounded, map_rows, persisted, row_key

# Strong kinds, in the order in which equal starts are listed.
ASSIGN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
MIN_ASSIGNED = 12

# Weak kinds: evidence only next to their complements.
IDENTIFIER = re.compile(r"""(?ai)\b(?:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""")
VALUE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}(?![A-Za-z0-9+/_=-])")
CAPITAL_AFTER_SMALL = re.compile("[a-z][A-Z]")
ENDPOINT = re.compile(r"""(?ai)\b(?:(?:https?|jdbc:\w+|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://[^\s"'<>]+|host["']?\x20*[:=]\x20*["']?[a-z0-9.-]{4,})""")

KINDS = ("assign", "access", "hex", "identifier", "value", "endpoint")
STRONG = KINDS[:3]
# Two parts belong to one scope when they begin at most this many characters apart.
SCOPE = 200

# A text with secrets and their places takes some 200 bytes.
MOST_BROADCAST_HITS = 200_000

FOUND_SCHEMA = "row_key string, doc_id long, kinds array<string>, starts array<long>, ends array<long>"


def _random_looking(text: str) -> bool:
    """Whether a string mixes lower-case letters, capitals and digits, as generated secrets do.

    The few that came out without a digit change to a capital more often than
    joined words: at least every six characters.
    """
    if text.islower() or text.isupper():
        return False
    return any(map(str.isdigit, text)) or 6 * len(CAPITAL_AFTER_SMALL.findall(text)) >= len(text)


def candidates(text: str) -> list[tuple[int, str, int]]:
    """All strong and weak candidates of a text as (start, kind, end), in code points."""
    found = [(m.start(), "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    found += [(m.start(), "access", m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), "hex", m.end()) for m in HEX.finditer(text)]
    found += [(m.start(), "identifier", m.end()) for m in IDENTIFIER.finditer(text)]
    found += [(m.start(), "value", m.end()) for m in VALUE.finditer(text) if _random_looking(m[0])]
    found += [(m.start(), "endpoint", m.end()) for m in ENDPOINT.finditer(text)]
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[1])))


def linked_spans(spans: DataFrame) -> DataFrame:
    """The weak spans of (row_key, kind, start, end) that complete one another.

    A value needs an access key id or an identifier in its scope; an access
    key id or identifier, in turn, makes a value out of weak evidence. An
    identifier or endpoint is reported with a value in its scope that is so
    linked. Scopes are joined by cells of ``SCOPE`` characters, each part
    looking into its own cell and the two beside it, so that the join never
    compares parts that are far apart.
    """
    cell = F.floor(F.col("start") / F.lit(SCOPE))
    placed = spans.withColumn("cell", cell)

    def near(parts: DataFrame, others: DataFrame) -> DataFrame:
        spread = parts.withColumn("cell", F.explode(F.array(F.col("cell") - 1, F.col("cell"), F.col("cell") + 1)))
        partner = others.select("row_key", "cell", F.col("start").alias("other_start"), F.col("end").alias("other_end"))
        apart = (F.col("end") <= F.col("other_start")) | (F.col("other_end") <= F.col("start"))
        close = F.abs(F.col("start") - F.col("other_start")) <= SCOPE
        pairs = spread.join(partner, ["row_key", "cell"]).where(apart & close)
        return pairs.select("row_key", "kind", "start", "end").distinct().withColumn(
            "cell", F.floor(F.col("start") / F.lit(SCOPE))
        )

    values = near(placed.where("kind = 'value'"), placed.where("kind in ('access', 'identifier')"))
    secrets = values.unionByName(placed.where("kind in ('assign', 'hex')").select(values.columns))
    rest = near(placed.where("kind in ('identifier', 'endpoint')"), secrets)
    return values.unionByName(rest).select("row_key", "kind", "start", "end")


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row for every row of ``docs`` (doc_id, text): its secrets as an array of (start, kind, end).

    Positions count code points, ends are exclusive, and the array is sorted
    by start and kind. NULL and empty texts have none. Rows that are equal
    share one list of findings, and each keeps its row.
    """
    def scan(row: tuple) -> Iterator[tuple]:
        doc_id, key, text = row
        spans = candidates(text or "")
        yield key, doc_id, [s[1] for s in spans], [s[0] for s in spans], [s[2] for s in spans]

    # Different rows may share a doc_id, so findings are tied to the text as well.
    text = F.col("text").cast("string")
    # Written once, since the findings are read twice and texts are costly to scan.
    found = persisted(map_rows(docs.select(F.col("doc_id").cast("long"), row_key(), text), scan, FOUND_SCHEMA))
    spans = F.arrays_zip(F.col("starts").alias("start"), F.col("kinds").alias("kind"), F.col("ends").alias("end"))
    found = found.select("row_key", "doc_id", spans.alias("spans"))
    # Parts can only link in texts that have a weak one.
    weak = found.where(F.exists("spans", lambda s: ~s.kind.isin(*STRONG)) & (F.size("spans") > 1))
    parts = weak.select("row_key", F.inline("spans")).distinct()
    linked = linked_spans(parts).groupBy("row_key").agg(F.collect_set(F.struct("start", "kind", "end")).alias("linked"))
    strong = F.filter("spans", lambda s: s.kind.isin(*STRONG))
    order = {kind: F.lit(number) for number, kind in enumerate(KINDS)}
    rank = F.create_map(*(part for kind, number in order.items() for part in (F.lit(kind), number)))
    keyed = F.transform(
        F.concat(strong, F.coalesce(F.col("linked"), F.array().cast("array<struct<start:bigint,kind:string,end:bigint>>"))),
        lambda s: F.struct(s.start.alias("start"), F.element_at(rank, s.kind).alias("rank"), s.kind.alias("kind"), s.end.alias("end")),
    )
    plain = F.transform(F.array_sort(keyed), lambda s: F.struct(s.start.alias("start"), s.kind.alias("kind"), s.end.alias("end")))
    return found.join(linked, "row_key", "left").select("row_key", "doc_id", plain.alias("spans"))


def joined(spans: str | object) -> object:
    """Spans as text: ``kind:start:end``, joined by commas."""
    column = F.col(spans) if isinstance(spans, str) else spans
    return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts of strong findings, a digest of their places, and all places, for every row of ``docs``."""
    found = find_secrets(docs)
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s.kind.isin(*STRONG))
    return found.select(
        "doc_id", *map(count, STRONG), F.sha2(joined(base), 256).alias("base_sha256"), joined("spans").alias("spans")
    )


def without_spans(text: str, starts: list[int], ends: list[int], mark: str) -> str:
    """``text`` with ``mark`` for every span. Spans are sorted by start; those that overlap share one mark."""
    parts, at = [], 0
    for start, end in zip(starts, ends):
        if start >= at:
            parts += text[at:start], mark
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact(docs: DataFrame, mark: str = "<secret>") -> DataFrame:
    """``docs`` (doc_id, text) with every secret in ``text`` replaced by ``mark``.

    All rows and columns stay, whatever the other columns are called. NULL
    texts stay NULL, and an empty table stays empty.
    """

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        rows = zip(texts, starts, ends)
        return pd.Series([None if text is None else without_spans(text, start, end, mark) for text, start, end in rows], dtype=object)

    own = docs.select(F.struct("*").alias("doc"), row_key().alias("row_key"))
    hits = persisted(
        find_secrets(docs).where(F.size("spans") > 0)
        .select("row_key", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends")).dropDuplicates(["row_key"])
    )
    # Only texts with secrets go to the Python workers.
    text = F.col("doc.text").cast("string")
    clean = F.coalesce(cleaned(F.when(F.col("starts").isNotNull(), text), "starts", "ends"), text)
    column = lambda name: clean.alias("text") if name == "text" else F.col(f"doc.`{name}`")
    return own.join(bounded(hits, MOST_BROADCAST_HITS), "row_key", "left").select(*map(column, docs.columns))
