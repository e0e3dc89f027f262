"""Exact ranked search of texts for a set of items, by vector length.

Every text is a vector: one coordinate for each term of the items, which
grows with the term's frequency in the text. An item is a vector of term
weights, and a text's score is their inner product. Both sides carry the
square root of the weights, so that frequent terms add little length.

1. The longest vectors are searched first. They give a score for every item
   that its results have to reach.
2. All vectors are then read by descending length, in buckets. By the
   Cauchy-Schwarz inequality a bucket whose longest vector is too short for an
   item is skipped for it.
3. Inside a bucket an item's largest coordinates are multiplied out, and the
   rest is bounded by the lengths that are left over.
4. Texts that may still reach the score are scored exactly, in integers.

Lengths and bounds are doubles with a margin for rounding; they only decide
what is scored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from creatorlens.llm.common import map_rows, persisted, record_batch

TOP = 20
# Items are searched for in groups of this many, so their vectors take some 10 MB at most for ordinary questions.
ITEMS_AT_ONCE = 500
# Vectors in a bucket.
BUCKET = 512
# Coordinates of an item that are multiplied out before its texts are scored.
FOCUS = 6
# The share of vectors, the longest ones, that sets the first scores to reach.
LONGEST = 0.02
# Bounds are raised by this factor, far more than doubles lose in rounding.
MARGIN = 1 + 1e-9

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; A to Z count as lower case.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order; NULL has none."""
    return (text or "").encode().translate(_TERM_BYTES).split(b" ") if text else []


@dataclass(frozen=True)
class Statistics:
    """Texts with a term, and all their terms with repeats."""

    texts: int
    terms: int


def term_weight(stats: Statistics, texts_with_term: int) -> int:
    """How much a term tells, more the fewer texts have it."""
    return math.floor(1000 * math.log((2 * stats.texts + 2) / (2 * texts_with_term + 1)))


def impacts(counts: np.ndarray, length: int, stats: Statistics) -> np.ndarray:
    """What occurrences of terms in a text of ``length`` terms count for, from none to a million."""
    norm = 100 - 25 + 25 * length * stats.texts // stats.terms
    return 1_000_000_000 * counts // (1000 * counts + 12 * norm)


class Items:
    """A group of items as vectors over their common terms."""

    def __init__(self, items: list[Row]):
        self.ids = [item.item_id for item in items]
        counts = [Counter(term for text in item.texts for term in terms_of(text) if term) for item in items]
        self.terms = {term: number for number, term in enumerate(sorted(set().union(*counts)))}
        self.places = [np.array([self.terms[t] for t in count], dtype=np.int64) for count in counts]
        self.repeats = [np.array(list(count.values()), dtype=np.int64) for count in counts]

    def weigh(self, weights: np.ndarray) -> None:
        """Set the weight of every term, and with it each item's vector, its length and its largest coordinates."""
        self.roots = np.sqrt(weights)
        self.weights = [weights[places] * repeats for places, repeats in zip(self.places, self.repeats)]
        self.lengths, self.focus = [], []
        for places, repeats in zip(self.places, self.repeats):
            vector = self.roots[places] * repeats
            largest = np.argsort(-vector, kind="stable")[:FOCUS]
            rest = math.sqrt(max(0.0, float((vector**2).sum() - (vector[largest] ** 2).sum())))
            self.lengths.append(math.sqrt(float((vector**2).sum())))
            self.focus.append((places[largest], vector[largest], rest))


def term_counts(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """For every text with a term: (doc_id, n_terms, places, counts), the last two for ``terms`` only."""

    def count(row: tuple) -> list[tuple]:
        found = [term for term in terms_of(row[1]) if term]
        known = Counter(map(terms.get, found))
        known.pop(None, None)
        places = sorted(known)
        return [(row[0], len(found), places, [known[place] for place in places])] if found else []

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_rows(texts, count, "doc_id long, n_terms long, places array<int>, counts array<long>")


def _rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of an Arrow list column, one after the other, and which row each belongs to."""
    lengths = np.diff(column.offsets.to_numpy())
    return column.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(lengths)), lengths)


def _vectors(items: Items, stats: Statistics) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The task that turns term counts into (doc_id, length, places, impacts)."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, row = _rows(batch.column(2))
            counts, _ = _rows(batch.column(3))
            value = impacts(counts, batch.column(1).to_numpy()[row], stats)
            length = np.sqrt(np.bincount(row, (items.roots[places] * value) ** 2, minlength=batch.num_rows))
            offsets = pa.array(np.r_[0, np.cumsum(np.bincount(row, minlength=batch.num_rows))].astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(length), batch.column(2), pa.ListArray.from_arrays(offsets, pa.array(value))],
                names=["doc_id", "length", "places", "impacts"],
            )

    return task


def _search(items: Items, reach: list[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The task that reads vectors by descending length and gives (item, doc_id, score) of possible results.

    ``reach`` holds the score that results of each item have to reach at
    least, which rises while the task finds better ones.
    """
    schema = pa.schema([("item", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = list(reach)
        best = [np.empty(0, dtype=np.int64) for _ in least]
        for batch in batches:
            for start in range(0, batch.num_rows, BUCKET):
                bucket = batch.slice(start, BUCKET)
                length = bucket.column(1).to_numpy()
                wanted = [i for i, score in enumerate(least) if items.lengths[i] * length[0] * MARGIN >= score]
                if not wanted:
                    continue
                ids = bucket.column(0).to_numpy()
                places, row = _rows(bucket.column(2))
                value, _ = _rows(bucket.column(3))
                exact = np.zeros((len(items.terms), len(ids)), dtype=np.int32)
                exact[places, row] = value
                rows: list[tuple] = []
                for i in wanted:
                    where, coordinates, rest = items.focus[i]
                    near = items.roots[where][:, None] * exact[where]
                    left = np.sqrt(np.maximum(length**2 * MARGIN - (near**2).sum(axis=0), 0))
                    may = np.flatnonzero((coordinates @ near + rest * left) * MARGIN >= least[i])
                    if not len(may):
                        continue
                    score = items.weights[i] @ exact[np.ix_(items.places[i], may)].astype(np.int64)
                    good = score >= least[i]
                    rows += zip([i] * int(good.sum()), ids[may[good]].tolist(), score[good].tolist())
                    best[i] = np.sort(np.r_[best[i], score[good]])[-TOP:]
                    if len(best[i]) == TOP:
                        least[i] = max(least[i], int(best[i][0]))
                if rows:
                    yield record_batch(rows, schema)

    return task


def _ranked(vectors: DataFrame, items: Items, reach: list[int]) -> DataFrame:
    """The best texts of every item, as (item, doc_id, score, rank)."""
    by_length = vectors.sortWithinPartitions(F.desc("length"))
    found = by_length.mapInArrow(_search(items, reach), "item int, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP)


def _search_group(docs: DataFrame, group: list[Row]) -> DataFrame:
    """The best texts for a group of items."""
    spark = docs.sparkSession
    items = Items(group)
    counted = persisted(term_counts(docs, items.terms))
    texts, terms = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    stats = Statistics(texts, terms)
    # One row for each term of the items.
    with_term = np.zeros(len(items.terms), dtype=np.int64)
    for place, n in counted.select(F.explode("places").alias("place")).groupBy("place").count().collect():
        with_term[place] = n
    items.weigh(np.array([term_weight(stats, int(n)) for n in with_term], dtype=np.int64))
    vectors = persisted(counted.where(F.size("places") > 0).mapInArrow(_vectors(items, stats), "doc_id long, length double, places array<int>, impacts array<long>"))
    # Scores start at 1; the longest vectors raise that, by one row for each item.
    reach = [1] * len(group)
    longest = vectors.where(F.col("length") >= vectors.agg(F.percentile_approx("length", 1 - LONGEST)).scalar())
    for item, score in _ranked(longest, items, reach).where(F.col("rank") == TOP).select("item", "score").collect():
        reach[item] = score
    names = spark.createDataFrame(list(enumerate(items.ids)), "item int, item_id long")
    return _ranked(vectors, items, reach).join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search_texts(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The ``TOP`` highest-scoring rows of ``docs`` (doc_id, text) for every one of ``items`` (item_id, text).

    Equal scores are ranked by doc_id, and only scores above 0 count. NULL
    texts and texts without terms are no results and don't enter any count.
    Every row of ``docs`` is a text of its own, also where rows repeat. Rows
    of ``items`` that share an id are one item with the terms of all its
    different texts; items without terms have no results. With an empty table
    on either side there are none at all.
    """
    wanted = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).distinct()
    merged = persisted(wanted.groupBy("item_id").agg(F.collect_list("text").alias("texts")).orderBy("item_id"))
    rows = merged.toLocalIterator()
    found = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    while group := list(islice(rows, ITEMS_AT_ONCE)):
        found = found.unionByName(_search_group(docs, group))
    return found
