"""Exact similarity join of texts on their sets of word n-grams.

Two texts link when the Jaccard similarity of their n-gram sets reaches a
threshold. Texts with equal sets are first reduced to one representative.
Then:

1. The n-grams of a set are hashed into groups, more groups than a linked
   text can differ in. Linked sets therefore have at least one group with the
   same content, and only sets that share one meet. This deals the work out
   over the cluster and loses no link.
2. Where sets meet, their group counts are points. They are packed into the
   leaves of an R-tree. The sum of coordinate minima bounds the overlap of
   two sets, and that of two leaves' corners bounds the overlap of any sets
   in them, so most pairs are dismissed without looking at an n-gram. Large
   sets fill all groups about alike, so theirs are counted in more groups.
3. The texts of those that are left are sent to where they meet, and their
   n-gram sets are made again and checked there. Texts compress well on the
   way, sets of hashes do not. Only links between sets not yet connected leave a task, so
   its output grows with the number of sets, not of pairs.

Links are then merged into connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.llm.common import bounded, map_rows, persisted, whole_groups
from creatorlens.llm.links import cells_still_apart, connected_components, lead

DIMENSIONS = 256
# Larger sets are counted in more groups, with no more n-grams than this in each on average.
MOST_IN_GROUP = 8
LEAF = 16
# A meeting place of more sets than this is worked on in blocks, each with each.
BLOCK = 1024
# So is one whose texts or n-gram sets take more bytes than this.
BLOCK_BYTES = 8_000_000
# Meeting places are read in tables of about this size.
PART_BYTES = 4_000_000
# Pairs compared at once within a task.
CHUNK = 100_000
MAX_STORED_WORDS = 100_000
# The bit table of shared keys takes 8 MB, whatever the size of the corpus.
TABLE_BITS = 1 << 26
CHUNK_BYTES = 1 << 13

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _mix(values: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit integers."""
    values = (values ^ (values >> np.uint64(31))) * _A
    values = (values ^ (values >> np.uint64(29))) * _B
    return values ^ (values >> np.uint64(32))


class _WordHashes(dict):
    """64-bit hashes of words; remembers the first ones it meets."""

    def __missing__(self, word: bytes) -> int:
        from xxhash import xxh3_64_intdigest

        value = xxh3_64_intdigest(word)
        if len(self) < MAX_STORED_WORDS:
            self[word] = value
        return value


WORD_HASHES = _WordHashes()


def ngram_set(text: str | None, size: int) -> np.ndarray:
    """The sorted hashes of the distinct ``size``-word n-grams of a text.

    A to Z count as lower case; words stand between ASCII white space. A text
    with fewer words has them all as its one n-gram, one without words has
    none.
    """
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(WORD_HASHES.__getitem__, words), dtype=np.uint64, count=len(words))
    if not len(words):
        return hashes
    n = min(size, len(words))
    total = np.full(len(words) - n + 1, n, dtype=np.uint64)
    for i in range(n):
        total = _mix(total + hashes[i : len(hashes) - n + 1 + i])
    return np.unique(total)


def most_differing(size: int, percent: int) -> int:
    """How many n-grams at most a set of this size and a linked one do not share."""
    return (100 - percent) * size // percent


def meeting_keys(ngrams: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set such that linked, unequal sets have one in common.

    The set is cut into groups by hash. Each n-gram that only one of two sets
    has can spoil one group, so of one group more than that, one is alike. For
    partners large enough for finer groups there are keys in those too. Sets
    that fill too few groups add the n-grams of their prefix in hash order,
    where any two linked sets overlap.
    """
    size = len(ngrams)
    spoiled = most_differing(size, percent)
    if not spoiled:
        return np.empty(0, dtype=np.int64)
    keys = []
    groups_for = lambda n: 1 << (2 * most_differing(n, percent) + 1).bit_length()
    mixed = _mix(ngrams)
    for groups in {groups_for(size), groups_for(100 * size // percent)}:
        group = (ngrams >> np.uint64(7)) & np.uint64(groups - 1)
        order = np.argsort(group, kind="stable")
        starts = np.flatnonzero(np.r_[True, np.diff(group[order]) != 0])
        content = np.add.reduceat(mixed[order], starts)
        keys.append(_mix(content + _mix(group[order][starts] + np.uint64(groups)))[: spoiled + 1])
        if len(starts) <= spoiled:
            keys.append(_mix(mixed[: size - (-(-percent * size // 100)) + 1] + np.uint64(groups)))
    return np.concatenate(keys).view(np.int64)


def group_counts(ngrams: np.ndarray) -> np.ndarray:
    """How many n-grams fall into each of ``DIMENSIONS`` groups, or a power of two times as many for a large set."""
    groups = DIMENSIONS
    while len(ngrams) > MOST_IN_GROUP * groups:
        groups *= 2
    return np.bincount((ngrams >> np.uint64(40)).astype(np.int64) % groups, minlength=groups)


def folded(counts: np.ndarray, groups: int = DIMENSIONS) -> np.ndarray:
    """The counts of a set in fewer groups; in ``DIMENSIONS`` groups they are its point in the tree."""
    return counts.reshape(-1, groups).sum(axis=0)


def stored_counts(ngrams: np.ndarray) -> bytes:
    """The group counts of a set in 16 bits each. Those of a set too large for that rule nothing out."""
    counts = group_counts(ngrams)
    return (counts if folded(counts).max() < 65535 else np.full(DIMENSIONS, 65535)).astype("<u2").tobytes()


def points_of(counts: list[bytes]) -> np.ndarray:
    """The points in the tree of sets with these stored counts, one in each row."""
    narrow = (c if len(c) == 2 * DIMENSIONS else folded(np.frombuffer(c, dtype="<u2")).astype("<u2").tobytes() for c in counts)
    return np.frombuffer(b"".join(narrow), dtype="<u2").reshape(-1, DIMENSIONS)


def pairs_within(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs i < j of positions within consecutive runs of the given lengths."""
    ends = np.repeat(np.cumsum(lengths), lengths)
    partners = ends - np.arange(len(ends)) - 1
    left = np.repeat(np.arange(len(ends)), partners)
    first = np.repeat(np.cumsum(partners) - partners, partners)
    return left, left + 1 + np.arange(len(left)) - first


def _may_link(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether the summed coordinate minima of points allow the overlap that a link needs."""
    overlap = np.minimum(a, b).sum(axis=1, dtype=np.int64)
    return (100 + percent) * overlap >= percent * (size_a + size_b)


def rule_out_large(near: np.ndarray, i: np.ndarray, j: np.ndarray, counts: list[bytes], sizes: np.ndarray, percent: int) -> None:
    """Clear ``near`` for pairs (i, j) of large sets that can't link by their counts in more groups.

    Pairs of two sets that are near others anyway are left as they are.
    """
    large = sizes > MOST_IN_GROUP * DIMENSIONS
    known: set[int] = set()
    for at in np.flatnonzero(near & large[i] & large[j]).tolist():
        x, y = int(i[at]), int(j[at])
        if x in known and y in known:
            continue
        a, b = np.frombuffer(counts[x], dtype="<u2"), np.frombuffer(counts[y], dtype="<u2")
        groups = min(len(a), len(b))
        near[at] = _may_link(folded(a, groups)[None], folded(b, groups)[None], sizes[x], sizes[y], percent)[0]
        if near[at]:
            known |= {x, y}


def tree_pairs(points: np.ndarray, sizes: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of points that may link, by way of the leaves of a packed R-tree."""
    order = np.lexsort((*points.T[:4], sizes))
    starts = np.arange(0, len(order), LEAF)
    corner = np.maximum.reduceat(points[order], starts)
    least = np.minimum.reduceat(sizes[order], starts)
    left, right = pairs_within(np.array([len(starts)]))
    # Each leaf with itself comes first: near sets are close in this order.
    left, right = np.r_[np.arange(len(starts)), left], np.r_[np.arange(len(starts)), right]
    for at in range(0, len(left), CHUNK // LEAF):
        i, j = left[at : at + CHUNK // LEAF], right[at : at + CHUNK // LEAF]
        near = _may_link(corner[i], corner[j], least[i], least[j], percent)
        i, j = i[near], j[near]
        for part in range(0, len(i), CHUNK // LEAF**2):
            within = np.arange(LEAF)
            a = (starts[i[part : part + CHUNK // LEAF**2]][:, None, None] + within[:, None] + 0 * within).ravel()
            b = (starts[j[part : part + CHUNK // LEAF**2]][:, None, None] + within + 0 * within[:, None]).ravel()
            real = (a < b) & (b < len(order))
            yield order[a[real]], order[b[real]]


def similar(first: bytes, second: bytes, percent: int) -> bool:
    """Whether two n-gram sets reach the threshold."""
    a, b = np.frombuffer(first, dtype=np.uint64), np.frombuffer(second, dtype=np.uint64)
    either = len(np.union1d(a, b))
    return 100 * (len(a) + len(b) - either) >= percent * either


def hash_marks(ngrams: bytes) -> np.ndarray:
    """A table with a mark at the low bits of every n-gram of a set, some 16 to 32 places for each."""
    values = np.frombuffer(ngrams, dtype=np.uint64)
    marks = np.zeros(1 << (16 * len(values)).bit_length(), dtype=bool)
    marks[values & np.uint64(len(marks) - 1)] = True
    return marks


def may_be_similar(marks: np.ndarray, first: bytes, second: bytes, percent: int) -> bool:
    """Whether a set can reach the threshold with the one that ``marks`` are of.

    Every shared n-gram meets a mark, so the marks met are no fewer than the
    overlap. This spares most pairs the sorting that the exact answer takes.
    """
    met = np.count_nonzero(marks[np.frombuffer(second, dtype=np.uint64) & np.uint64(len(marks) - 1)])
    return (100 + percent) * met >= percent * (len(first) + len(second)) // 8


def spanning_links(i: np.ndarray, j: np.ndarray, sets: list[bytes], leader: list[int], percent: int) -> np.ndarray:
    """Which of the pairs (i, j) are links between sets that no earlier link connects; ``leader`` keeps track."""
    new = np.zeros(len(i), dtype=bool)
    order = np.argsort(i, kind="stable")
    marked = None
    for at, x, y in zip(order.tolist(), i[order].tolist(), j[order].tolist()):
        a, b = lead(leader, x), lead(leader, y)
        if a == b:
            continue
        if x != marked:
            marked, marks = x, hash_marks(sets[x])
        if may_be_similar(marks, sets[x], sets[y], percent) and similar(sets[x], sets[y], percent):
            leader[max(a, b)], new[at] = min(a, b), True
    return new


def leaders(team: pa.Array) -> list[int]:
    """For every set the first one of its team."""
    _, first, member = np.unique(team.to_numpy(zero_copy_only=False), return_index=True, return_inverse=True)
    return first[member].tolist()


def known_near(team: pa.Array) -> np.ndarray:
    """Which sets are known to be near another one; they have no team."""
    return team.is_null().to_numpy(zero_copy_only=False)


def _meetings(percent: int, ngram: int):
    """The task that turns sorted rows of meeting places into sets in question or links.

    Rows hold (key, block, other, side, doc_id, size, counts, team) and give
    (key, doc_id) of every set that may link with another one there. With the
    texts as one more column they give links. Two sets of one team can
    tell each other nothing new.
    """
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def surviving(keys, ids, points, counts, sizes, side, a, b, sets=None, leader=None, in_question=None) -> pa.RecordBatch | None:
        found = []
        for at in range(0, len(a), CHUNK):
            i, j = a[at : at + CHUNK], b[at : at + CHUNK]
            wanted = (side[i] < 0) | (side[i] != side[j])
            # Pairs that could tell nothing new go before their bounds are computed.
            if in_question is not None:
                wanted &= ~(in_question[i] & in_question[j])
            elif leader is not None:
                group = np.array([lead(leader, x) for x in range(len(leader))])
                wanted &= group[i] != group[j]
            i, j = i[wanted], j[wanted]
            near = _may_link(points[i], points[j], sizes[i], sizes[j], percent)
            if sets is not None:
                i, j = i[near], j[near]
                near = spanning_links(i, j, sets, leader, percent)
                found.append(np.stack([ids[i[near]], ids[j[near]]], axis=1))
            else:
                rule_out_large(near, i, j, counts, sizes, percent)
                left = np.unique(np.r_[i[near], j[near]])
                if in_question is not None:
                    in_question[left] = True
                found.append(np.stack([keys[left], ids[left]], axis=1))
        pairs = np.unique(np.concatenate(found), axis=0) if found else np.empty((0, 2), dtype=np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], schema=schema) if len(pairs) else None

    def work(table: pa.Table) -> Iterator[pa.RecordBatch | None]:
        key, block, other, side, ids, sizes = (table.column(i).to_numpy() for i in range(6))
        counts = table.column(6).to_pylist()
        points = points_of(counts)
        new = np.r_[True, (np.diff(key) != 0) | (np.diff(block) != 0) | (np.diff(other) != 0)]
        starts = np.flatnonzero(new)
        lengths = np.diff(np.r_[starts, len(key)])
        sets = None
        if "text" in table.column_names:
            texts = table.column("text").to_pylist()
            made = {text: ngram_set(text, ngram).tobytes() for text in set(texts)}
            sets = [made[text] for text in texts]
            del texts, made
        team = table.column("team").combine_chunks()
        large = lengths > (LEAF if sets is None else 0)
        rows = np.flatnonzero(np.repeat(~large, lengths))
        a, b = pairs_within(lengths[~large])
        yield surviving(key, ids, points, counts, sizes, side, rows[a], rows[b])
        for start, length in zip(starts[large], lengths[large]):
            part = slice(start, start + length)
            own = (None, None, known_near(team[part])) if sets is None else (sets[part], leaders(team[part]))
            for a, b in tree_pairs(points[part], sizes[part], percent):
                yield surviving(key[part], ids[part], points[part], counts[part], sizes[part], side[part], a, b, *own)

    def weigh(batch: pa.RecordBatch) -> np.ndarray:
        weight = 8 * batch.column(5).to_numpy() + 2 * DIMENSIONS
        return np.maximum(weight, pc.binary_length(batch.column("text")).to_numpy()) if "text" in batch.schema.names else weight

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 3, weigh, PART_BYTES):
            yield from filter(None, work(table))

    return task


def key_marks(keys: DataFrame) -> bytes:
    """A table of ``TABLE_BITS`` bits with a mark for each of the ``keys`` (one column of longs).

    Every part of the table is made by one task, so the driver receives no more than the table.
    """

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(TABLE_BITS // 8, dtype=np.uint8)
        for batch in batches:
            place = batch.column(0).to_numpy()
            np.bitwise_or.at(table, place >> 3, (1 << (place & 7)).astype(np.uint8))
        table = table.reshape(-1, CHUNK_BYTES)
        for part in np.flatnonzero(table.any(axis=1)).tolist():
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([table[part].tobytes()])], names=["part", "marks"])

    place = keys.select(F.col(keys.columns[0]).bitwiseAND(F.lit(TABLE_BITS - 1)).alias("place"))
    table = bytearray(TABLE_BITS // 8)
    for part, marks in place.repartition(F.shiftright("place", 16)).mapInArrow(parts, "part long, marks binary").collect():
        table[part * CHUNK_BYTES : (part + 1) * CHUNK_BYTES] = marks
    return bytes(table)


def meeting_places(sets: DataFrame) -> DataFrame:
    """Where ``sets`` (doc_id, keys) with a common key meet, as (key, doc_id).

    Near copies have many keys in common. All keys whose smallest doc_id is
    the same make up one place, so that two sets meet a few times at most.
    Most keys belong to a single set. A bit table keeps nearly all of those
    out of the join; in a corpus so large that the table fills up, the join
    drops them.
    """
    keys = sets.select(F.explode("keys").alias("shared_key"), "doc_id")
    # Written, so that the join can split a key that very many sets have.
    shared = persisted(keys.groupBy("shared_key").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("key")).where("n > 1").drop("n"))
    marks = sets.sparkSession.sparkContext.broadcast(key_marks(shared.select("shared_key")))

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(marks.value, dtype=np.uint8)
        for batch in batches:
            key = batch.column(1).flatten().to_numpy()
            place = key & (TABLE_BITS - 1)
            known = np.flatnonzero(table[place >> 3] >> (place & 7).astype(np.uint8) & 1)
            owner = pc.list_parent_indices(batch.column(1)).take(pa.array(known))
            yield pa.RecordBatch.from_arrays([pa.array(key[known]), batch.column(0).take(owner)], names=["shared_key", "doc_id"])

    likely = sets.select("doc_id", "keys").mapInArrow(marked, "shared_key long, doc_id long")
    return likely.join(shared, "shared_key").select("key", "doc_id").distinct()


def meet(places: DataFrame, sets: DataFrame, percent: int, ngram: int, texts: DataFrame | None = None) -> DataFrame:
    """Compare the sets that meet in ``places`` (key, doc_id).

    ``sets`` gives their doc_id, size, n_bytes and counts; the result then has
    (a, b) for the key and doc_id of every set that may link with another.
    With their ``texts`` (doc_id, text) the result has links between doc_ids.

    A large place is cut into blocks, and sets are compared within their block
    first. That settles nearly all of a family of near copies. Only sets that
    still stand apart from the rest of their place are then sent to its other
    blocks, so the work does not grow with the square of the family.
    """
    places = persisted(places)
    about = ["size", "counts"]
    blocks = F.ceil(F.count(F.lit(1)) / F.lit(BLOCK))
    measured = places
    if texts is not None:
        measured = places.join(sets.select("doc_id", "size", "n_bytes"), "doc_id")
        blocks = F.greatest(blocks, F.ceil(F.sum(F.greatest(8 * F.col("size"), "n_bytes")) / F.lit(BLOCK_BYTES)))
        sets = sets.join(texts, "doc_id")
        about.append("text")
    # Written, so that the join with it can split a place with very many members.
    sizes = persisted(measured.groupBy("key").agg(blocks.alias("blocks"), F.count(F.lit(1)).alias("members")))

    def compare(cells: DataFrame) -> DataFrame:
        rows = cells.join(sets.select("doc_id", *about), "doc_id").select("key", "block", "other", "side", "doc_id", *about, "team")
        placed = rows.repartition("key", "block", "other").sortWithinPartitions("key", "block", "other")
        return placed.mapInArrow(_meetings(percent, ngram), "a long, b long").distinct()

    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    # No set has a team yet, so everyone in a block meets everyone else there.
    within = places.join(sizes, "key").select(
        "key", own.alias("block"), own.alias("other"), F.lit(-1).cast("long").alias("side"), "doc_id", F.col("doc_id").alias("team")
    )
    found = compare(within)
    large = persisted(sizes.where("blocks > 1"))
    if large.isEmpty():
        return found
    found = persisted(found)
    rest = places.join(large, "key")
    if texts is not None:
        connected = connected_components(found).select(F.col("node").alias("doc_id"), "component")
        teams = rest.join(connected, "doc_id", "left").withColumn("team", F.coalesce("component", "doc_id"))
    else:
        near = found.select(F.col("a").alias("key"), F.col("b").alias("doc_id"), F.lit(True).alias("near"))
        teams = rest.join(near, ["key", "doc_id"], "left").withColumn("team", F.when(F.col("near").isNull(), F.col("doc_id")))
    return found.unionByName(compare(cells_still_apart(persisted(teams.select("key", "doc_id", "blocks", "members", "team"))))).distinct()


def links_between(near: DataFrame, sets: DataFrame, percent: int, ngram: int, texts: DataFrame) -> DataFrame:
    """Links (a, b) that connect all sets which link in one of the places ``near`` (key, doc_id).

    Members of a large family meet in many places, and texts are heavy. So
    every text is first sent to one place only, its home, the one with its
    smallest key. A place has nothing to add if all its members have the same
    home or are connected by then. Texts are sent to the other places alone.
    """
    home = persisted(near.groupBy("doc_id").agg(F.min("key").alias("key")).select("key", "doc_id"))
    found = persisted(meet(home, sets, percent, ngram, texts))
    connected = connected_components(found).select(F.col("node").alias("doc_id"), "component")
    known = home.withColumnRenamed("key", "home").join(connected, "doc_id", "left").withColumn("family", F.coalesce("component", "doc_id"))
    members = near.join(known, "doc_id").groupBy("key").agg(*[f(c).alias(f"{f.__name__}_{c}") for c in ("home", "family") for f in (F.min, F.max)])
    open_places = persisted(members.where("min_home < max_home and min_family < max_family").select("key"))
    if open_places.isEmpty():
        return found
    return found.unionByName(meet(near.join(open_places, "key"), sets, percent, ngram, texts))


def similar_groups(docs: DataFrame, ngram: int = 5, percent: int = 80) -> DataFrame:
    """The group of every row of ``docs`` (doc_id, text), as the smallest doc_id that links lead to.

    Texts link when ``percent`` or more of their joint ``ngram``-word n-grams
    are common to both. NULL texts and texts without words have no n-gram and
    are alone in their group. Rows that repeat a doc_id are one document.
    ``docs`` is read up to three times, so it should be a stored table.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def features(row: tuple) -> list[tuple]:
        from xxhash import xxh3_128_digest

        ngrams = ngram_set(row[1], ngram)
        if not len(ngrams):
            return [(row[0], 0, 0, None, [], None)]
        keys = meeting_keys(ngrams, percent).tolist()
        return [(row[0], len(ngrams), len(row[1].encode()), xxh3_128_digest(ngrams.tobytes()), keys, stored_counts(ngrams))]

    sets = persisted(map_rows(texts, features, "doc_id long, size long, n_bytes long, content binary, keys array<long>, counts binary"))
    # Persisted, so that the join below can split a content that very many documents share.
    equal = persisted(sets.where("content is not null").groupBy("content").agg(F.min("doc_id").alias("first_id")))
    named = sets.select("doc_id", "size", "content").join(equal, "content", "left")
    # Sets are heavy, ids are not: the copies are listed, so that the sets can stay where they are.
    copies = named.where("doc_id <> first_id").select("doc_id").distinct().join(equal.select(F.col("first_id").alias("doc_id")), "doc_id", "left_anti")
    first = sets.where("content is not null").join(bounded(persisted(copies)), "doc_id", "left_anti")
    near = persisted(meet(meeting_places(first), first, percent, ngram).select(F.col("a").alias("key"), F.col("b").alias("doc_id")))
    near_texts = texts.join(bounded(persisted(near.select("doc_id").distinct())), "doc_id")
    links = links_between(near, first, percent, ngram, near_texts)
    groups = connected_components(links).select(F.col("node").alias("first_id"), "component")
    return named.join(groups, "first_id", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "first_id", "doc_id").alias("component_id")
    )
