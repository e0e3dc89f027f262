"""Near-duplicate texts by SimHash and covering bit masks.

A text's fingerprint has a bit set where most of its word shingles' hashes
have it set. Two texts link when their fingerprints differ in few bits.

To find all such pairs, every bit gets one of the nonzero vectors of
``radius + 1`` binary digits, and every such vector makes a mask: the bits
whose vectors have an odd number of ones in common with it. The vectors of up
to ``radius`` differing bits leave at least one direction free, and the mask of
that direction holds none of these bits. So every pair within the radius agrees
under some mask, with certainty, and only fingerprints that agree there meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.llm.common import bounded, map_rows, persisted, whole_groups
from creatorlens.llm.links import cells_still_apart, connected_components

BITS = 64
RADIUS = 4
SHINGLE = 4
SEED = 42
# Fingerprints that agree under a mask are compared in blocks of this many.
BLOCK = 1024
# Rows of small meeting places that are compared at once.
ROWS_AT_ONCE = 50_000
# Shingle hashes whose bits are counted at once.
HASHES_AT_ONCE = 65_536


def shingle_hashes(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """The XXH64 hash of every ``size``-word shingle of a text, repeats included.

    A to Z count as lower case, words stand between ASCII white space. A text
    with fewer words has them all as its one shingle; one without has none.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    joined = b" ".join(words)
    n = min(size, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    shingles = map(joined.__getitem__, map(slice, starts[: len(words) - n + 1].tolist(), ends[n - 1 :].tolist()))
    return np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), dtype=np.uint64, count=len(words) - n + 1)


def fingerprint(hashes: np.ndarray) -> int:
    """The bits that over half of the hashes have, as a signed 64-bit integer; 0 without hashes."""
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[at : at + HASHES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def covering_masks(radius: int = RADIUS) -> list[int]:
    """Masks of which at least one avoids any ``radius`` bits, as signed 64-bit integers."""
    vectors = range(1, 2 ** (radius + 1))
    of_bit = [1 + bit % len(vectors) for bit in range(BITS)]
    masks = [sum(1 << bit for bit in range(BITS) if (of_bit[bit] & vector).bit_count() % 2) for vector in vectors]
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def groups_within(prints: np.ndarray, side: np.ndarray, team: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """Fingerprints of one meeting place that links connect, each group as its first one and all others.

    Members of one team are known to be connected, and those of one side have
    been compared before.
    """
    _, first, member = np.unique(team, return_index=True, return_inverse=True)
    near = np.bitwise_count(prints[:, None] ^ prints) <= radius
    near &= (side[:, None] < 0) | (side[:, None] != side)
    near |= member[:, None] == member
    found = np.zeros(len(prints), dtype=bool)
    for start in np.flatnonzero(near.sum(axis=0) > 1):
        if found[start]:
            continue
        group = reached = near[start] & ~found
        while reached.any():
            reached = near[reached].any(axis=0) & ~group
            group = group | reached
        found |= group
        others = np.flatnonzero(group)
        yield start, others[others != start]


def _links(radius: int):
    """The task that turns sorted rows (key, block, other, side, print, team) of meeting places into links."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 3, lambda batch: np.ones(batch.num_rows, dtype=np.int64), ROWS_AT_ONCE):
            key, block, other, side, prints, team = (column.to_numpy() for column in table.columns)
            starts = np.flatnonzero(np.r_[True, (np.diff(key) != 0) | (np.diff(block) != 0) | (np.diff(other) != 0)])
            lengths = np.diff(np.r_[starts, len(key)])
            # Most places hold two fingerprints; all of these are compared in one go.
            two = starts[lengths == 2]
            near = np.bitwise_count(prints[two] ^ prints[two + 1]) <= radius
            found = [np.stack([prints[two[near]], prints[two[near] + 1]])]
            for start, length in zip(starts[lengths > 2], lengths[lengths > 2]):
                part = slice(start, start + length)
                own = prints[part]
                found += [np.stack([np.full(len(rest), own[first]), own[rest]]) for first, rest in groups_within(own, side[part], team[part], radius)]
            links = np.unique(np.concatenate(found, axis=1), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(links[0]), pa.array(links[1])], schema=schema)

    return task


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (doc_id) within ``radius`` bits of each other.

    Large meeting places are cut into blocks. Fingerprints are compared within
    their block first; only those still apart from the rest of their place
    then meet its other blocks.
    """
    masks = F.array(*(F.xxhash64(F.lit(number), F.col("doc_id").bitwiseAND(F.lit(mask))) for number, mask in enumerate(covering_masks(radius))))
    places = prints.select(F.explode(masks).alias("key"), "doc_id")
    # Written, so that the join with it can split a place with very many members.
    sizes = persisted(places.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1"))
    met = persisted(places.join(bounded(sizes), "key").withColumn("blocks", F.ceil(F.col("members") / F.lit(BLOCK))))

    def compare(cells: DataFrame) -> DataFrame:
        columns = [F.col(name).cast("long").alias(name) for name in ("key", "block", "other", "side", "doc_id", "team")]
        placed = cells.select(columns).repartition("key", "block", "other").sortWithinPartitions("key", "block", "other")
        return placed.mapInArrow(_links(radius), "a long, b long").distinct()

    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    found = compare(met.select("key", own.alias("block"), own.alias("other"), F.lit(-1).alias("side"), "doc_id", F.col("doc_id").alias("team")))
    large = met.where("blocks > 1")
    if large.isEmpty():
        return found
    found = persisted(found)
    connected = connected_components(found).select(F.col("node").alias("doc_id"), "component")
    teams = large.join(connected, "doc_id", "left").withColumn("team", F.coalesce("component", "doc_id"))
    return found.unionByName(compare(cells_still_apart(persisted(teams.drop("component")))))


def near_duplicates(docs: DataFrame, radius: int = RADIUS, size: int = SHINGLE) -> DataFrame:
    """Fingerprint and group of every row of ``docs`` (doc_id, text); the group is its smallest doc_id.

    NULL texts and texts without words have the fingerprint 0 and are grouped
    like any other. Equal rows each keep their row. An empty table gives none,
    and other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    prints = persisted(map_rows(texts, lambda row: [(row[0], fingerprint(shingle_hashes(row[1], size)))], "doc_id long, print long"))
    # Copies share a fingerprint, so each one is compared once however many rows have it.
    distinct = persisted(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    links = near_links(distinct.select(F.col("print").alias("doc_id")), radius)
    groups = distinct.join(connected_components(links).withColumnRenamed("node", "print"), "print", "left")
    groups = groups.withColumn("component", F.coalesce("component", "print"))
    smallest = persisted(groups.groupBy("component").agg(F.min("first_id").alias("component_id")))
    classes = persisted(groups.join(smallest, "component").select("print", "component_id"))
    return prints.join(bounded(classes), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), BITS // 4, "0")).alias("fingerprint"), "component_id"
    )
