"""Connected components of a link table.

The alternating star method: each round points every node's neighbours at the
smallest node among them, first the larger neighbours, then the smaller ones.
Every round shrinks the components' height until each is a star around its
smallest node. Rounds end in the shared checkpoint folder. A few links need
no rounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.llm.common import persisted


# So many links, 4 MB, are connected by one task. Rounds over them would take thousands of tasks.
FEW_LINKS = 250_000


def lead(leader: list[int], x: int) -> int:
    """The member that stands for all those connected with ``x``."""
    while leader[x] != x:
        leader[x] = x = leader[leader[x]]
    return x


def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest node that each node of a few links (u, v) is connected with."""
    links = [np.stack([column.to_numpy() for column in batch.columns]) for batch in batches]
    if links:
        nodes, places = np.unique(np.concatenate(links, axis=1), return_inverse=True)
        leader = list(range(len(nodes)))
        for u, v in places.reshape(2, -1).T.tolist():
            a, b = lead(leader, u), lead(leader, v)
            leader[max(a, b)] = min(a, b)
        smallest = nodes[[lead(leader, x) for x in range(len(nodes))]]
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(smallest)], names=["node", "component"])


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (a, b) is connected with, as (node, component)."""
    edges = persisted(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    if edges.count() <= FEW_LINKS:
        return persisted(edges.coalesce(1).mapInArrow(connect, "node long, component long"))
    seen = None
    while True:
        # Larger neighbours go to the smallest node around u, u included.
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        edges = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # Smaller neighbours of u, and u itself, go to the smallest of them.
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        rest = edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = persisted(rest.unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    centres = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(centres)


def cells_still_apart(teams: DataFrame) -> DataFrame:
    """Where the members of large meeting places have to meet again, as cells of two blocks.

    ``teams`` holds (key, doc_id, blocks, members, team): the place, how many
    blocks and members it has, and which members are known to belong together.
    The largest team of a place has its own blocks, which only meet those of
    all others. Places of one team are done.
    """
    counted = teams.groupBy("key", "team").agg(F.count(F.lit(1)).alias("n"))
    largest = persisted(
        counted.groupBy("key").agg(F.max(F.struct("n", "team")).alias("most"), F.count(F.lit(1)).alias("n_teams")).where("n_teams > 1")
    )
    in_block = F.col("members") / F.col("blocks")
    main = F.col("team").eqNullSafe(F.col("most.team"))
    others = F.ceil((F.col("members") - F.col("most.n")) / in_block)
    salted = F.xxhash64("doc_id", F.lit(1))
    sides = teams.join(largest, "key").select(
        "key", "doc_id", "team",
        F.when(main, others + F.pmod(salted, F.ceil(F.col("most.n") / in_block))).otherwise(F.pmod(salted, others)).alias("own"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.when(main, others - 1).otherwise(others + F.ceil(F.col("most.n") / in_block) - 1))).alias("partner"),
    )
    return sides.select(
        "key", F.least("own", "partner").alias("block"), F.greatest("own", "partner").alias("other"),
        F.when(F.col("own") == F.col("partner"), F.lit(-1)).otherwise(F.col("own")).alias("side"), "doc_id", "team",
    )
