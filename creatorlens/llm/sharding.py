"""Placement of rows in shards by a weighted hash tree.

The shards are the leaves of a tree of regions and racks. A row descends from
the root: at each level every child draws a number from a hash of the row's
key and the child's name, scaled by the child's weight, and the highest draw
wins. A child's draw depends on nothing but the key and its own weight, so
when weights change inside one subtree, rows move only into or out of it.
Only Spark SQL functions are used.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of a shard are numbered in this many parts, so that no task has to sort a whole shard.
SLOT_BUCKETS = 1024


@dataclass(frozen=True)
class Leaf:
    """One shard, its place in the tree and its weight."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


def uniform_tree(shards: int, racks_per_region: int = 2, shards_per_rack: int = 4) -> list[Leaf]:
    """Shards 0 to ``shards - 1`` of equal weight, filled rack by rack."""
    racks = [shard // shards_per_rack for shard in range(shards)]
    return [Leaf(rack // racks_per_region, rack, shard) for shard, rack in enumerate(racks)]


def with_new_shard(tree: list[Leaf], weight: float = 1.0) -> list[Leaf]:
    """The tree with one more shard, which opens a region of its own.

    No existing region changes its weight, so every row that moves goes to
    the new shard.
    """
    return [*tree, Leaf(*(1 + max(getattr(leaf, level) for leaf in tree) for level in ("region", "rack", "shard")), weight)]


def _winner(key: Column, level: str, children: Column) -> Column:
    """The child with the highest weighted draw among an array of (node, weight) structs."""

    def draw(child: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(level), child.node), 11) + F.lit(0.5)) / F.lit(2.0**53)
        return F.struct((F.ln(uniform) / child.weight).alias("draw"), child.node.alias("node"))

    return F.array_max(F.transform(children, draw)).node


def shard_of(key: str | Column, tree: list[Leaf]) -> Column:
    """The shard of each row. Shards of weight 0 get no rows; a NULL key counts as one more key."""
    key = F.col(key) if isinstance(key, str) else key
    weights: dict[str, dict[int, dict[int, float]]] = {"region": {0: defaultdict(float)}, "rack": {}, "shard": {}}
    for leaf in tree:
        if leaf.weight > 0:
            weights["region"][0][leaf.region] += leaf.weight
            weights["rack"].setdefault(leaf.region, defaultdict(float))[leaf.rack] += leaf.weight
            weights["shard"].setdefault(leaf.rack, defaultdict(float))[leaf.shard] += leaf.weight
    node: Column = F.lit(0)
    for level, children in weights.items():
        choices = F.create_map(*(
            part
            for parent, nodes in children.items()
            for part in (
                F.lit(parent),
                F.array(*(F.struct(F.lit(n).alias("node"), F.lit(float(w)).alias("weight")) for n, w in nodes.items())),
            )
        ))
        node = _winner(key, level, F.element_at(choices, node))
    return node


def number_slots(placed: DataFrame, key: str, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Add ``slot``: the position of each row in its shard, without gaps from 0.

    Each shard is numbered in hash buckets of ``key``. Their sizes come from a
    first pass that reads nothing but the key; there are ``SLOT_BUCKETS`` per
    shard at most, whatever the number of rows.
    """
    bucketed = placed.withColumn("_bucket", F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(SLOT_BUCKETS)))
    before = Window.partitionBy(shard).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        bucketed.groupBy(shard, "_bucket")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(shard, "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    )
    position = F.row_number().over(Window.partitionBy(shard, "_bucket").orderBy(key)) - F.lit(1)
    return (
        bucketed.withColumn("_position", position)
        .join(offsets, [shard, "_bucket"])
        .withColumn(slot, F.col("_offset") + F.col("_position"))
        .drop("_bucket", "_position", "_offset")
    )


def shard_documents(docs: DataFrame, tree: list[Leaf]) -> DataFrame:
    """Place every row of ``docs`` (doc_id, text) and describe its text.

    The result has the text's size in UTF-8 bytes plus one, its checksum, the
    shard and slot, and the shard in a tree with one more shard. NULL texts
    have size 1 and the checksum of no bytes. Rows that repeat a doc_id go to
    the same shard and get slots of their own.
    """
    data = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    placed = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(data) + F.lit(1)).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of("doc_id", tree).alias("shard"),
        shard_of("doc_id", with_new_shard(tree)).alias("grown_shard"),
    )
    return number_slots(placed, "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard"
    )
