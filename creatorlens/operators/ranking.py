"""Distributed global ranking and rank quintiles.

A ``row_number`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned on the ranking order (Spark samples the
boundaries), sorted inside each partition, and tagged with their partition
and position. After a reliable checkpoint fixes those tags, a count per
partition gives each partition's offset; that table has one row per
partition, so broadcasting it is bounded by the partition count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.session import storage_root


def global_rank(df: DataFrame, order: list[Column], name: str = "rank", num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``, plus ``_n``, the row count.

    ``order`` must be a total order (end it with a unique key) so that the
    ranks do not depend on partitioning.
    """
    spark = df.sparkSession
    storage_root(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part",
        "_first",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        F.sum("_size").over(Window.partitionBy()).alias("_n"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + (F.col("_pos") - F.col("_first")) + F.lit(1))
        .drop("_part", "_pos", "_first", "_offset")
    )


def quintile_score(rank: str | Column, n: str | Column) -> Column:
    """Cut ranks 1..n into five bins at their interpolated quintiles.

    score = max(1, floor((5 (rank - 1) + n - 2) / (n - 1))) for n >= 2, and 1
    when n is 1. Unlike ``ntile(5)``, bins follow the quantile edges, so for
    n = 7 the scores are 1 1 2 3 4 5 5.
    """
    rank = F.col(rank) if isinstance(rank, str) else rank
    n = F.col(n) if isinstance(n, str) else n
    raw = F.call_function("div", F.lit(5) * (rank - 1) + n - 2, n - 1)
    return F.when(n >= 2, F.greatest(F.lit(1), raw)).otherwise(F.lit(1)).cast("int")
