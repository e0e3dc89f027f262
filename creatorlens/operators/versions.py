"""Keeping the latest version of re-sent records."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def latest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_col``.

    The winner is the maximum of (order_col, every other column) as one
    struct, so ties on ``order_col`` resolve the same way on every run and in
    any split of the input. ``max`` is partially aggregated before the
    shuffle, so a key sent many times costs one value per task.
    """
    others = [c for c in df.columns if c not in (key, order_col)]
    best = df.groupBy(key).agg(F.max(F.struct(order_col, *others)).alias("_latest"))
    return best.select(key, *[F.col(f"_latest.{c}").alias(c) for c in [order_col, *others]]).select(*df.columns)


def upsert_latest(current: DataFrame, incoming: DataFrame, key: str, order_col: str) -> DataFrame:
    """Merge ``incoming`` into ``current``: a stored row is replaced only by a later version of its key.

    Idempotent and order-free: applying the same batch twice, or batches in
    any order, gives the same table.
    """
    return latest_per_key(current.unionByName(incoming), key, order_col)


def write_new_version(
    spark: SparkSession, incoming: DataFrame, key: str, order_col: str, out_path: str, current_path: str | None = None
) -> DataFrame:
    """Upsert ``incoming`` into the stored table at ``current_path`` and write the result to ``out_path``.

    Each version is a new folder, so readers of the previous version are never
    disturbed and a failed write leaves the current version intact. With no
    ``current_path`` the incoming rows start the table.
    """
    merged = latest_per_key(incoming, key, order_col)
    if current_path is not None:
        merged = upsert_latest(spark.read.parquet(current_path), incoming, key, order_col)
    merged.write.parquet(out_path)
    return spark.read.parquet(out_path)


class VersionedTable:
    """A stored table with one row per key, updated by merging in later versions of its rows.

    Rows lie in buckets by the hash of their key. An update rewrites only the
    buckets in which it changes a row, into new folders, and then writes a new
    list of the folders that make up the table. Readers of the former list are
    not disturbed, and an update that fails leaves the table as it was. Only
    one update may run at a time.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str, order_col: str, buckets: int = 64):
        self.spark, self.path, self.schema, self.key, self.order_col, self.buckets = spark, path.rstrip("/"), schema, key, order_col, buckets
        # So that there is a list to read, if one of no folders.
        self._listed([]).write.mode("append").parquet(f"{self.path}/lists/number=0")

    def _listed(self, folders: list[tuple[int, str]]) -> DataFrame:
        return self.spark.createDataFrame(folders, "bucket int, folder string").coalesce(1)

    def _current(self) -> tuple[int, dict[int, str]]:
        """The number of the last list, and the folder of every bucket that has rows."""
        lists = self.spark.read.schema("bucket int, folder string, number int").parquet(f"{self.path}/lists")
        last = lists.agg(F.max("number")).first()[0] or 0
        return last, {row.bucket: row.folder for row in lists.where(F.col("number") == last).collect()}

    def _read(self, folders: dict[int, str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(f"{self.path}/{folder}/bucket={bucket}" for bucket, folder in sorted(folders.items())))

    def read(self) -> DataFrame:
        """The current rows."""
        return self._read(self._current()[1])

    def merge(self, incoming: DataFrame) -> list[int]:
        """Take in rows; a stored one is replaced only by a later version of its key. Returns the buckets rewritten."""
        last, folders = self._current()
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        latest = latest_per_key(incoming.select(self.schema.fieldNames()), self.key, self.order_col)
        stored = self.read().select(F.col(self.key).alias("_key"), F.col(self.order_col).alias("_order"))
        later = F.col("_key").isNull() | (F.col(self.order_col) > F.col("_order"))
        news = latest.join(stored, F.col(self.key) == F.col("_key"), "left").where(later)
        # At most one number for each bucket.
        changed = sorted(row[0] for row in news.select(bucket).distinct().collect())
        if not changed:
            return []
        old = self._read({number: folder for number, folder in folders.items() if number in changed})
        merged = upsert_latest(old, news.select(self.schema.fieldNames()), self.key, self.order_col)
        folder = f"rows-{uuid.uuid4().hex}"
        merged.withColumn("bucket", bucket).repartition("bucket").write.partitionBy("bucket").parquet(f"{self.path}/{folder}")
        folders |= dict.fromkeys(changed, folder)
        self._listed(sorted(folders.items())).write.parquet(f"{self.path}/lists/number={last + 1}")
        return changed
