"""Loading the clean tables into their declared schema, with a quarantine for rows that break it.

Parents load before their children, so a rejected brand takes its campaigns
with it, and these their records and payments. Each table is written once,
split into two partitions: ``accepted=true`` holds the rows that keep every
key, reference and length, ``accepted=false`` the others, whole, with the
constraints they break in ``broken``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creatorlens.schemas import DECLARED_LENGTHS, FOREIGN_KEYS, PRIMARY_KEYS

LOAD_ORDER = ("brands", "influencers", "campaigns", "campaign_performance", "payments")

# Tables whose repeated keys belong to the version that arrived last.
ARRIVAL_COLUMNS = {"campaign_performance": "ingested_at"}


def _shared_keys(df: DataFrame, key: str, arrival: str | None) -> DataFrame:
    """Keys on two or more rows; ``_kept`` is the arrival time of the one row that may keep the key, if any."""
    # Few keys repeat, so rows are dealt out by key once and grouped only there.
    at = F.col(arrival) if arrival else F.lit(None).cast("timestamp")
    keyed = df.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), at.alias("_at")).repartition("_key")
    if arrival is None:
        counts = keyed.groupBy("_key").agg(F.count(F.lit(1)).alias("_n"))
        return counts.where("_n > 1").select("_key", F.lit(None).cast("timestamp").alias("_kept"))
    moments = keyed.groupBy("_key", "_at").agg(F.count(F.lit(1)).alias("_n"))
    last = moments.groupBy("_key").agg(F.sum("_n").alias("_n"), F.max(F.struct("_at", "_n")).alias("_last"))
    return last.where("_n > 1").select("_key", F.when(F.col("_last._n") == 1, F.col("_last._at")).alias("_kept"))


def _broken(name: str, missing_parents: dict[str, Column], arrival: str | None) -> Column:
    """The names of the constraints that a row breaks."""
    key = PRIMARY_KEYS[name]
    keeps = F.coalesce(F.col(arrival) == F.col("_kept"), F.lit(False)) if arrival else F.lit(False)
    checks = {"primary_key": F.col(key).isNull() | (F.col("_key").isNotNull() & ~keeps)}
    checks |= {f"length_{c}": F.length(c) > n for c, n in DECLARED_LENGTHS[name].items()}
    checks |= {f"foreign_key_{c}": missing for c, missing in missing_parents.items()}
    return F.array_compact(F.array(*[F.when(broken, F.lit(constraint)) for constraint, broken in checks.items()]))


def check_table(name: str, df: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """``df`` with ``broken`` (constraint names) and ``accepted``; ``parents`` holds the accepted parent tables.

    References are looked up first and keys last: each lookup has its own
    shuffle, so that the partition of a campaign with many records can be split.
    """
    checked, missing = df, {}
    for child, column, parent, parent_key in FOREIGN_KEYS:
        if child == name:
            found = f"_{column}_found"
            ids = parents[parent].select(F.col(parent_key).alias(found))
            checked = checked.join(ids, checked[column] == ids[found], "left")
            missing[column] = F.col(column).isNotNull() & F.col(found).isNull()
    arrival = ARRIVAL_COLUMNS.get(name)
    shared = _shared_keys(df, PRIMARY_KEYS[name], arrival)
    checked = checked.join(shared, checked[PRIMARY_KEYS[name]] == shared["_key"], "left")
    return checked.select(*df.columns, _broken(name, missing, arrival).alias("broken")).withColumn("accepted", F.size("broken") == 0)


def load_tables(tables: dict[str, DataFrame], path: str) -> dict[str, DataFrame]:
    """Write every table of ``tables`` under the new folder ``path``; return them as written, with ``broken`` and ``accepted``."""
    loaded: dict[str, DataFrame] = {}
    for name in LOAD_ORDER:
        df = tables[name]
        parents = {parent: accepted_rows(table) for parent, table in loaded.items()}
        check_table(name, df, parents).write.partitionBy("accepted").parquet(f"{path}/{name}")
        schema = T.StructType([*df.schema.fields, T.StructField("broken", T.ArrayType(T.StringType())), T.StructField("accepted", T.BooleanType())])
        loaded[name] = df.sparkSession.read.schema(schema).parquet(f"{path}/{name}")
    return loaded


def accepted_rows(loaded: DataFrame) -> DataFrame:
    """The rows of a loaded table that keep every constraint, in the table's own columns."""
    return loaded.where("accepted").drop("broken", "accepted")


def quarantine_report(loaded: dict[str, DataFrame]) -> DataFrame:
    """(table_name, record_id, constraint_name, rejected_rows) for every constraint that a record's rows break."""
    frames = [
        df.where("NOT accepted").select(F.lit(name).alias("table_name"), F.col(PRIMARY_KEYS[name]).alias("record_id"), F.explode("broken").alias("constraint_name"))
        for name, df in loaded.items()
    ]
    return reduce(DataFrame.unionByName, frames).groupBy("table_name", "record_id", "constraint_name").agg(F.count(F.lit(1)).alias("rejected_rows"))
