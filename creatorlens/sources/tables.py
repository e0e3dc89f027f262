"""Readers for the five raw tables: Parquet folders, headed CSV exports and databases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlens.functions import blank_to_null, parse_number
from creatorlens.schemas import RAW_SCHEMAS, RAW_TABLES

# The session setting that names the format of raw tables in a folder: parquet (default) or csv.
INPUT_FORMAT = "creatorlens.input.format"


def conform_raw(df: DataFrame, table: str) -> DataFrame:
    """Select the raw columns of ``table`` in their declared order and types.

    Columns the source does not have are added as NULL, so a partial export
    still cleans; extra columns are dropped.
    """
    present = set(df.columns)
    return df.select(
        [
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in RAW_SCHEMAS[table].fields
        ]
    )


def read_raw_parquet(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<folder>/<table>.parquet`` as a raw table."""
    return conform_raw(spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet"), table)


def read_raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All five raw tables from a folder of Parquet files named after them."""
    return {name: read_raw_parquet(spark, folder, name) for name in RAW_TABLES}


def read_raw_csv(spark: SparkSession, path: str, table: str, multi_line: bool = True) -> DataFrame:
    """Read a headed CSV export, matching columns by their names in the header.

    Text columns keep values such as '12.0' or '2023-02-30' for the cleaning
    step, which parses them under its own rules. In typed columns the missing
    markers, and text that does not parse, become NULL. Quoted fields may hold
    line breaks, so each file is read by a single task; export large tables as
    several files. Where no field has a line break, ``multi_line=False`` lets
    Spark split the files.
    """
    df = spark.read.csv(path, header=True, mode="PERMISSIVE", multiLine=multi_line, escape='"')
    typed = {
        "bigint": lambda c: F.round(parse_number(blank_to_null(c)), 0).try_cast("bigint"),
        "decimal(12,2)": lambda c: F.round(parse_number(blank_to_null(c)), 2).try_cast("decimal(12,2)"),
        "timestamp": lambda c: F.try_to_timestamp(blank_to_null(c)),
    }
    present = [f for f in RAW_SCHEMAS[table].fields if f.name in df.columns]
    return conform_raw(df.select([typed.get(f.dataType.simpleString(), F.col)(f.name).alias(f.name) for f in present]), table)


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a raw table of a folder in the format that the session's ``INPUT_FORMAT`` names."""
    if input_format(spark) == "csv":
        return read_raw_csv(spark, f"{folder.rstrip('/')}/{table}.csv", table)
    return read_raw_parquet(spark, folder, table)


def input_format(spark: SparkSession) -> str:
    return spark.conf.get(INPUT_FORMAT, "parquet")


def folder_version(spark: SparkSession, folder: str) -> tuple:
    """Values that change when any raw file of a folder does. Files are listed, not read."""
    tables = f"{folder.rstrip('/')}/{{{','.join(RAW_TABLES)}}}.{input_format(spark)}"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(tables)
    seen = F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)")
    return input_format(spark), *files.agg(F.count(F.lit(1)), F.sum(seen)).first()


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a whole database table, split into parallel range reads when a partition column is given.

    Credentials come from ``properties`` supplied by the caller; none are stored here.
    """
    options = dict(properties or {})
    if partition_column is not None:
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=options,
        )
    return spark.read.jdbc(url, table, properties=options)
