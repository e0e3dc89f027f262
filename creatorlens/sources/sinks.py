"""Writers for cleaned tables and report exports."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> str:
    """Write a typed table as Parquet and return its path.

    Written tables are read many times and wide; zstd stores them in about a
    quarter less space than Spark's default.
    """
    writer = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def export_csv(df: DataFrame, path: str, mode: str = "errorifexists", rows_per_file: int = 0) -> str:
    """Write a headed CSV export (one folder of part files) and return its path.

    Dates are written as yyyy-MM-dd and timestamps in ISO form, and text keeps
    its leading and trailing spaces, so the export reads back with the same
    values (a NULL is an empty field, an empty text a quoted empty field).
    Quotation marks inside text are doubled, as spreadsheets and databases
    expect, and fields with line breaks are quoted. ``rows_per_file`` limits
    the length of each part file (0: no limit); a file whose fields may hold
    line breaks is read by a single task.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("maxRecordsPerFile", rows_per_file)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )
    return path
