"""Readers and writers for the raw exports, cleaned tables and report files."""

from creatorlens.sources.sinks import export_csv, write_parquet
from creatorlens.sources.tables import (
    INPUT_FORMAT,
    conform_raw,
    folder_version,
    read_jdbc_table,
    read_raw,
    read_raw_csv,
    read_raw_parquet,
    read_raw_tables,
)

__all__ = [
    "INPUT_FORMAT",
    "conform_raw",
    "export_csv",
    "folder_version",
    "read_jdbc_table",
    "read_raw",
    "read_raw_csv",
    "read_raw_parquet",
    "read_raw_tables",
    "write_parquet",
]
