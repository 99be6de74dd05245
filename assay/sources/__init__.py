"""Sources and sinks: stored tables, CSV, Parquet, JDBC and cached copies."""

from .cache import cached_source, complete_copies, has_complete_copy
from .files import csv_scan, csv_sink, newest_csv, replace_csv
from .jdbc import jdbc_query_scan, jdbc_table_scan
from .schemas import CODE_TABLE_STEMS, schema_of
from .tables import read_code_tables, read_table, table_path

__all__ = [
    "CODE_TABLE_STEMS",
    "cached_source",
    "complete_copies",
    "csv_scan",
    "csv_sink",
    "has_complete_copy",
    "jdbc_query_scan",
    "jdbc_table_scan",
    "newest_csv",
    "read_code_tables",
    "read_table",
    "replace_csv",
    "schema_of",
    "table_path",
]
