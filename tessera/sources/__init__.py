"""Sources and sinks: parquet tables, text and CSV files, JDBC databases, catalog tables."""

from tessera.sources.catalog import list_namespaces, save_table, table_exists
from tessera.sources.files import (
    parse_csv_column,
    read_csv,
    read_lines,
    write_and_reload,
    write_csv,
    write_lines,
    write_parquet,
)
from tessera.sources.snapshots import SnapshotStore
from tessera.sources.tables import HOTEL_COLUMNS, JOB_COLUMNS, SCHEMAS, load_table
from tessera.sources.workspace import checkpoint_root, job_dir

__all__ = [
    "HOTEL_COLUMNS", "JOB_COLUMNS", "SCHEMAS", "SnapshotStore", "checkpoint_root",
    "job_dir", "list_namespaces", "load_table", "parse_csv_column",
    "read_csv", "read_lines", "save_table", "table_exists",
    "write_and_reload", "write_csv", "write_lines", "write_parquet",
]
