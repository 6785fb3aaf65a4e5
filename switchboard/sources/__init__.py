"""Sources and sinks: raw table scans, CSV files, catalog tables and JDBC."""

from switchboard.sources.io import (
    csv_scan, export_csv, export_quoted_csv, jdbc_read, jdbc_write, load_tables,
    materialize, normalize_headers, read_raw, read_raw_tables, table_scan, typed_append,
)

__all__ = [
    "csv_scan", "export_csv", "export_quoted_csv", "jdbc_read", "jdbc_write",
    "load_tables", "materialize", "normalize_headers", "read_raw", "read_raw_tables",
    "table_scan", "typed_append",
]
