"""Reading tables with their declared types, and publishing new snapshots."""

from labspark.sources.scan import read_table, read_tables, spread, table_path, typed_table_scan
from labspark.sources.sinks import publish, read_published, replace_table

__all__ = [
    "publish",
    "read_published",
    "read_table",
    "read_tables",
    "replace_table",
    "spread",
    "table_path",
    "typed_table_scan",
]
