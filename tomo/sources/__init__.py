"""Sources and sinks: raw files, request tables, the versioned store and JDBC."""

from tomo.sources.raw import (
    RawTables,
    TextTables,
    malformed_lines,
    read_feed_files,
    read_raw_table,
    read_request_table,
    read_staging,
)
from tomo.sources.store import TableStore, register_views

__all__ = [
    "RawTables",
    "TableStore",
    "TextTables",
    "malformed_lines",
    "read_feed_files",
    "read_raw_table",
    "read_request_table",
    "read_staging",
    "register_views",
]
