"""Readers with declared schemas and table sinks."""

from tillroll.sources.schemas import SCHEMAS
from tillroll.sources.tables import read_table, read_tables, stream_table
from tillroll.sources.sinks import (
    append_batch,
    append_changes,
    merge_by_key,
    read_appended,
    read_current,
    read_latest,
    storage_root,
    write_table,
)

__all__ = [
    "SCHEMAS",
    "append_batch",
    "append_changes",
    "merge_by_key",
    "read_appended",
    "read_current",
    "read_latest",
    "read_table",
    "read_tables",
    "storage_root",
    "stream_table",
    "write_table",
]
