"""Writers for tables, exports and JSON documents."""

from saleswright.sinks.parquet import (
    append_table,
    partitioned_export,
    read_or_empty,
    table_fingerprint,
    table_fingerprints,
    write_table,
)
from saleswright.sinks.json import replace_json_documents, write_json_documents

__all__ = [
    "append_table",
    "read_or_empty",
    "table_fingerprint",
    "table_fingerprints",
    "write_table",
    "replace_json_documents",
    "write_json_documents",
]
