"""Input tables: declared schemas and readers."""

from funnelkit.sources.tables import (
    RAW_TABLES,
    REFERENCE_TABLES,
    SCHEMAS,
    Sources,
    read_sources,
    read_table,
    schema_of,
    table_path,
)

__all__ = [
    "RAW_TABLES", "REFERENCE_TABLES", "SCHEMAS", "Sources", "read_sources", "read_table", "schema_of", "table_path",
]
