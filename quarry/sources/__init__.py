"""Reading and writing tables."""

from quarry.sources.tables import (
    csv_scan,
    read_table,
    table_scan,
    table_sink,
)

__all__ = ["csv_scan", "read_table", "table_scan", "table_sink"]
