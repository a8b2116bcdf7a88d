"""Table stores and file sources."""

from tidewater.sources.tables import (
    CatalogTables,
    JdbcTables,
    ParquetTables,
    TableExists,
    TableNotFound,
    Tables,
)
from tidewater.sources.lines import read_lines

__all__ = [
    "CatalogTables",
    "JdbcTables",
    "ParquetTables",
    "TableExists",
    "TableNotFound",
    "Tables",
    "read_lines",
]
