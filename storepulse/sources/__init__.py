"""Raw table schemas and readers."""

from .schemas import SCHEMAS
from .tables import RetailTables, load_tables, read_table

__all__ = ["SCHEMAS", "RetailTables", "load_tables", "read_table"]
