"""Declared schemas and readers for the domain tables."""

from agencyledger.sources.schemas import SCHEMAS
from agencyledger.sources.tables import Tables, read_table, table_path

__all__ = ["SCHEMAS", "Tables", "read_table", "table_path"]
