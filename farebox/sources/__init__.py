"""Typed table access, snapshot loading and output folders."""

from farebox.sources.schemas import SCHEMAS, TABLE_NAMES
from farebox.sources.tables import Tables, load_tables, new_output_dir, read_table, storage_root

__all__ = ["SCHEMAS", "TABLE_NAMES", "Tables", "new_output_dir", "read_table", "storage_root"]
