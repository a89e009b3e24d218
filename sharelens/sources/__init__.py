"""Readers of the raw tables and of landed CSV files."""

from sharelens.sources.tables import RAW_TABLES, RawTables, read_raw_tables, read_table

__all__ = ["RAW_TABLES", "RawTables", "read_raw_tables", "read_table"]
