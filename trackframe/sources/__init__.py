"""Readers and writers: Parquet tables, the dataset CSV, media listings."""

from trackframe.sources.tables import Tables, read_table, write_table

__all__ = ["Tables", "read_table", "write_table"]
