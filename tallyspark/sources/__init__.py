"""Declared schemas, table readers and writers."""

from tallyspark.sources.tables import SCHEMAS, read_table, read_text_table
from tallyspark.sources.sinks import write_table

__all__ = ["SCHEMAS", "read_table", "read_text_table", "write_table"]
