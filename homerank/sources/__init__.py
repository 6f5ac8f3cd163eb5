"""Readers with explicit schemas, and the snapshot store."""

from homerank.sources.tables import Tables, read_table

__all__ = ["Tables", "read_table"]
