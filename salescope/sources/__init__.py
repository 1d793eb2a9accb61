"""Readers for the report's inputs and loaders for raw landing files."""

from salescope.sources.tables import SCHEMAS, Sources, read_sources, read_table

__all__ = ["SCHEMAS", "Sources", "read_sources", "read_table"]
