"""Readers for the feed, the landing zone and the run-history tables."""

from saleswright.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
