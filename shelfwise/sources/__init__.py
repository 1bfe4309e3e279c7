"""Readers for the feed, the stored tables and delivered CSV files."""

from shelfwise.sources.tables import read_feed, read_table

__all__ = ["read_feed", "read_table"]
