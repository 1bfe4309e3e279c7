"""Incremental processing of the feed read as a stream of delivery files."""
