"""Reports over the inventory log and the feed."""

from shelfwise.operators.log import inventory_log

__all__ = ["inventory_log"]
