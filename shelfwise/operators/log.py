"""The inventory log: the feed reduced to one current row per daily record.

A feed row enters the log when its date, store, region, product, category,
weather and season are all present.  A daily record is identified by
``(log_date, store_id, region, product_id, category)``; when it was delivered
more than once (exact repeats or later corrections) only the row with the
latest ``loaded_at`` counts.  Strings are compared exactly as stored.

De-duplication is an aggregation per daily record that keeps the values of the
row with the newest ``loaded_at`` (``max_by``).  Spark runs it partially
in every map task before the shuffle, so the copies of one record collapse
where they are read: a record delivered millions of times (even a third of the
feed) costs one row per task in the shuffle, not one giant task.  Downstream
reports then shuffle the de-duplicated log by whatever key they need (per-pair
aggregates again combine partially first).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.schema import LOG_REQUIRED, RECORD_KEY


def all_present(columns) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def latest_versions(rows: DataFrame, key=RECORD_KEY, order_col="loaded_at") -> DataFrame:
    """Keep, per ``key``, the values of the row with the greatest ``order_col``.

    ``order_col`` is one column or a list compared in turn (a null loses to any
    value).  Rows equal in ``key`` and the order columns must be copies, as the
    feed promises; which copy survives then does not matter.

    Each column is its own ``max_by``, so a report that reads three columns
    makes the scan read only those three, and fixed-width columns keep a hash
    aggregate.  The output keeps the input's columns and their order.
    """
    order = F.col(order_col) if isinstance(order_col, str) else F.struct(*order_col)
    newest = [F.max_by(c, order).alias(c) for c in rows.columns if c not in key]
    return rows.groupBy(*key).agg(*newest).select(*rows.columns)


def inventory_log(feed: DataFrame) -> DataFrame:
    """The inventory log of a feed, keeping the feed's column names."""
    return latest_versions(feed.where(all_present(LOG_REQUIRED)))
