"""Surrogate key numbering.

Keys are numbered from a start value in ascending binary order of the natural
key, nulls last, so a rebuild of the same input gives the same keys.  The
numbering is distributed: the values are range-partitioned, each range is
numbered locally, and a per-range offset (one row per partition) is added.
The range assignment is checkpointed first so that it cannot change between
counting and numbering, even if an executor is lost and a task re-runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import ensure_checkpoint_dir


def number_rows(df: DataFrame, order_cols: list[str], key_name: str, start: int = 1) -> DataFrame:
    """Add ``key_name`` = start, start+1, ... in ``order_cols`` order (nulls last).

    ``df`` must not repeat a value of ``order_cols``.  Columns come out as
    ``key_name`` followed by the columns of ``df``.

    Each range partition is sorted and its rows get a local index in the same
    pass (``monotonically_increasing_id`` minus the partition's base); after the
    checkpoint fixes that layout, the key is the local index plus the number of
    rows in all earlier ranges.  No window and no further shuffle is needed.
    """
    ensure_checkpoint_dir(df.sparkSession)
    order = [F.col(c).asc_nulls_last() for c in order_cols]
    part = F.spark_partition_id()
    ranged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_range", part)
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33))
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    # One row per range partition: a proven bound for the broadcast.
    offsets = sizes.select(
        "_range",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    numbered = ranged.join(F.broadcast(offsets), "_range").withColumn(
        key_name, (F.col("_offset") + F.col("_local") + F.lit(start)).cast("bigint")
    )
    return numbered.select(key_name, *df.columns)
