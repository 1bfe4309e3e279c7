"""Streaming jobs over the feed, delivered as files in arrival order.

Each job reads the feed folder as a file stream, handles every micro-batch in
``foreachBatch`` with ordinary DataFrame operations, and stores its state in a
``VersionedTable``.  Versions of one daily record are stored as they arrive and
compared when the table is read, so storing a batch shuffles nothing.  The stream
checkpoint and the per-batch partitions make a restart resume where it stopped,
with nothing lost or repeated.

* ``upsert``: the current version of every daily record (latest ``loaded_at``).
* ``latest_stock``: per store, region, product and category, the row of the
  newest business date (a late row for an older date never replaces it).
* ``understock_alerts`` / ``reorder_alerts``: per daily record, whether its
  current version shows stock below forecast (or at or below the reorder
  point); a correction that removes the shortfall removes the alert.
* ``daily_store_sales``: totals per store and day; each batch recomputes the
  store-days it touched from the current records, so late rows and
  corrections replace earlier contributions.  Of the stored records it reads
  the files that reach the touched days, not the whole history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators.log import all_present
from shelfwise.schema import FEED_COLUMNS, FEED_SCHEMA, LOG_REQUIRED
from shelfwise.session import stored
from shelfwise.streaming.versioned import VersionedTable, newest_per_key
from shelfwise.functions.sqltext import LOG_SQL
from shelfwise.operators.sales import DAILY_STORE_SALES_SQL

RECORD = ["log_date", "store_id", "region", "product_id", "category"]
ITEM = ["store_id", "region", "product_id", "category"]


def read_feed_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """The feed folder as a stream, oldest files first, ``files_per_batch`` per micro-batch."""
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def run_stream(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
    """Process everything available now in micro-batches, then stop."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def _log_rows(batch: DataFrame) -> DataFrame:
    return batch.where(all_present(LOG_REQUIRED))


class StreamJob:
    """A stream job writing under ``root``: state tables plus the stream checkpoint."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.checkpoint = f"{self.root}/_checkpoint"

    def table(self, name: str, key: list[str], version: list[str]) -> VersionedTable:
        return VersionedTable(f"{self.root}/{name}", key, version)


def upsert(stream: DataFrame, root: str) -> VersionedTable:
    """Keep the latest version of each daily record; exact repeats change nothing."""
    records = StreamJob(root).table("records", RECORD, ["loaded_at"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.where(all_present(["log_date", "region", "category"])).select(*FEED_COLUMNS, "loaded_at")
        records.write_batch(keyed, batch_id)

    run_stream(stream, handle, StreamJob(root).checkpoint)
    return records


def latest_stock(stream: DataFrame, root: str) -> VersionedTable:
    """Newest-date stock and forecast per store, region, product and category."""
    state = StreamJob(root).table("latest_stock", ITEM, ["last_updated", "loaded_at"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = _log_rows(batch).select(
            *ITEM,
            F.col("log_date").alias("last_updated"),
            F.col("inventory_level").alias("inventory"),
            F.col("demand_forecast").alias("demand"),
            "loaded_at",
        )
        state.write_batch(newest_per_key(rows, ITEM, ["last_updated", "loaded_at"]), batch_id)

    run_stream(stream, handle, StreamJob(root).checkpoint)
    return state


def _alert_job(stream: DataFrame, root: str, flag: Callable[[DataFrame], DataFrame]) -> VersionedTable:
    state = StreamJob(root).table("alerts", RECORD, ["loaded_at"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        state.write_batch(flag(_log_rows(batch)), batch_id)

    run_stream(stream, handle, StreamJob(root).checkpoint)
    return state


def understock_alerts(stream: DataFrame, root: str) -> VersionedTable:
    """Per daily record, its current version's shortfall against the forecast."""

    def flag(rows: DataFrame) -> DataFrame:
        return rows.select(
            *RECORD,
            "loaded_at",
            (F.col("inventory_level") < F.col("demand_forecast")).alias("alert"),
            F.col("inventory_level").alias("inventory"),
            F.col("demand_forecast").alias("demand"),
            (F.col("inventory_level").cast("decimal(18,4)") - F.col("demand_forecast")).cast("decimal(18,4)").alias("inventory_gap"),
        )

    return _alert_job(stream, root, flag)


def reorder_thresholds(targets: DataFrame) -> DataFrame:
    """Per store and product, the least stored non-null reorder point."""
    return (
        targets.where(F.col("reorder_point").isNotNull())
        .groupBy("store_id", "product_id")
        .agg(F.min("reorder_point").cast("decimal(18,0)").alias("reorder_point"))
    )


def reorder_alerts(stream: DataFrame, targets: DataFrame, root: str) -> VersionedTable:
    """Per daily record, whether its current version is at or below the stored reorder point."""
    thresholds = reorder_thresholds(targets)

    def flag(rows: DataFrame) -> DataFrame:
        joined = rows.join(thresholds, ["store_id", "product_id"], "left")
        return joined.select(
            *RECORD,
            "loaded_at",
            F.coalesce(F.col("inventory_level") <= F.col("reorder_point"), F.lit(False)).alias("alert"),
            F.col("inventory_level").alias("inventory"),
            "reorder_point",
        )

    return _alert_job(stream, root, flag)


def between_days_of(days: DataFrame) -> Column:
    """Whether ``log_date`` lies between the first and the last one of ``days``; never, if there are none."""
    first, last = days.agg(F.unix_date(F.min("log_date")), F.unix_date(F.max("log_date"))).first()
    return F.col("log_date").between(F.date_from_unix_date(F.lit(first)), F.date_from_unix_date(F.lit(last)))


def daily_store_sales(stream: DataFrame, root: str) -> VersionedTable:
    """Units sold and log rows per store and day, maintained as records arrive."""
    job = StreamJob(root)
    records = job.table("records", RECORD, ["loaded_at"])
    totals = job.table("daily_store_sales", ["store_id", "log_date"], ["batch_id_seen"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        records.write_batch(_log_rows(batch).select(*RECORD, "units_sold", "loaded_at"), batch_id)
        arrived = records.changes(spark).where(F.col("batch_id") == batch_id)
        # Stored, so that its size is known and the records of other store-days are dropped where they are read.
        touched = stored(arrived.select("store_id", "log_date").distinct(), "touched-days")
        recomputed = records.current(spark, touched, between_days_of(touched)).groupBy("store_id", "log_date").agg(
            F.sum("units_sold").alias("total_units_sold"), F.count(F.lit(1)).alias("log_rows")
        )
        totals.write_batch(recomputed.withColumn("batch_id_seen", F.lit(batch_id).cast("long")), batch_id)

    run_stream(stream, handle, job.checkpoint)
    return totals


# Final tables in the shape readers expect.
def current_records(spark: SparkSession, table: VersionedTable) -> DataFrame:
    return table.current(spark).select(*FEED_COLUMNS, "loaded_at")


def current_latest_stock(spark: SparkSession, table: VersionedTable) -> DataFrame:
    return table.current(spark).select(*ITEM, "last_updated", "inventory", "demand")


def current_understock_alerts(spark: SparkSession, table: VersionedTable) -> DataFrame:
    return table.current(spark).where("alert").select(*RECORD, "inventory", "demand", "inventory_gap")


def current_reorder_alerts(spark: SparkSession, table: VersionedTable) -> DataFrame:
    return table.current(spark).where("alert").select(*RECORD, "inventory", "reorder_point")


def current_daily_store_sales(spark: SparkSession, table: VersionedTable) -> DataFrame:
    return table.current(spark).select("store_id", "log_date", "total_units_sold", "log_rows")


# Plain-SQL statements of the final state of each stream (see shelfwise.functions.sqltext).

FEED_STREAM_UPSERT_SQL = """
SELECT * EXCLUDE (version_rank, source_file) FROM (
  SELECT *, row_number() OVER (PARTITION BY log_date, store_id, region, product_id, category ORDER BY loaded_at DESC) AS version_rank
  FROM inventory_feed WHERE log_date IS NOT NULL AND region IS NOT NULL AND category IS NOT NULL)
WHERE version_rank = 1"""

STREAM_LATEST_STOCK_SQL = f"""
WITH {LOG_SQL}
SELECT store_id, region, product_id, category, log_date AS last_updated, inventory_level AS inventory, demand_forecast AS demand
FROM log QUALIFY row_number() OVER (PARTITION BY store_id, region, product_id, category ORDER BY log_date DESC) = 1"""

STREAM_UNDERSTOCK_ALERTS_SQL = f"""
WITH {LOG_SQL}
SELECT log_date, store_id, region, product_id, category, inventory_level AS inventory, demand_forecast AS demand,
       CAST(inventory_level - demand_forecast AS DECIMAL(18,4)) AS inventory_gap
FROM log WHERE inventory_level < demand_forecast"""

STREAM_DAILY_STORE_SALES_SQL = DAILY_STORE_SALES_SQL

STREAM_REORDER_ALERTS_SQL = f"""
WITH {LOG_SQL},
t AS (SELECT store_id, product_id, CAST(min(reorder_point) AS DECIMAL(18,0)) AS reorder_point
      FROM replenishment_targets WHERE reorder_point IS NOT NULL GROUP BY ALL)
SELECT l.log_date, l.store_id, l.region, l.product_id, l.category, l.inventory_level AS inventory, t.reorder_point
FROM log l JOIN t USING (store_id, product_id)
WHERE l.inventory_level IS NOT NULL AND l.inventory_level <= t.reorder_point"""
