"""Hands the daily records that are new or changed to a downstream system, instead of the whole log.

Changes are written first and the sync point after them.  A run that is stopped in between leaves the old sync point, so the
next one hands over the same changes and more, in a folder of its own; a reader takes only folders that a sync point names.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.sqltext import LOG_SQL
from shelfwise.operators.log import all_present, latest_versions
from shelfwise.plans import io
from shelfwise.schema import FEED_COLUMNS, LOG_REQUIRED, RECORD_KEY
from shelfwise.session import scratch_path
from shelfwise.sources import read_feed

POINTS = "synced_until timestamp, changes string"
FIRST_SYNC = dt.datetime(2023, 12, 1, tzinfo=dt.timezone.utc)


def log_changes(feed: DataFrame, since: dt.datetime) -> DataFrame:
    """The log's records that arrived after `since` and are new ('insert') or differ from what was there ('update').

    Only records with a later arrival can have changed, so the older feed is first cut down to those; Spark broadcasts their
    keys if there are few.  A record that was sent again with equal values is no change.
    """
    rows = feed.where(all_present(LOG_REQUIRED)).select(*FEED_COLUMNS, "loaded_at")
    recent = rows.where(F.col("loaded_at") > F.lit(since))
    older = rows.where(F.col("loaded_at") <= F.lit(since)).join(recent.select(*RECORD_KEY).distinct(), RECORD_KEY, "left_semi")
    values = [c for c in FEED_COLUMNS if c not in RECORD_KEY]
    before = latest_versions(older).select(*RECORD_KEY, F.struct(*values).alias("before"))
    both = latest_versions(recent).join(before, RECORD_KEY, "left")
    change = F.when(F.col("before").isNull(), "insert").when(~F.struct(*values).eqNullSafe(F.col("before")), "update")
    return both.select(change.alias("change"), *FEED_COLUMNS).where("change is not null")


def last_sync(spark: SparkSession, out: str) -> dt.datetime | None:
    """Up to which arrival the changes in `out` have been handed over; none before the first sync."""
    return spark.read.schema(POINTS).parquet(f"{out}/points").agg(F.max("synced_until")).first()[0]


def sync_changes(feed: DataFrame, out: str, since: dt.datetime) -> str:
    """Write what has changed after `since` to a new folder in `out`, then store the sync point; return the folder."""
    spark, path = feed.sparkSession, f"{out}/changes-{uuid.uuid4().hex}"
    # Rows that arrive while this runs are left for the next sync.
    latest = feed.agg(F.unix_micros(F.max("loaded_at"))).first()[0]
    until = F.greatest(F.timestamp_micros(F.lit(latest).cast("long")), F.lit(since))
    io.save_table(log_changes(feed.where(F.col("loaded_at") <= until), since), path)
    spark.range(1).select(until.alias("synced_until"), F.lit(path).alias("changes")).write.mode("append").parquet(f"{out}/points")
    return path


def log_changes_since_sync(spark: SparkSession, folder: str) -> DataFrame:
    """The records that are new or changed since the first of December 2023, as written for the downstream system."""
    return io.load_table(spark, sync_changes(read_feed(spark, folder), scratch_path(spark, "sync"), FIRST_SYNC))


LOG_CHANGES_SINCE_SYNC_SQL = f"""
WITH {LOG_SQL},
old AS (
  SELECT * FROM inventory_feed
  WHERE loaded_at <= TIMESTAMPTZ '2023-12-01 00:00:00+00' AND weather_condition IS NOT NULL AND seasonality IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY log_date, store_id, region, product_id, category ORDER BY loaded_at DESC) = 1)
SELECT CASE WHEN old.store_id IS NULL THEN 'insert' ELSE 'update' END, {", ".join(f"log.{c}" for c in FEED_COLUMNS)}
FROM log LEFT JOIN old USING (log_date, store_id, region, product_id, category)
WHERE old.store_id IS NULL OR {" OR ".join(f"log.{c} IS DISTINCT FROM old.{c}" for c in FEED_COLUMNS if c not in RECORD_KEY)}"""
