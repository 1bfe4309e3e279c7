"""Stream jobs: final state equals the batch result, and restarts neither lose nor repeat rows."""

import datetime as dt

from pyspark.sql import functions as F

from conftest import as_bag
from shelfwise.operators.log import inventory_log
from shelfwise.operators.sales import daily_store_sales
from shelfwise.schema import FEED_SCHEMA
from shelfwise.session import scratch_path
from shelfwise.streaming import feed_stream as fs
from shelfwise.streaming.versioned import VersionedTable
from test_plans import plan


def write_days(spark, feed, out, days):
    sel = feed.where(F.to_date("loaded_at").isin(days))
    for day in days:
        sel.where(F.to_date("loaded_at") == F.lit(day)).coalesce(1).write.mode("append").parquet(f"{out}/{day.isoformat()}")


def arrival_days(feed):
    return sorted(r.d for r in feed.select(F.to_date("loaded_at").alias("d")).distinct().collect())


def test_versioned_table_replay_is_idempotent(spark):
    t = VersionedTable(scratch_path(spark, "vt"), ["k"], ["v"])
    batch = spark.createDataFrame([(1, 5, "a"), (2, 1, "b")], "k int, v int, x string")
    t.write_batch(batch, 0)
    t.write_batch(batch, 0)
    t.write_batch(spark.createDataFrame([(1, 3, "old"), (2, 9, "new")], "k int, v int, x string"), 1)
    assert sorted(tuple(r) for r in t.current(spark).collect()) == [(1, 5, "a"), (2, 9, "new")]


def test_stream_restart_matches_batch(spark, data_dir):
    feed = spark.read.parquet(f"{data_dir}/sf0.001/inventory_feed.parquet").where(F.col("log_date") < dt.date(2022, 3, 1))
    days = arrival_days(feed)
    src = scratch_path(spark, "arrivals")
    root = scratch_path(spark, "daily")
    half = len(days) // 2
    write_days(spark, feed, src, days[:half])
    fs.daily_store_sales(fs.read_feed_stream(spark, f"{src}/*", 5), root)
    write_days(spark, feed, src, days[half:])
    table = fs.daily_store_sales(fs.read_feed_stream(spark, f"{src}/*", 5), root)
    got = as_bag(fs.current_daily_store_sales(spark, table).collect())
    assert got == as_bag(daily_store_sales(inventory_log(feed)).collect())

    upsert_root = scratch_path(spark, "upsert")
    records = fs.upsert(fs.read_feed_stream(spark, f"{src}/*", 7), upsert_root)
    from shelfwise.operators.log import latest_versions, all_present
    from shelfwise.schema import FEED_COLUMNS

    want = latest_versions(feed.where(all_present(["log_date", "region", "category"]))).select(*FEED_COLUMNS, "loaded_at")
    assert as_bag(fs.current_records(spark, records).collect()) == as_bag(want.collect())


def test_stream_that_starts_without_a_valid_row(spark, data_dir):
    feed = spark.read.parquet(f"{data_dir}/sf0.001/inventory_feed.parquet").where(F.col("log_date") == dt.date(2022, 1, 3))
    src, root = scratch_path(spark, "arrivals"), scratch_path(spark, "daily")
    feed.withColumn("region", F.lit(None).cast("string")).coalesce(1).write.parquet(f"{src}/1")
    table = fs.daily_store_sales(fs.read_feed_stream(spark, f"{src}/*"), root)
    assert fs.current_daily_store_sales(spark, table).count() == 0
    feed.coalesce(1).write.parquet(f"{src}/2")
    table = fs.daily_store_sales(fs.read_feed_stream(spark, f"{src}/*"), root)
    assert as_bag(fs.current_daily_store_sales(spark, table).collect()) == as_bag(daily_store_sales(inventory_log(feed)).collect())


def test_totals_follow_late_rows_and_corrections_of_any_age(spark):
    def row(day, units, arrived, store="S1", region="North"):
        return (day and dt.date.fromisoformat(day), store, "P1", "Toys", region, 5, units, 0, *[None] * 3, "Sunny", False, None, "Winter", dt.datetime.fromisoformat(arrived), "f")

    first = [row("2022-01-01", 1, "2022-01-02"), row("2022-01-01", 2, "2022-01-02", "S2"), row("2023-06-01", 3, "2023-06-02"), row("2023-06-01", 3, "2023-06-02")]
    unusable = [row(None, 9, "2023-06-03"), row("2023-06-02", 9, "2023-06-03", region=None)]
    late = [row("2022-01-01", 7, "2023-06-04"), row("1999-12-31", 4, "2023-06-04"), row("2023-06-03", None, "2023-06-04")]
    old_version = [row("2022-01-01", 8, "2022-01-01"), row("2023-06-01", 5, "2023-06-05", region="South")]
    src, root = scratch_path(spark, "arrivals"), scratch_path(spark, "daily")
    for n, rows in enumerate([first, unusable, late, old_version]):
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(f"{src}/{n}")
        table = fs.daily_store_sales(fs.read_feed_stream(spark, f"{src}/*"), root)
    assert {tuple(r) for r in fs.current_daily_store_sales(spark, table).collect()} == {
        ("S1", dt.date(1999, 12, 31), 4, 1),
        ("S1", dt.date(2022, 1, 1), 7, 1),
        ("S2", dt.date(2022, 1, 1), 2, 1),
        ("S1", dt.date(2023, 6, 1), 8, 2),
        ("S1", dt.date(2023, 6, 3), None, 1),
    }


def test_records_of_other_days_are_not_read(spark):
    table = VersionedTable(scratch_path(spark, "records"), ["store_id", "log_date"], ["v"])
    stored = spark.createDataFrame([("S1", dt.date(2022, 1, day), 1) for day in range(1, 5)], "store_id string, log_date date, v int")
    table.write_batch(stored, 0)
    days = stored.where("day(log_date) in (2, 3)").select("store_id", "log_date")
    current = table.current(spark, days, fs.between_days_of(days))
    assert "GreaterThanOrEqual(log_date,2022-01-02), LessThanOrEqual(log_date,2022-01-03)" in plan(current)
    assert sorted(r.log_date.day for r in current.collect()) == [2, 3]
    assert table.current(spark, days.limit(0), fs.between_days_of(days.limit(0))).count() == 0
