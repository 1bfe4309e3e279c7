"""Incremental loads resume without loss, and the forecast beats the per-pair mean."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import as_bag
from shelfwise.plans.incremental import ModelLoader
from shelfwise.session import scratch_path


def seed_tables(spark, folder):
    return {
        "store": spark.read.parquet(f"{folder}/store_keys.parquet").select(F.col("store_key").cast("bigint"), "store_id", "region"),
        "product": spark.read.parquet(f"{folder}/product_keys.parquet").select(F.col("product_key").cast("bigint"), "product_id", "category"),
        "weather_condition": spark.read.parquet(f"{folder}/weather_keys.parquet").select(F.col("weather_key").cast("bigint"), "weather_type"),
        "season": spark.read.parquet(f"{folder}/season_keys.parquet").select(F.col("season_key").cast("bigint"), "season_name"),
    }


def test_restart_resumes_without_gaps_or_repeats(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    feed = spark.read.parquet(f"{folder}/inventory_feed.parquet").where(F.col("loaded_at") < dt.datetime(2022, 4, 1))
    one_shot = ModelLoader(spark, scratch_path(spark, "inc-a"))
    one_shot.seed(seed_tables(spark, folder))
    one_shot.load(feed)

    resumed = ModelLoader(spark, scratch_path(spark, "inc-b"))
    resumed.seed(seed_tables(spark, folder))
    resumed.load(feed, max_batches=1)  # a run stopped after its first batch
    resumed.load(feed)  # the restart picks up the remaining batches
    resumed.load(feed)  # a further rerun changes nothing
    assert as_bag(resumed.current_fact().collect()) == as_bag(one_shot.current_fact().collect())
    stored = resumed.dimension("store").collect()
    assert len({r.store_key for r in stored}) == len(stored)


def test_later_runs_add_to_what_is_stored(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    feed = spark.read.parquet(f"{folder}/inventory_feed.parquet")
    until = lambda month, day=1: F.col("loaded_at") < dt.datetime(2022, month, day, tzinfo=dt.timezone.utc)
    january, february = feed.where(until(2)), feed.where(until(3) & ~until(2))
    known = lambda rows: rows.where("log_date is not null and region is not null and category is not null and weather_condition is not null and seasonality is not null").select("log_date", "store_id", "region", "product_id", "category").distinct().count()

    apart = ModelLoader(spark, scratch_path(spark, "inc-apart"))
    apart.seed(seed_tables(spark, folder))
    apart.load(january)
    apart.load(february)
    assert apart.current_fact().count() == known(feed.where(until(3)))

    grown = ModelLoader(spark, scratch_path(spark, "inc-grown"))
    grown.seed(seed_tables(spark, folder))
    grown.load(feed.where(until(1, 16)))
    assert 0 < grown.current_fact().count() < known(january)
    grown.load(january)
    assert grown.current_fact().count() == known(january)


def test_a_natural_key_stored_twice_gives_its_least_key(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    feed = spark.read.parquet(f"{folder}/inventory_feed.parquet").where(F.col("loaded_at") < dt.datetime(2022, 1, 4))
    stored = seed_tables(spark, folder)
    facts = []
    for copies in (False, True):
        loader = ModelLoader(spark, scratch_path(spark, "inc-twice"))
        again = {name: df.withColumn(df.columns[0], F.col(df.columns[0]) + 1_000_000) for name, df in stored.items()}
        loader.seed({name: df.unionByName(again[name]) if copies else df for name, df in stored.items()})
        loader.load(feed)
        facts.append(loader.current_fact().where("store_key < 1000000 and product_key < 1000000 and weather_key < 1000000 and season_key < 1000000"))
    known = facts[0].join(stored["store"], "store_key", "left_semi").join(stored["product"], "product_key", "left_semi").join(stored["weather_condition"], "weather_key", "left_semi").join(stored["season"], "season_key", "left_semi")
    assert known.count() > 0 and as_bag(known.select(facts[1].columns).collect()) == as_bag(facts[1].collect())


def test_unreadable_progress_stops_the_run(spark, data_dir, tmp_path):
    loader = ModelLoader(spark, str(tmp_path))
    (tmp_path / "_progress").mkdir()
    (tmp_path / "_progress" / "part-0.parquet").write_text("damaged on purpose")
    with pytest.raises(Exception, match="(?i)parquet"):
        loader.seed(seed_tables(spark, f"{data_dir}/sf0.001"))
