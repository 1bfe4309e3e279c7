"""Steps that have to stay small in disk, shuffles and files when the feed grows."""

import time

from pyspark.sql import functions as F

from conftest import as_bag
from shelfwise.operators import labels, model
from shelfwise.schema import FEED_SCHEMA
from shelfwise.session import scratch_path
from shelfwise.streaming.versioned import VersionedTable


def made_up_feed(spark, rows=1_000_000):
    own = {
        "log_date": "date_add(date'2023-01-01', cast(id % 300 as int))",
        "store_id": "concat('ST', id % 7)",
        "product_id": "concat('SKU', id % 11)",
        "category": "if(id % 3 = 0, 'Toys', ' toys')",
        "region": "concat('Region ', id % 7 % 2)",
        "weather_condition": "if(id % 2 = 0, 'Sunny', 'Rainy')",
        "seasonality": "if(id % 5 = 0, 'Winter', 'Summer')",
        "loaded_at": "timestamp_micros(1700000000000000 + id)",
        "source_file": "'daily.csv'",
    }
    return spark.range(rows).select(*[F.expr(own.get(f.name, "id % 5")).cast(f.dataType).alias(f.name) for f in FEED_SCHEMA])


def joins(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("BroadcastHashJoin"), plan.count("SortMergeJoin")


def test_small_dimensions_do_not_shuffle_the_feed(spark):
    assert joins(model.fact_inventory_log(made_up_feed(spark))) == (4, 0)


def test_spellings_do_not_gather_the_rows_of_a_label(spark):
    assert joins(labels.conform_labels(made_up_feed(spark))) == (4, 0)


def test_current_rows_of_some_keys_only(spark):
    table = VersionedTable(scratch_path(spark, "some-keys"), ["store", "day"], ["v"])
    table.write_batch(spark.createDataFrame([("a", 1, 5, "x"), ("b", 1, 5, "y"), ("a", 2, 1, None)], "store string, day int, v int, note string"), 0)
    table.write_batch(spark.createDataFrame([("a", 1, 4, "older"), ("a", 2, 1, "same version, later batch")], "store string, day int, v int, note string"), 1)
    only = spark.createDataFrame([("a",)], "store string")
    assert as_bag(table.current(spark, only).collect()) == as_bag([("a", 1, 5, "x"), ("a", 2, 1, "same version, later batch")])
