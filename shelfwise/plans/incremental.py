"""Incremental model load: new feed batches into existing dimensions and fact.

A load run works through the feed's batches, one per arrival month, in
increasing order.  A month's rows are summed up by their number and hashes; a
month whose sum was loaded before is passed over, so a run loads what is new
whatever its dates, and a month that has grown since is loaded again:

1. Once per run, every natural key of the pending batches that the stored
   dimensions lack gets a new key, ``max existing key + 1, + 2, ...`` in binary
   natural-key order with nulls last; the new rows are appended to the
   dimension tables.  Existing keys are never renumbered.
2. Each batch's log rows are keyed and upserted into the fact: a fact row is
   replaced by a version with a later ``loaded_at``.  What earlier runs stored
   stays: a batch writes only the partition that its month and sum name.
3. After each batch a progress marker is written.  A restarted run skips the
   finished steps and resumes at the first unfinished one, so no row is lost or
   doubled.  Every step writes its own partition with an overwrite, so a step
   interrupted half-way is simply redone.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.keys import number_rows
from shelfwise.operators.log import all_present, latest_versions
from shelfwise.operators.model import DIMENSIONS, swap_keys
from shelfwise.operators.quality import utc_date
from shelfwise.schema import FACT_COLUMNS, LOG_REQUIRED
from shelfwise.streaming.versioned import VersionedTable
from shelfwise.functions.sqltext import LOG_SQL

DIMENSION_TABLES = {"store": "store_keys", "product": "product_keys", "weather_condition": "weather_keys", "season": "season_keys"}
FACT_KEY = ["log_date", "store_key", "product_key"]


PROGRESS_SCHEMA = "step string"


class Batch(NamedTuple):
    """The rows of one arrival month: their bounds in ``loaded_at``, and a lasting number for just these rows."""

    start: dt.datetime
    stop: dt.datetime
    number: int

    def of(self, feed: DataFrame) -> DataFrame:
        """The batch's rows; the bounds are literals, so they reach the Parquet scan."""
        return feed.where((F.col("loaded_at") >= F.lit(self.start)) & (F.col("loaded_at") < F.lit(self.stop)))


def batches_of(feed: DataFrame) -> list[Batch]:
    """The feed's arrival months in order.  Equal rows give equal numbers, so a stopped batch is redone in its place."""
    month = F.trunc(utc_date(F.col("loaded_at")), "month").alias("month")
    content = F.sum(F.xxhash64(*feed.columns).cast("decimal(38,0)")).alias("content")
    summed = feed.groupBy(month).agg(F.count(F.lit(1)).alias("n"), content).withColumn("number", F.xxhash64("month", "n", "content"))
    found = []
    for row in summed.select("month", "number").orderBy("month").collect():
        start = dt.datetime(row.month.year, row.month.month, 1, tzinfo=dt.timezone.utc)
        found.append(Batch(start, (start + dt.timedelta(days=32)).replace(day=1), row.number))
    return found


class ModelLoader:
    """Incremental loads into a model folder holding dimensions, fact and progress."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.progress_path = f"{self.root}/_progress"
        self.fact = VersionedTable(f"{self.root}/inventory_log", FACT_KEY, ["loaded_at"])

    # progress markers
    def _done(self) -> set[str]:
        """The finished steps; none if no progress was ever stored.  Any other failure to read it ends the run."""
        try:
            return {r.step for r in self.spark.read.schema(PROGRESS_SCHEMA).parquet(self.progress_path).distinct().collect()}
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return set()
            raise

    def _mark(self, step: str) -> None:
        self.spark.createDataFrame([(step,)], PROGRESS_SCHEMA).write.mode("append").parquet(self.progress_path)

    # dimensions
    def dimension(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{DIMENSION_TABLES[name]}").drop("run")

    def seed(self, dims: dict[str, DataFrame]) -> None:
        """Store the existing dimensions once (``name -> DataFrame`` with key and natural columns)."""
        if "seed" in self._done():
            return
        for name, df in dims.items():
            df.withColumn("run", F.lit("seed")).write.mode("overwrite").partitionBy("run").parquet(
                f"{self.root}/{DIMENSION_TABLES[name]}"
            )
        self._mark("seed")

    def _extend_dimensions(self, rows: DataFrame) -> None:
        """Append keys for natural keys of ``rows`` that the dimensions lack.

        Idempotent: after a stop, keys already appended are found and not
        numbered again.  Each append is one atomic job into a new partition.
        """
        for name, (source, names, key) in DIMENSIONS.items():
            current = self.dimension(name)
            values = rows.select([F.col(s).alias(n) for s, n in zip(source, names)]).distinct()
            # Set difference compares nulls as equal, as natural keys require.
            missing = values.subtract(current.select(*names))
            if missing.isEmpty():
                continue
            top = current.agg(F.max(key).alias("m")).collect()[0]["m"] or 0
            added = number_rows(missing, names, key, start=top + 1)
            added.withColumn("run", F.lit(uuid.uuid4().hex)).write.mode("append").partitionBy("run").parquet(
                f"{self.root}/{DIMENSION_TABLES[name]}"
            )

    # load
    def load(self, feed: DataFrame, max_batches: int | None = None) -> None:
        """Load the rows of ``feed`` not loaded before, in increasing order of arrival month.

        New natural keys of all pending batches are added first, so keys follow
        binary natural-key order within a run.  ``max_batches`` ends the run
        after that many batches; the next run continues where it ended.
        """
        done = self._done()
        pending = [b for b in batches_of(feed) if f"fact:{b.number}" not in done]
        if not pending:
            return
        self._extend_dimensions(reduce(DataFrame.unionAll, [b.of(feed) for b in pending]) if done - {"seed"} else feed)
        # A natural key that is stored twice has its least key in the fact.
        dims = {name: self.dimension(name).groupBy(*names).agg(F.min(key).alias(key)) for name, (_, names, key) in DIMENSIONS.items()}
        for batch in pending[:max_batches]:
            rows = batch.of(feed).where(all_present(LOG_REQUIRED))
            # Keys first: the newest version per (date, store key, product key) is
            # then a hash aggregate over fixed-width values.
            swapped = swap_keys(
                rows, dims["store"], dims["product"], dims["weather_condition"], dims["season"], keep=("loaded_at",)
            )
            self.fact.write_batch(latest_versions(swapped, FACT_KEY), batch.number)
            self._mark(f"fact:{batch.number}")

    def current_fact(self) -> DataFrame:
        return self.fact.current(self.spark).select(*FACT_COLUMNS)


def incremental_model_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed in arrival-month batches into the stored dimensions; return the fact."""
    from shelfwise.session import scratch_path
    from shelfwise.sources import read_feed, read_table

    loader = ModelLoader(spark, scratch_path(spark, "incremental"))
    loader.seed(
        {
            "store": read_table(spark, folder, "store_keys").select(F.col("store_key").cast("bigint"), "store_id", "region"),
            "product": read_table(spark, folder, "product_keys").select(F.col("product_key").cast("bigint"), "product_id", "category"),
            "weather_condition": read_table(spark, folder, "weather_keys").select(F.col("weather_key").cast("bigint"), "weather_type"),
            "season": read_table(spark, folder, "season_keys").select(F.col("season_key").cast("bigint"), "season_name"),
        }
    )
    loader.load(read_feed(spark, folder))
    return loader.current_fact()


# Plain SQL of the loaded fact: stored keys kept, new natural keys numbered after the largest key.

INCREMENTAL_MODEL_LOAD_SQL = f"""
WITH {LOG_SQL},
new_store AS (SELECT DISTINCT store_id, region FROM inventory_feed EXCEPT SELECT store_id, region FROM store_keys),
store AS (SELECT CAST(store_key AS BIGINT) AS store_key, store_id, region FROM store_keys UNION ALL
          SELECT (SELECT max(store_key) FROM store_keys) + row_number() OVER (ORDER BY store_id NULLS LAST, region NULLS LAST), store_id, region FROM new_store),
new_product AS (SELECT DISTINCT product_id, category FROM inventory_feed EXCEPT SELECT product_id, category FROM product_keys),
product AS (SELECT CAST(product_key AS BIGINT) AS product_key, product_id, category FROM product_keys UNION ALL
            SELECT (SELECT max(product_key) FROM product_keys) + row_number() OVER (ORDER BY product_id NULLS LAST, category NULLS LAST), product_id, category FROM new_product),
new_weather AS (SELECT DISTINCT weather_condition AS weather_type FROM inventory_feed EXCEPT SELECT weather_type FROM weather_keys),
weather AS (SELECT CAST(weather_key AS BIGINT) AS weather_key, weather_type FROM weather_keys UNION ALL
            SELECT (SELECT max(weather_key) FROM weather_keys) + row_number() OVER (ORDER BY weather_type NULLS LAST), weather_type FROM new_weather),
new_season AS (SELECT DISTINCT seasonality AS season_name FROM inventory_feed EXCEPT SELECT season_name FROM season_keys),
season AS (SELECT CAST(season_key AS BIGINT) AS season_key, season_name FROM season_keys UNION ALL
           SELECT (SELECT max(season_key) FROM season_keys) + row_number() OVER (ORDER BY season_name NULLS LAST), season_name FROM new_season)
SELECT l.log_date, s.store_key, p.product_key, l.inventory_level AS inventory, l.units_sold, l.units_ordered AS units_ord,
       l.demand_forecast AS demand, l.price, l.discount, w.weather_key, l.holiday_promotion AS holiday_flag,
       l.competitor_pricing AS competition, se.season_key
FROM log l
JOIN store s ON l.store_id = s.store_id AND l.region = s.region
JOIN product p ON l.product_id = p.product_id AND l.category = p.category
JOIN weather w ON l.weather_condition = w.weather_type
JOIN season se ON l.seasonality = se.season_name"""
