"""Stock reports over the inventory log: snapshots, understocking, velocity.

Every function takes the inventory log (``shelfwise.operators.log.inventory_log``)
and returns a lazy DataFrame.  Aggregates, per pair or per store or product,
combine partially before their shuffle, so a store holding a large share of
rows costs one partial-aggregate row per task, not a hot partition.  The
per-pair windows shuffle the de-duplicated log by ``(store_id, product_id)``;
a pair holds one row per daily record, so its history is bounded by the
calendar however skewed the stores or the copies are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.exact import mean, ratio, velocity_class
from shelfwise.schema import PAIR
from shelfwise.functions.sqltext import LOG_SQL, exact_mean_sql, exact_ratio_sql


def understocked(inventory="inventory_level", demand="demand_forecast"):
    """1 when stock is strictly below forecast, 0 when not, null if either is missing."""
    inv, dem = F.col(inventory), F.col(demand)
    return F.when(inv < dem, 1).when(inv.isNotNull() & dem.isNotNull(), 0)


def on_latest_date(rows: DataFrame) -> DataFrame:
    """The rows of the most recent date.

    On the feed this comes before old versions are removed, so only one date's
    records are compared, not the whole history.
    """
    latest = rows.agg(F.max("log_date").alias("last_updated"))
    # A single-row aggregate: the broadcast is bounded by construction.
    return rows.join(F.broadcast(latest), F.col("log_date") == F.col("last_updated")).drop("last_updated")


def latest_snapshot(log: DataFrame) -> DataFrame:
    """Stock and forecast of every row logged on the log's most recent date."""
    return snapshot(on_latest_date(log))


def snapshot(log: DataFrame) -> DataFrame:
    """Stock and forecast of every row of a log."""
    return log.select(
        "store_id",
        "product_id",
        F.col("log_date").alias("last_updated"),
        F.col("inventory_level").alias("inventory"),
        F.col("demand_forecast").alias("demand"),
    ).orderBy(*PAIR)


def understock_events(log: DataFrame) -> DataFrame:
    """Rows with stock strictly below forecast; the gap is stock minus forecast."""
    return (
        log.where(F.col("inventory_level") < F.col("demand_forecast"))
        .select(
            "log_date",
            "store_id",
            "product_id",
            F.col("inventory_level").alias("inventory"),
            F.col("demand_forecast").alias("demand"),
            (F.col("inventory_level").cast("decimal(18,4)") - F.col("demand_forecast")).cast("decimal(18,4)").alias("inventory_gap"),
        )
    )


def understock_rate_unsorted(log: DataFrame) -> DataFrame:
    flags = understocked()
    return log.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("total_days"),
        F.sum(flags).cast("bigint").alias("understock_days"),
    ).withColumn("understock_pct", ratio(F.col("understock_days") * 100, "total_days"))


def understock_rate(log: DataFrame) -> DataFrame:
    """Per pair: logged rows, understocked rows and their share in percent."""
    return understock_rate_unsorted(log).orderBy(F.col("understock_pct").desc_nulls_first(), *PAIR)


def product_velocity(log: DataFrame, fast: int = 100, medium: int = 90) -> DataFrame:
    """Mean units sold per logged row per product over all stores, classed."""
    return (
        log.groupBy("product_id")
        .agg(mean("units_sold").alias("avg_units_sold_per_day"))
        .withColumn("movement_category", velocity_class("avg_units_sold_per_day", fast, medium))
        .orderBy(F.col("avg_units_sold_per_day").desc_nulls_first(), "product_id")
    )


def store_product_velocity_unsorted(log: DataFrame, fast: int = 100, medium: int = 90) -> DataFrame:
    return (
        log.groupBy(*PAIR)
        .agg(mean("units_sold").alias("avg_units_sold_per_day"))
        .withColumn("movement_category", velocity_class("avg_units_sold_per_day", fast, medium))
    )


def store_product_velocity(log: DataFrame, fast: int = 100, medium: int = 90) -> DataFrame:
    """Mean units sold per logged row per store and product, classed."""
    return store_product_velocity_unsorted(log, fast, medium).orderBy(
        "store_id", F.col("avg_units_sold_per_day").desc_nulls_first(), "product_id"
    )


def stock_history(log: DataFrame) -> DataFrame:
    """Day-by-day sales, stock and orders, by pair and newest first."""
    return log.select(
        "log_date",
        "store_id",
        "product_id",
        "units_sold",
        F.col("inventory_level").alias("inventory"),
        F.col("units_ordered").alias("units_ord"),
    ).orderBy("store_id", "product_id", F.col("log_date").desc())


def stockout_days(log: DataFrame) -> DataFrame:
    """Per pair and month: logged dates, dates with zero stock, and their share."""
    month = F.trunc("log_date", "month")
    per_day = log.groupBy(*PAIR, "log_date").agg(
        F.max(F.when(F.col("inventory_level") == 0, 1).otherwise(0)).alias("out")
    )
    return (
        per_day.groupBy(*PAIR, month.alias("month"))
        .agg(F.count(F.lit(1)).alias("logged_dates"), F.sum("out").cast("bigint").alias("stockout_dates"))
        .withColumn("stockout_pct", ratio(F.col("stockout_dates") * 100, "logged_dates"))
    )


def logging_gaps(log: DataFrame) -> DataFrame:
    """Per pair: first and last logged date, logged dates and missing dates between."""
    per_day = log.select(*PAIR, "log_date").distinct()
    return (
        per_day.groupBy(*PAIR)
        .agg(
            F.min("log_date").alias("first_date"),
            F.max("log_date").alias("last_date"),
            F.count(F.lit(1)).alias("logged_days"),
        )
        .withColumn(
            "missing_days",
            (F.datediff("last_date", "first_date") + 1 - F.col("logged_days")).cast("bigint"),
        )
    )


def understock_streaks(log: DataFrame) -> DataFrame:
    """Longest run of consecutive understocked calendar dates per pair.

    Gaps and islands: understocked dates minus their rank within the pair is
    constant along a run of consecutive dates.
    """
    dates = (
        log.where(F.col("inventory_level") < F.col("demand_forecast"))
        .select(*PAIR, "log_date")
        .distinct()
    )
    rank = F.row_number().over(Window.partitionBy(*PAIR).orderBy("log_date"))
    islands = dates.withColumn("_island", F.date_sub("log_date", rank))
    runs = islands.groupBy(*PAIR, "_island").agg(
        F.count(F.lit(1)).cast("int").alias("length"), F.min("log_date").alias("start")
    )
    # Longest run first; among equally long runs the earliest start.
    best = F.max(F.struct(F.col("length"), (-F.unix_date("start")).alias("neg_start")))
    return runs.groupBy(*PAIR).agg(best.alias("best"), F.sum("length").cast("bigint").alias("understocked_dates")).select(
        *PAIR,
        F.col("best.length").alias("longest_streak_days"),
        F.date_from_unix_date(-F.col("best.neg_start")).alias("streak_start"),
        "understocked_dates",
    )


# Plain-SQL statements of what the stock reports return (see shelfwise.functions.sqltext).

def days_of_cover(log: DataFrame) -> DataFrame:
    """How many days each pair's latest stock lasts at its average daily sales.

    Per store and product: ``last_date`` is its latest logged date and
    ``stock_on_hand`` the stock logged that day (summed if the pair was logged
    under more than one region or category).  ``avg_daily_units`` is units sold
    per distinct logged date, exact to two places, as in the per-day sales
    reports.  ``days_of_cover`` is ``stock_on_hand / avg_daily_units`` from the
    exact average, to two places; null when the pair sold nothing (or less).

    Both steps are aggregations: per pair and date (at most a few rows per
    pair and day), then per pair, each combined partially before its shuffle.
    """
    daily = log.groupBy(*PAIR, "log_date").agg(
        F.sum("inventory_level").alias("stock"), F.sum("units_sold").alias("units")
    )
    pairs = daily.groupBy(*PAIR).agg(
        F.max("log_date").alias("last_date"),
        F.max_by("stock", "log_date").alias("stock_on_hand"),
        F.sum("units").alias("_units"),
        F.count(F.lit(1)).alias("_days"),
    )
    return pairs.select(
        *PAIR,
        "last_date",
        "stock_on_hand",
        ratio(F.col("_units"), F.col("_days")).alias("avg_daily_units"),
        F.when(F.col("_units") > 0, ratio(F.col("stock_on_hand") * F.col("_days"), F.col("_units"))).alias("days_of_cover"),
    )


_FLAG_SQL = "CASE WHEN inventory_level < demand_forecast THEN 1 WHEN inventory_level IS NOT NULL AND demand_forecast IS NOT NULL THEN 0 END"

LATEST_SNAPSHOT_SQL = f"""
WITH {LOG_SQL}
SELECT store_id, product_id, log_date AS last_updated, inventory_level AS inventory, demand_forecast AS demand
FROM log WHERE log_date = (SELECT max(log_date) FROM log) ORDER BY store_id, product_id"""

UNDERSTOCK_EVENTS_SQL = f"""
WITH {LOG_SQL}
SELECT log_date, store_id, product_id, inventory_level AS inventory, demand_forecast AS demand,
       CAST(inventory_level - demand_forecast AS DECIMAL(18,4)) AS inventory_gap
FROM log WHERE inventory_level < demand_forecast"""

UNDERSTOCK_RATE_SQL = f"""
WITH {LOG_SQL},
counts AS (SELECT store_id, product_id, count(*) AS total_days, sum({_FLAG_SQL}) AS understock_days FROM log GROUP BY ALL)
SELECT store_id, product_id, CAST(total_days AS BIGINT) AS total_days, CAST(understock_days AS BIGINT) AS understock_days,
       {exact_ratio_sql('100 * understock_days', 'total_days')} AS understock_pct
FROM counts"""

_VELOCITY_CLASS_SQL = """CASE WHEN avg_units_sold_per_day >= 100 THEN 'Fast-Moving'
       WHEN avg_units_sold_per_day >= 90 THEN 'Medium-Moving' ELSE 'Slow-Moving' END"""

PRODUCT_VELOCITY_SQL = f"""
WITH {LOG_SQL},
m AS (SELECT product_id, {exact_mean_sql('units_sold')} AS avg_units_sold_per_day FROM log GROUP BY ALL)
SELECT product_id, avg_units_sold_per_day, {_VELOCITY_CLASS_SQL} AS movement_category FROM m"""

STORE_PRODUCT_VELOCITY_SQL = f"""
WITH {LOG_SQL},
m AS (SELECT store_id, product_id, {exact_mean_sql('units_sold')} AS avg_units_sold_per_day FROM log GROUP BY ALL)
SELECT store_id, product_id, avg_units_sold_per_day, {_VELOCITY_CLASS_SQL} AS movement_category FROM m"""

STOCK_HISTORY_SQL = f"""
WITH {LOG_SQL}
SELECT log_date, store_id, product_id, units_sold, inventory_level AS inventory, units_ordered AS units_ord
FROM log ORDER BY store_id, product_id, log_date DESC"""

STOCKOUT_DAYS_SQL = f"""
WITH {LOG_SQL},
c AS (SELECT store_id, product_id, date_trunc('month', log_date)::DATE AS month,
             count(DISTINCT log_date) AS logged_dates,
             count(DISTINCT CASE WHEN inventory_level = 0 THEN log_date END) AS stockout_dates
      FROM log GROUP BY ALL)
SELECT store_id, product_id, month, CAST(logged_dates AS BIGINT) AS logged_dates, CAST(stockout_dates AS BIGINT) AS stockout_dates,
       {exact_ratio_sql('100 * stockout_dates', 'logged_dates')} AS stockout_pct
FROM c"""

LOGGING_GAPS_SQL = f"""
WITH {LOG_SQL}
SELECT store_id, product_id, min(log_date) AS first_date, max(log_date) AS last_date,
       CAST(count(DISTINCT log_date) AS BIGINT) AS logged_days,
       CAST(date_diff('day', min(log_date), max(log_date)) + 1 - count(DISTINCT log_date) AS BIGINT) AS missing_days
FROM log GROUP BY store_id, product_id"""

UNDERSTOCK_STREAKS_SQL = f"""
WITH {LOG_SQL},
d AS (SELECT DISTINCT store_id, product_id, log_date FROM log WHERE inventory_level < demand_forecast),
i AS (SELECT *, log_date - CAST(row_number() OVER (PARTITION BY store_id, product_id ORDER BY log_date) AS INTEGER) AS island FROM d),
r AS (SELECT store_id, product_id, island, count(*) AS len, min(log_date) AS start FROM i GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY store_id, product_id ORDER BY len DESC, start) AS rk,
                  sum(len) OVER (PARTITION BY store_id, product_id) AS total FROM r)
SELECT store_id, product_id, CAST(len AS INTEGER) AS longest_streak_days, start AS streak_start,
       CAST(total AS BIGINT) AS understocked_dates
FROM ranked WHERE rk = 1"""

DAYS_OF_COVER_SQL = f"""
WITH {LOG_SQL},
d AS (SELECT store_id, product_id, log_date, sum(inventory_level) AS stock, sum(units_sold) AS units
      FROM log GROUP BY store_id, product_id, log_date),
p AS (SELECT store_id, product_id, max(log_date) AS last_date, arg_max(stock, log_date) AS stock_on_hand,
             sum(units) AS units, count(*) AS days
      FROM d GROUP BY store_id, product_id)
SELECT store_id, product_id, last_date, CAST(stock_on_hand AS BIGINT) AS stock_on_hand,
       {exact_ratio_sql('units', 'days')} AS avg_daily_units,
       CASE WHEN units > 0 THEN {exact_ratio_sql('stock_on_hand * days', 'units')} END AS days_of_cover
FROM p"""
