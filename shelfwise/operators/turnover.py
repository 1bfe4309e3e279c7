"""Monthly inventory turnover and days on hand.

Per pair and calendar month: ``T`` = units sold, ``A`` = mean stock to two
places, turnover ``T / A`` and days on hand ``period_days * A / T`` (rounded
``A``, unrounded ratio).  Both are null when ``A`` is zero or null; days on
hand is also null when ``T`` is zero or null.  The ``period_days`` default of
365 over a monthly ratio is kept because the class thresholds are set on that
scale.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.exact import mean, ratio, days_on_hand_class
from shelfwise.schema import PAIR
from shelfwise.functions.sqltext import LOG_SQL, exact_mean_sql, exact_ratio_sql


def _month_start(month) -> dt.date:
    if isinstance(month, str):
        month = dt.date.fromisoformat(month)
    return month.replace(day=1)


def turnover_by_month(log: DataFrame, period_days: int = 365) -> DataFrame:
    """Turnover and days on hand for every pair and month."""
    monthly = log.groupBy(*PAIR, F.trunc("log_date", "month").alias("month")).agg(
        F.sum("units_sold").alias("total_units_sold"),
        mean("inventory_level").alias("avg_inventory"),
    )
    stocked = (F.col("avg_inventory") != 0)
    sold = F.col("total_units_sold") != 0
    return monthly.select(
        *PAIR,
        "month",
        "total_units_sold",
        "avg_inventory",
        F.when(stocked, ratio("total_units_sold", "avg_inventory")).alias("turnover_ratio"),
        F.when(stocked & sold, ratio(F.col("avg_inventory") * period_days, "total_units_sold")).alias("days_on_hand"),
    )


def monthly_turnover(log: DataFrame, month="2022-01-01", period_days: int = 365) -> DataFrame:
    """Turnover and days on hand of one month (``month=None`` keeps all months)."""
    if month is None:
        rows = log
    else:
        start = _month_start(month)
        end = (start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        # A date range on the raw column reaches the Parquet scan as a pushed filter.
        rows = log.where((F.col("log_date") >= F.lit(start)) & (F.col("log_date") < F.lit(end)))
    return turnover_by_month(rows, period_days).orderBy(*PAIR, "month")


def turnover_classes_unsorted(log: DataFrame, fast: int = 18, medium: int = 20, period_days: int = 365) -> DataFrame:
    return turnover_by_month(log, period_days).select(
        *PAIR,
        "month",
        "days_on_hand",
        "turnover_ratio",
        days_on_hand_class("days_on_hand", fast, medium).alias("movement_category"),
    )


def turnover_classes(log: DataFrame, fast: int = 18, medium: int = 20, period_days: int = 365) -> DataFrame:
    """Every pair and month classed fast, medium or slow moving by days on hand."""
    return turnover_classes_unsorted(log, fast, medium, period_days).orderBy("month", *PAIR)


def turnover_extremes(log: DataFrame, n: int = 5, period_days: int = 365) -> DataFrame:
    """Per month, the ``n`` highest and ``n`` lowest turnover ratios; ties by pair.

    ``row_number() <= n`` lets Spark keep a partial top-n per task before the
    shuffle by month, so no month ever moves more than ``n`` rows per task.
    """
    rated = turnover_by_month(log, period_days).where(F.col("turnover_ratio").isNotNull())
    sides = []
    for side, order in (("fastest", F.col("turnover_ratio").desc()), ("slowest", F.col("turnover_ratio").asc())):
        w = Window.partitionBy("month").orderBy(order, "store_id", "product_id")
        sides.append(
            rated.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("month", F.lit(side).alias("side"), F.col("rank").cast("int"), "store_id", "product_id", "turnover_ratio")
        )
    return sides[0].unionByName(sides[1])


# Plain-SQL statements of what the turnover reports return (see shelfwise.functions.sqltext).

_TURNOVER_SQL = """
monthly AS (
  SELECT store_id, product_id, date_trunc('month', log_date)::DATE AS month,
         CAST(sum(units_sold) AS BIGINT) AS total_units_sold, {mean_inv} AS avg_inventory
  FROM log GROUP BY ALL),
turnover AS (
  SELECT *, CASE WHEN avg_inventory <> 0 THEN {turn} END AS turnover_ratio,
            CASE WHEN avg_inventory <> 0 AND total_units_sold <> 0 THEN {doh} END AS days_on_hand
  FROM monthly)""".format(
    mean_inv=exact_mean_sql("inventory_level"),
    turn=exact_ratio_sql("total_units_sold", "avg_inventory"),
    doh=exact_ratio_sql("365 * avg_inventory", "total_units_sold"),
)

MONTHLY_TURNOVER_SQL = f"""
WITH {LOG_SQL}, {_TURNOVER_SQL}
SELECT store_id, product_id, month, total_units_sold, avg_inventory, turnover_ratio, days_on_hand
FROM turnover WHERE month = DATE '2022-01-01'"""

TURNOVER_CLASSES_SQL = f"""
WITH {LOG_SQL}, {_TURNOVER_SQL}
SELECT store_id, product_id, month, days_on_hand, turnover_ratio,
       CASE WHEN days_on_hand < 18 THEN 'Fast-Moving' WHEN days_on_hand BETWEEN 18 AND 20 THEN 'Medium-Moving'
            ELSE 'Slow-Moving' END AS movement_category
FROM turnover"""

TURNOVER_EXTREMES_SQL = f"""
WITH {LOG_SQL}, {_TURNOVER_SQL},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY turnover_ratio DESC, store_id, product_id) AS fast_rank,
            row_number() OVER (PARTITION BY month ORDER BY turnover_ratio ASC, store_id, product_id) AS slow_rank
  FROM turnover WHERE turnover_ratio IS NOT NULL)
SELECT month, 'fastest' AS side, CAST(fast_rank AS INTEGER) AS rank, store_id, product_id, turnover_ratio FROM ranked WHERE fast_rank <= 5
UNION ALL
SELECT month, 'slowest', CAST(slow_rank AS INTEGER), store_id, product_id, turnover_ratio FROM ranked WHERE slow_rank <= 5"""
