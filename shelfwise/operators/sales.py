"""Sales drivers and pricing: calendar, season, promotion, weather and price.

Group keys keep region, category, weather and season text exactly as stored.
"Per day" measures divide by distinct logged dates, so a pair logged under two
regions on one date counts that date once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shelfwise.functions.exact import mean, ratio
from shelfwise.schema import PAIR
from shelfwise.functions.sqltext import LOG_SQL, exact_mean_sql, exact_ratio_sql


def quarterly_category_sales(log: DataFrame) -> DataFrame:
    """Units sold per store, category, calendar year and quarter."""
    return (
        log.groupBy(
            "store_id",
            "category",
            F.year("log_date").cast("int").alias("year"),
            F.quarter("log_date").cast("int").alias("quarter"),
        )
        .agg(F.sum("units_sold").alias("total_units_sold"))
        .orderBy("store_id", "category", "year", "quarter")
    )


def seasonal_category_sales(log: DataFrame) -> DataFrame:
    """Units sold per store, category, supplied season label and calendar year."""
    return (
        log.groupBy(
            "store_id",
            "category",
            F.col("seasonality").alias("season_name"),
            F.year("log_date").cast("int").alias("year"),
        )
        .agg(F.sum("units_sold").alias("total_units_sold"))
        .orderBy("store_id", "category", "year", "season_name")
    )


def sales_vs_demand(log: DataFrame) -> DataFrame:
    """Mean units sold beside mean forecast per (pair, category); category not shown."""
    return (
        log.groupBy(*PAIR, "category")
        .agg(mean("units_sold").alias("avg_units_sold"), mean("demand_forecast").alias("avg_demand"))
        .orderBy(*PAIR, "category")
        .drop("category")
    )


def _per_day(log: DataFrame, by: list[str]) -> DataFrame:
    return log.groupBy(*by).agg(
        ratio(F.sum("units_sold"), F.count_distinct("log_date")).alias("avg_units_sold_per_day")
    )


def promotion_sales(log: DataFrame) -> DataFrame:
    """Units sold per distinct date per pair, category and promotion flag."""
    flagged = log.withColumn("is_promoted", F.col("holiday_promotion"))
    return _per_day(flagged, [*PAIR, "category", "is_promoted"]).orderBy(*PAIR, F.col("is_promoted").asc_nulls_last())


def weather_sales(log: DataFrame) -> DataFrame:
    """Units sold per distinct date per pair, category and weather label."""
    labelled = log.withColumn("weather_type", F.col("weather_condition"))
    return _per_day(labelled, [*PAIR, "category", "weather_type"]).orderBy(*PAIR, "weather_type")


def promotion_uplift(log: DataFrame) -> DataFrame:
    """Extra sales per day on promotion days relative to other days, in percent."""
    per_flag = _per_day(log.withColumn("is_promoted", F.col("holiday_promotion")), [*PAIR, "category", "is_promoted"])
    both = per_flag.where(F.col("is_promoted").isNotNull()).groupBy(*PAIR, "category").agg(
        F.max(F.when(F.col("is_promoted"), F.col("avg_units_sold_per_day"))).alias("promoted_per_day"),
        F.max(F.when(~F.col("is_promoted"), F.col("avg_units_sold_per_day"))).alias("regular_per_day"),
        F.max(F.col("is_promoted").cast("int")).alias("_has_promoted"),
        F.min(F.col("is_promoted").cast("int")).alias("_has_regular"),
    )
    return both.where((F.col("_has_promoted") == 1) & (F.col("_has_regular") == 0)).select(
        *PAIR,
        "category",
        "promoted_per_day",
        "regular_per_day",
        ratio((F.col("promoted_per_day") - F.col("regular_per_day")) * 100, "regular_per_day").alias("uplift_pct"),
    )


def price_position(log: DataFrame) -> DataFrame:
    """Own mean price against competitor mean price per (pair, category).

    The gap and the label use the unrounded means: with sums ``s1, s2`` and
    counts ``n1, n2`` the gap is ``(s1*n2 - s2*n1) / (n1*n2)`` and the label is
    the sign of that numerator.
    """
    sums = log.groupBy(*PAIR, "category").agg(
        F.sum("price").alias("s1"),
        F.count("price").alias("n1"),
        F.sum("competitor_pricing").alias("s2"),
        F.count("competitor_pricing").alias("n2"),
    )
    diff = F.col("s1") * F.col("n2") - F.col("s2") * F.col("n1")
    both = (F.col("n1") > 0) & (F.col("n2") > 0)
    return sums.select(
        *PAIR,
        "category",
        ratio("s1", "n1").alias("your_price"),
        ratio("s2", "n2").alias("competitor_price"),
        F.when(both, ratio(diff, F.col("n1") * F.col("n2"))).alias("price_gap"),
        F.when(both & (diff < 0), F.lit("You are cheaper"))
        .when(both & (diff > 0), F.lit("Competitor is cheaper"))
        .otherwise(F.lit("Same price"))
        .alias("price_position"),
    ).orderBy(*PAIR, "category")


def daily_store_sales(log: DataFrame) -> DataFrame:
    """Units sold and logged rows per store per day."""
    return log.groupBy("store_id", "log_date").agg(
        F.sum("units_sold").alias("total_units_sold"), F.count(F.lit(1)).alias("log_rows")
    )


def monthly_category_region_sales(log: DataFrame) -> DataFrame:
    """Units, revenue at list price after discount, and active stores per region, category and month.

    Revenue is summed exactly as ``units * price * (100 - discount)`` (scale 8)
    and divided by 100 once: rounding that sum to an integer and scaling by
    0.01 is the two-place half-away rounding of the revenue.
    """
    gross = (
        (F.col("price") * (F.lit(100) - F.col("discount"))).cast(DecimalType(26, 8))
        * F.col("units_sold").cast(DecimalType(10, 0))
    )
    return (
        log.groupBy("region", "category", F.trunc("log_date", "month").alias("month"))
        .agg(
            F.sum("units_sold").alias("total_units_sold"),
            F.sum(gross).alias("_gross"),
            F.count_distinct("store_id").alias("stores"),
        )
        .select(
            "region",
            "category",
            "month",
            "total_units_sold",
            (F.round(F.col("_gross"), 0) * F.lit(0.01).cast(DecimalType(3, 2))).cast(DecimalType(22, 2)).alias("revenue"),
            "stores",
        )
    )


def forecast_accuracy(log: DataFrame) -> DataFrame:
    """Bias, mean absolute error and WAPE of the supplied forecast per pair."""
    compared = log.where(F.col("units_sold").isNotNull() & F.col("demand_forecast").isNotNull())
    err = F.col("demand_forecast") - F.col("units_sold")
    return compared.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("compared_rows"),
        ratio(F.sum(err), F.count(F.lit(1))).alias("bias"),
        ratio(F.sum(F.abs(err)), F.count(F.lit(1))).alias("mae"),
        ratio(F.sum(F.abs(err)) * 100, F.sum("units_sold")).alias("wape_pct"),
    )


# Plain-SQL statements of what the sales reports return (see shelfwise.functions.sqltext).

_PER_DAY_SQL = exact_ratio_sql("sum(units_sold)", "count(DISTINCT log_date)")

QUARTERLY_CATEGORY_SALES_SQL = f"""
WITH {LOG_SQL}
SELECT store_id, category, CAST(year(log_date) AS INTEGER) AS year, CAST(quarter(log_date) AS INTEGER) AS quarter,
       CAST(sum(units_sold) AS BIGINT) AS total_units_sold
FROM log GROUP BY ALL ORDER BY 1, 2, 3, 4"""

SEASONAL_CATEGORY_SALES_SQL = f"""
WITH {LOG_SQL}
SELECT store_id, category, seasonality AS season_name, CAST(year(log_date) AS INTEGER) AS year,
       CAST(sum(units_sold) AS BIGINT) AS total_units_sold
FROM log GROUP BY ALL"""

SALES_VS_DEMAND_SQL = f"""
WITH {LOG_SQL}
SELECT store_id, product_id, {exact_mean_sql('units_sold')} AS avg_units_sold, {exact_mean_sql('demand_forecast')} AS avg_demand
FROM log GROUP BY store_id, product_id, category"""

PROMOTION_SALES_SQL = f"""
WITH {LOG_SQL}
SELECT store_id, product_id, category, holiday_promotion AS is_promoted, {_PER_DAY_SQL} AS avg_units_sold_per_day
FROM log GROUP BY store_id, product_id, category, holiday_promotion"""

WEATHER_SALES_SQL = f"""
WITH {LOG_SQL}
SELECT store_id, product_id, category, weather_condition AS weather_type, {_PER_DAY_SQL} AS avg_units_sold_per_day
FROM log GROUP BY store_id, product_id, category, weather_condition"""

PROMOTION_UPLIFT_SQL = f"""
WITH {LOG_SQL},
p AS (SELECT store_id, product_id, category, holiday_promotion AS is_promoted, {_PER_DAY_SQL} AS v
      FROM log WHERE holiday_promotion IS NOT NULL GROUP BY ALL)
SELECT a.store_id, a.product_id, a.category, a.v AS promoted_per_day, b.v AS regular_per_day,
       {exact_ratio_sql('100 * (a.v - b.v)', 'b.v')} AS uplift_pct
FROM p a JOIN p b ON a.store_id = b.store_id AND a.product_id = b.product_id AND a.category = b.category
WHERE a.is_promoted AND NOT b.is_promoted"""

PRICE_POSITION_SQL = f"""
WITH {LOG_SQL},
s AS (SELECT store_id, product_id, category, sum(price) AS s1, count(price) AS n1,
             sum(competitor_pricing) AS s2, count(competitor_pricing) AS n2 FROM log GROUP BY ALL)
SELECT store_id, product_id, category, {exact_ratio_sql('s1', 'n1')} AS your_price, {exact_ratio_sql('s2', 'n2')} AS competitor_price,
       CASE WHEN n1 > 0 AND n2 > 0 THEN {exact_ratio_sql('s1 * n2 - s2 * n1', 'n1 * n2')} END AS price_gap,
       CASE WHEN n1 > 0 AND n2 > 0 AND s1 * n2 < s2 * n1 THEN 'You are cheaper'
            WHEN n1 > 0 AND n2 > 0 AND s1 * n2 > s2 * n1 THEN 'Competitor is cheaper' ELSE 'Same price' END AS price_position
FROM s"""

DAILY_STORE_SALES_SQL = f"""
WITH {LOG_SQL}
SELECT store_id, log_date, CAST(sum(units_sold) AS BIGINT) AS total_units_sold, CAST(count(*) AS BIGINT) AS log_rows
FROM log GROUP BY ALL"""

_GROSS_SQL = (
    "sum(CAST(units_sold AS HUGEINT) * CAST(price * 10000 AS HUGEINT) * CAST((100 - discount) * 10000 AS HUGEINT))"
)

MONTHLY_CATEGORY_REGION_SALES_SQL = f"""
WITH {LOG_SQL}
SELECT region, category, date_trunc('month', log_date)::DATE AS month, CAST(sum(units_sold) AS BIGINT) AS total_units_sold,
       CAST({exact_ratio_sql(_GROSS_SQL, '10000000000')} AS DECIMAL(22,2)) AS revenue,
       CAST(count(DISTINCT store_id) AS BIGINT) AS stores
FROM log GROUP BY ALL"""

FORECAST_ACCURACY_SQL = f"""
WITH {LOG_SQL},
c AS (SELECT store_id, product_id, units_sold, demand_forecast - units_sold AS e FROM log
      WHERE units_sold IS NOT NULL AND demand_forecast IS NOT NULL)
SELECT store_id, product_id, CAST(count(*) AS BIGINT) AS compared_rows, {exact_ratio_sql('sum(e)', 'count(*)')} AS bias,
       {exact_ratio_sql('sum(abs(e))', 'count(*)')} AS mae, {exact_ratio_sql('100 * sum(abs(e))', 'sum(units_sold)')} AS wape_pct
FROM c GROUP BY ALL"""
