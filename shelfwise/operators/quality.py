"""Feed audits: repeats, late arrivals, missing values, key conflicts, corrections.

These read the feed as delivered (not the de-duplicated log) unless stated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.log import all_present
from shelfwise.schema import PAIR
from shelfwise.functions.sqltext import LOG_SQL

NUMERIC_FEED_COLUMNS = [
    "inventory_level",
    "units_sold",
    "units_ordered",
    "demand_forecast",
    "price",
    "discount",
    "competitor_pricing",
]
RECORD_KEY_ORDERED = ["log_date", "store_id", "region", "product_id", "category"]


def feed_duplicate_rows(feed: DataFrame) -> DataFrame:
    """Groups of two or more rows equal in every column (null equal to null)."""
    groups = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") > 1).select(
        "log_date", "store_id", "region", "product_id", "category", "loaded_at", "source_file", "copies"
    )


def utc_date(ts) -> F.Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    micros = F.unix_micros(ts)
    day = F.lit(86_400_000_000)
    return F.date_from_unix_date(((micros - F.pmod(micros, day)) / day).cast("int"))


def late_arrivals(feed: DataFrame, max_delay_days: int = 2) -> DataFrame:
    """Rows that arrived more than ``max_delay_days`` days after their business date."""
    delay = F.datediff(utc_date(F.col("loaded_at")), F.col("log_date"))
    return (
        feed.where(F.col("log_date").isNotNull())
        .withColumn("delay_days", delay)
        .where(F.col("delay_days") > max_delay_days)
        .select("log_date", "store_id", "product_id", "loaded_at", "source_file", "delay_days")
    )


def feed_quality_profile(feed: DataFrame) -> DataFrame:
    """Per feed column: rows, missing values and, for numeric columns, negative values.

    One scan computes every count; the wide result is unpivoted to one row per
    column.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in feed.columns:
        aggs.append(F.sum(F.col(c).isNull().cast("long")).alias(f"null__{c}"))
        if c in NUMERIC_FEED_COLUMNS:
            aggs.append(F.sum((F.col(c) < 0).cast("long")).alias(f"neg__{c}"))
    wide = feed.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("_rows").alias("rows"),
            F.coalesce(F.col(f"null__{c}"), F.lit(0)).cast("long").alias("null_count"),
            (F.coalesce(F.col(f"neg__{c}"), F.lit(0)).cast("long") if c in NUMERIC_FEED_COLUMNS else F.lit(None).cast("long")).alias(
                "negative_count"
            ),
        )
        for c in feed.columns
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def store_region_conflicts(feed: DataFrame) -> DataFrame:
    """Stores reported under two or more distinct region strings."""
    per_region = feed.where(F.col("region").isNotNull()).groupBy("store_id", "region").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_region.groupBy("store_id")
        .agg(F.sort_array(F.collect_list("region")).alias("regions"), F.sum("n").alias("rows"))
        .where(F.size("regions") > 1)
    )


def product_category_changes(log: DataFrame) -> DataFrame:
    """Products logged under two or more category strings, with each category's date span."""
    spans = log.groupBy("product_id", "category").agg(
        F.min("log_date").alias("first_date"), F.max("log_date").alias("last_date"), F.count(F.lit(1)).alias("rows")
    )
    categories = F.count(F.lit(1)).over(Window.partitionBy("product_id"))
    return spans.withColumn("_n", categories).where(F.col("_n") > 1).drop("_n")


def correction_audit(feed: DataFrame) -> DataFrame:
    """Daily records delivered in two or more versions, first and last version side by side.

    Rows equal in record key and ``loaded_at`` are copies, so versions are
    first reduced to one row each, in every task before its shuffle.
    """
    versions = (
        feed.where(all_present(RECORD_KEY_ORDERED))
        .groupBy(*RECORD_KEY_ORDERED, "loaded_at")
        .agg(F.first("units_sold").alias("units_sold"), F.first("inventory_level").alias("inventory_level"))
    )
    first = F.min(F.struct("loaded_at", "units_sold", "inventory_level"))
    last = F.max(F.struct("loaded_at", "units_sold", "inventory_level"))
    return (
        versions.groupBy(*RECORD_KEY_ORDERED)
        .agg(F.count(F.lit(1)).alias("versions"), first.alias("f"), last.alias("l"))
        .where(F.col("versions") > 1)
        .select(
            *RECORD_KEY_ORDERED,
            "versions",
            F.col("f.loaded_at").alias("first_loaded_at"),
            F.col("l.loaded_at").alias("last_loaded_at"),
            F.col("f.units_sold").alias("units_sold_first"),
            F.col("l.units_sold").alias("units_sold_last"),
            F.col("f.inventory_level").alias("inventory_first"),
            F.col("l.inventory_level").alias("inventory_last"),
        )
    )


__all__ = [
    "correction_audit",
    "feed_duplicate_rows",
    "feed_quality_profile",
    "late_arrivals",
    "product_category_changes",
    "store_region_conflicts",
    "PAIR",
]


# Plain-SQL statements of what the feed audits return (see shelfwise.functions.sqltext).

_FEED_COLUMNS = [
    "log_date", "store_id", "product_id", "category", "region", "inventory_level", "units_sold", "units_ordered",
    "demand_forecast", "price", "discount", "weather_condition", "holiday_promotion", "competitor_pricing",
    "seasonality", "loaded_at", "source_file",
]

FEED_DUPLICATE_ROWS_SQL = """
SELECT log_date, store_id, region, product_id, category, loaded_at, source_file, CAST(count(*) AS BIGINT) AS copies
FROM inventory_feed GROUP BY ALL HAVING count(*) > 1""".replace(
    "GROUP BY ALL", "GROUP BY " + ", ".join(_FEED_COLUMNS)
)

LATE_ARRIVALS_SQL = """
SELECT log_date, store_id, product_id, loaded_at, source_file,
       CAST(date_diff('day', log_date, CAST(timezone('UTC', loaded_at) AS DATE)) AS INTEGER) AS delay_days
FROM inventory_feed
WHERE log_date IS NOT NULL AND date_diff('day', log_date, CAST(timezone('UTC', loaded_at) AS DATE)) > 2"""

FEED_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count({c}) AS BIGINT) AS null_count, "
    + (f"CAST(count(*) FILTER (WHERE {c} < 0) AS BIGINT)" if c in NUMERIC_FEED_COLUMNS else "CAST(NULL AS BIGINT)")
    + " AS negative_count FROM inventory_feed"
    for c in _FEED_COLUMNS
)

STORE_REGION_CONFLICTS_SQL = """
SELECT store_id, list_sort(list(DISTINCT region)) AS regions, CAST(count(*) AS BIGINT) AS rows
FROM inventory_feed WHERE region IS NOT NULL GROUP BY store_id HAVING count(DISTINCT region) > 1"""

PRODUCT_CATEGORY_CHANGES_SQL = f"""
WITH {LOG_SQL},
s AS (SELECT product_id, category, min(log_date) AS first_date, max(log_date) AS last_date, CAST(count(*) AS BIGINT) AS rows
      FROM log GROUP BY ALL)
SELECT * FROM s WHERE product_id IN (SELECT product_id FROM s GROUP BY product_id HAVING count(*) > 1)"""

CORRECTION_AUDIT_SQL = """
WITH v AS (
  SELECT DISTINCT log_date, store_id, region, product_id, category, loaded_at, units_sold, inventory_level
  FROM inventory_feed
  WHERE log_date IS NOT NULL AND store_id IS NOT NULL AND region IS NOT NULL AND product_id IS NOT NULL AND category IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY log_date, store_id, region, product_id, category ORDER BY loaded_at) AS first_rank,
            row_number() OVER (PARTITION BY log_date, store_id, region, product_id, category ORDER BY loaded_at DESC) AS last_rank,
            count(*) OVER (PARTITION BY log_date, store_id, region, product_id, category) AS versions
  FROM v)
SELECT f.log_date, f.store_id, f.region, f.product_id, f.category, CAST(f.versions AS BIGINT) AS versions,
       f.loaded_at AS first_loaded_at, l.loaded_at AS last_loaded_at, f.units_sold AS units_sold_first,
       l.units_sold AS units_sold_last, f.inventory_level AS inventory_first, l.inventory_level AS inventory_last
FROM r f JOIN r l USING (log_date, store_id, region, product_id, category)
WHERE f.first_rank = 1 AND l.last_rank = 1 AND f.versions > 1"""
