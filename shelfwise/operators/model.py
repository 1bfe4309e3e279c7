"""Star schema: four keyed dimensions and the inventory_log fact.

Dimensions hold the distinct natural keys of every feed row, nulls included
(repeats and superseded versions contribute too), numbered from 1 in binary
natural-key order with nulls last:

* store   ``(store_id, region)``          -> ``store_key``
* product ``(product_id, category)``      -> ``product_key``
* weather ``weather_condition``           -> ``weather_key``
* season  ``seasonality``                 -> ``season_key``

The fact is the inventory log with natural keys swapped for surrogate keys and
measures renamed.  The dimensions are stored once, so Spark knows their size: it
broadcasts one under the broadcast threshold, which leaves the feed's rows where
they are, and otherwise shuffles, so a large product dimension is safe.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.keys import number_rows
from shelfwise.operators.log import all_present, inventory_log, latest_versions
from shelfwise.schema import FACT_COLUMNS, FACT_MEASURES, FEED_COLUMNS, LOG_REQUIRED
from shelfwise.session import stored
from shelfwise.functions.sqltext import DIMENSIONS_SQL, LOG_SQL

# name -> (natural key columns in the feed, dimension column names, key column)
DIMENSIONS = {
    "store": (["store_id", "region"], ["store_id", "region"], "store_key"),
    "product": (["product_id", "category"], ["product_id", "category"], "product_key"),
    "weather_condition": (["weather_condition"], ["weather_type"], "weather_key"),
    "season": (["seasonality"], ["season_name"], "season_key"),
}


@dataclass
class StarSchema:
    store: DataFrame
    product: DataFrame
    weather: DataFrame
    season: DataFrame
    fact: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "store": self.store,
            "product": self.product,
            "weather_condition": self.weather,
            "season": self.season,
            "inventory_log": self.fact,
        }


def _dimension(feed: DataFrame, name: str) -> DataFrame:
    source, names, key = DIMENSIONS[name]
    values = feed.select([F.col(s).alias(n) for s, n in zip(source, names)]).distinct()
    return stored(number_rows(values, names, key), name)


def dim_store(feed: DataFrame) -> DataFrame:
    """Distinct (store_id, region) with ``store_key``."""
    return _dimension(feed, "store")


def dim_product(feed: DataFrame) -> DataFrame:
    """Distinct (product_id, category) with ``product_key``."""
    return _dimension(feed, "product")


def dim_weather(feed: DataFrame) -> DataFrame:
    """Distinct weather labels as ``weather_type`` with ``weather_key``."""
    return _dimension(feed, "weather_condition")


def dim_season(feed: DataFrame) -> DataFrame:
    """Distinct season labels as ``season_name`` with ``season_key``."""
    return _dimension(feed, "season")


def swap_keys(
    rows: DataFrame, store: DataFrame, product: DataFrame, weather: DataFrame, season: DataFrame, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Replace natural keys of feed-shaped ``rows`` by surrogate keys; rename measures.

    ``keep`` names extra columns of ``rows`` carried through after the fact columns.
    """
    joined = (
        rows.join(store, ["store_id", "region"])
        .join(product, ["product_id", "category"])
        .join(weather, F.col("weather_condition") == F.col("weather_type"))
        .join(season, F.col("seasonality") == F.col("season_name"))
    )
    measures = {src: F.col(src).alias(dst) for src, dst in FACT_MEASURES}
    return joined.select(
        "log_date",
        "store_key",
        "product_key",
        measures["inventory_level"],
        measures["units_sold"],
        measures["units_ordered"],
        measures["demand_forecast"],
        measures["price"],
        measures["discount"],
        "weather_key",
        F.col("holiday_promotion").alias("holiday_flag"),
        F.col("competitor_pricing").alias("competition"),
        "season_key",
        *keep,
    )


def build_star_schema(feed: DataFrame) -> StarSchema:
    """Dimensions of every feed row and the fact of the inventory log."""
    store, product = dim_store(feed), dim_product(feed)
    weather, season = dim_weather(feed), dim_season(feed)
    # Keys first, then the newest version per (date, store key, product key),
    # which names the same daily record as the log's natural key.  Every value
    # left is fixed-width, so the de-duplication stays a hash aggregate.
    keyed = swap_keys(feed.where(all_present(LOG_REQUIRED)), store, product, weather, season, keep=("loaded_at",))
    fact = latest_versions(keyed, ["log_date", "store_key", "product_key"]).drop("loaded_at")
    return StarSchema(store, product, weather, season, fact)


def log_of_model(schema: StarSchema) -> DataFrame:
    """The inventory log under the feed's column names, from the fact and its dimensions.

    Every report that takes a log takes this one, so a stored model is not de-duplicated again.
    """
    joined = schema.fact.join(schema.store, "store_key").join(schema.product, "product_key").join(schema.weather, "weather_key").join(schema.season, "season_key")
    names = {src: dst for src, dst in FACT_MEASURES} | {
        "weather_condition": "weather_type",
        "seasonality": "season_name",
        "holiday_promotion": "holiday_flag",
        "competitor_pricing": "competition",
    }
    return joined.select(*[F.col(names.get(c, c)).alias(c) for c in FEED_COLUMNS])


def fact_inventory_log(feed: DataFrame) -> DataFrame:
    """The keyed inventory_log fact, without writing anything."""
    return build_star_schema(feed).fact


def ordered_log(feed: DataFrame) -> DataFrame:
    """The whole fact in key order (a range-partitioned global sort)."""
    return fact_inventory_log(feed).orderBy("log_date", "store_key", "product_key")


def product_catalog(feed: DataFrame) -> DataFrame:
    """The product dimension listed by category, nulls last."""
    return dim_product(feed).orderBy(F.col("category").asc_nulls_last())


def raw_model(feed: DataFrame) -> StarSchema:
    """The model as a load without de-duplication would build it.

    Every feed row with all six lookup values present enters the fact, repeats
    and superseded versions included.  Used to audit constraints.
    """
    store, product = dim_store(feed), dim_product(feed)
    weather, season = dim_weather(feed), dim_season(feed)
    rows = feed.where(all_present(["store_id", "region", "product_id", "category", "weather_condition", "seasonality"]))
    return StarSchema(store, product, weather, season, swap_keys(rows, store, product, weather, season))


def _check(table: str, name: str, violations) -> DataFrame:
    return violations.select(F.lit(table).alias("table_name"), F.lit(name).alias("constraint_name"), F.coalesce(F.col("v"), F.lit(0)).cast("bigint").alias("violations"))


def _primary_key_violations(df: DataFrame, key: list[str]) -> DataFrame:
    """Rows with a null key column plus every row of a key occurring more than once."""
    nulls = ~all_present(key)
    counted = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    return counted.agg(F.sum(F.when(nulls | (F.col("n") > 1), F.col("n")).otherwise(0)).alias("v"))


def _unique_violations(df: DataFrame, cols: list[str]) -> DataFrame:
    """Every row of a fully non-null value occurring more than once."""
    counted = df.where(all_present(cols)).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return counted.agg(F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("v"))


def _reference_violations(child: DataFrame, fk: str, parent: DataFrame) -> DataFrame:
    """Non-null foreign keys absent from the parent.

    The child is pre-aggregated per key value, so the anti-join sees one row
    per distinct key instead of every fact row.
    """
    per_key = child.where(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias("n"))
    missing = per_key.join(parent.select(fk), fk, "left_anti")
    return missing.agg(F.sum("n").alias("v"))


def constraint_report(model: StarSchema) -> DataFrame:
    """Thirteen rows: violations of every primary key, unique constraint and reference."""
    checks = []
    for table, attr, key, natural in [
        ("store", "store", "store_key", ["store_id", "region"]),
        ("product", "product", "product_key", ["product_id", "category"]),
        ("weather_condition", "weather", "weather_key", ["weather_type"]),
        ("season", "season", "season_key", ["season_name"]),
    ]:
        dim = getattr(model, attr)
        short = table.split("_")[0]
        checks.append(_check(table, f"{short}_pk", _primary_key_violations(dim, [key])))
        checks.append(_check(table, f"{short}_unique", _unique_violations(dim, natural)))
    fact = model.fact
    checks.append(_check("inventory_log", "log_pk", _primary_key_violations(fact, ["log_date", "store_key", "product_key"])))
    for name, fk, parent in [
        ("log_store_fk", "store_key", model.store),
        ("log_product_fk", "product_key", model.product),
        ("log_weather_fk", "weather_key", model.weather),
        ("log_season_fk", "season_key", model.season),
    ]:
        checks.append(_check("inventory_log", name, _reference_violations(fact, fk, parent)))
    report = checks[0]
    for c in checks[1:]:
        report = report.unionByName(c)
    return report


def feed_constraint_report(feed: DataFrame) -> DataFrame:
    """Constraint audit of the model a load without de-duplication would build."""
    return constraint_report(raw_model(feed))


__all__ = [
    "StarSchema",
    "build_star_schema",
    "constraint_report",
    "dim_product",
    "dim_season",
    "dim_store",
    "dim_weather",
    "fact_inventory_log",
    "feed_constraint_report",
    "ordered_log",
    "product_catalog",
    "swap_keys",
    "FACT_COLUMNS",
]


# Plain-SQL statements of what the model tables hold (see shelfwise.functions.sqltext).

DIM_STORE_SQL = f"WITH {DIMENSIONS_SQL} SELECT * FROM dim_store"
DIM_PRODUCT_SQL = f"WITH {DIMENSIONS_SQL} SELECT * FROM dim_product"
DIM_WEATHER_SQL = f"WITH {DIMENSIONS_SQL} SELECT * FROM dim_weather"
DIM_SEASON_SQL = f"WITH {DIMENSIONS_SQL} SELECT * FROM dim_season"
PRODUCT_CATALOG_SQL = f"WITH {DIMENSIONS_SQL} SELECT * FROM dim_product ORDER BY category ASC NULLS LAST"

FACT_INVENTORY_LOG_SQL = f"""
WITH {LOG_SQL}, {DIMENSIONS_SQL}
SELECT l.log_date, s.store_key, p.product_key, l.inventory_level AS inventory, l.units_sold,
       l.units_ordered AS units_ord, l.demand_forecast AS demand, l.price, l.discount, w.weather_key,
       l.holiday_promotion AS holiday_flag, l.competitor_pricing AS competition, se.season_key
FROM log l
JOIN dim_store s ON l.store_id = s.store_id AND l.region = s.region
JOIN dim_product p ON l.product_id = p.product_id AND l.category = p.category
JOIN dim_weather w ON l.weather_condition = w.weather_type
JOIN dim_season se ON l.seasonality = se.season_name"""

ORDERED_LOG_SQL = f"SELECT * FROM ({FACT_INVENTORY_LOG_SQL}) ORDER BY log_date, store_key, product_key"

CONSTRAINT_REPORT_SQL = f"""
WITH {DIMENSIONS_SQL},
fact AS (
  SELECT f.log_date, s.store_key, p.product_key, w.weather_key, se.season_key
  FROM inventory_feed f
  JOIN dim_store s ON f.store_id = s.store_id AND f.region = s.region
  JOIN dim_product p ON f.product_id = p.product_id AND f.category = p.category
  JOIN dim_weather w ON f.weather_condition = w.weather_type
  JOIN dim_season se ON f.seasonality = se.season_name),
log_keys AS (SELECT log_date, store_key, product_key, count(*) AS n FROM fact GROUP BY ALL),
dim_counts AS (
  SELECT 'store' AS table_name, 'store_pk' AS constraint_name,
         (SELECT coalesce(sum(n) FILTER (WHERE n > 1 OR store_key IS NULL), 0) FROM (SELECT store_key, count(*) n FROM dim_store GROUP BY ALL)) AS violations
  UNION ALL SELECT 'store', 'store_unique',
         (SELECT coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT store_id, region, count(*) n FROM dim_store WHERE store_id IS NOT NULL AND region IS NOT NULL GROUP BY ALL))
  UNION ALL SELECT 'product', 'product_pk',
         (SELECT coalesce(sum(n) FILTER (WHERE n > 1 OR product_key IS NULL), 0) FROM (SELECT product_key, count(*) n FROM dim_product GROUP BY ALL))
  UNION ALL SELECT 'product', 'product_unique',
         (SELECT coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT product_id, category, count(*) n FROM dim_product WHERE product_id IS NOT NULL AND category IS NOT NULL GROUP BY ALL))
  UNION ALL SELECT 'weather_condition', 'weather_pk',
         (SELECT coalesce(sum(n) FILTER (WHERE n > 1 OR weather_key IS NULL), 0) FROM (SELECT weather_key, count(*) n FROM dim_weather GROUP BY ALL))
  UNION ALL SELECT 'weather_condition', 'weather_unique',
         (SELECT coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT weather_type, count(*) n FROM dim_weather WHERE weather_type IS NOT NULL GROUP BY ALL))
  UNION ALL SELECT 'season', 'season_pk',
         (SELECT coalesce(sum(n) FILTER (WHERE n > 1 OR season_key IS NULL), 0) FROM (SELECT season_key, count(*) n FROM dim_season GROUP BY ALL))
  UNION ALL SELECT 'season', 'season_unique',
         (SELECT coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT season_name, count(*) n FROM dim_season WHERE season_name IS NOT NULL GROUP BY ALL))
  UNION ALL SELECT 'inventory_log', 'log_pk',
         (SELECT coalesce(sum(n) FILTER (WHERE n > 1 OR log_date IS NULL OR store_key IS NULL OR product_key IS NULL), 0) FROM log_keys)
  UNION ALL SELECT 'inventory_log', 'log_store_fk', (SELECT count(*) FROM fact WHERE store_key IS NOT NULL AND store_key NOT IN (SELECT store_key FROM dim_store))
  UNION ALL SELECT 'inventory_log', 'log_product_fk', (SELECT count(*) FROM fact WHERE product_key IS NOT NULL AND product_key NOT IN (SELECT product_key FROM dim_product))
  UNION ALL SELECT 'inventory_log', 'log_weather_fk', (SELECT count(*) FROM fact WHERE weather_key IS NOT NULL AND weather_key NOT IN (SELECT weather_key FROM dim_weather))
  UNION ALL SELECT 'inventory_log', 'log_season_fk', (SELECT count(*) FROM fact WHERE season_key IS NOT NULL AND season_key NOT IN (SELECT season_key FROM dim_season)))
SELECT table_name, constraint_name, CAST(violations AS BIGINT) AS violations FROM dim_counts"""

LOG_OF_MODEL_SQL = f"WITH {LOG_SQL} SELECT {', '.join(FEED_COLUMNS)} FROM log"
