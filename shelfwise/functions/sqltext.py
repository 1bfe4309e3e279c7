"""Building blocks of the plain-SQL statements kept beside each report.

Each report module carries a ``*_SQL`` statement that states, in portable SQL
over tables named like the input Parquet files, what the report returns.  The
tests run those statements on DuckDB and compare them with the Spark plans.
Plain SQL engines divide decimals in floating point, so two-place values are
computed with integer arithmetic on values scaled by 10^4.
"""

from __future__ import annotations


def exact_ratio_sql(numerator: str, denominator: str, places: int = 2) -> str:
    """SQL for ``numerator / denominator`` rounded half away from zero; null on 0."""
    n = f"CAST(CAST(({numerator}) AS DECIMAL(38,4)) * 10000 AS HUGEINT)"
    d = f"CAST(CAST(({denominator}) AS DECIMAL(38,4)) * 10000 AS HUGEINT)"
    scale = 10**places
    q = f"sign({n}) * sign({d}) * (({2 * scale} * abs({n}) + abs({d})) // (2 * abs({d})))"
    return f"CAST(CASE WHEN {d} = 0 THEN NULL ELSE CAST({q} AS DECIMAL(38,0)) / {scale} END AS DECIMAL(18,{places}))"


def exact_mean_sql(column: str) -> str:
    return exact_ratio_sql(f"sum({column})", f"count({column})")


def round_int_sql(expr: str) -> str:
    """Half-away-from-zero rounding of an exact decimal to an integer."""
    return f"CAST(sign({expr}) * floor(abs({expr}) + 0.5) AS DECIMAL(18,0))"


# The inventory log: complete feed rows, latest arrival per daily record.
LOG_SQL = """
log AS (
  SELECT * EXCLUDE (version_rank) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY log_date, store_id, region, product_id, category ORDER BY loaded_at DESC) AS version_rank
    FROM inventory_feed
    WHERE log_date IS NOT NULL AND store_id IS NOT NULL AND region IS NOT NULL AND product_id IS NOT NULL
      AND category IS NOT NULL AND weather_condition IS NOT NULL AND seasonality IS NOT NULL)
  WHERE version_rank = 1)"""

# Surrogate-keyed dimensions over every feed row, numbered in binary order, nulls last.
DIMENSIONS_SQL = """
dim_store AS (
  SELECT row_number() OVER (ORDER BY store_id ASC NULLS LAST, region ASC NULLS LAST)::BIGINT AS store_key, store_id, region
  FROM (SELECT DISTINCT store_id, region FROM inventory_feed)),
dim_product AS (
  SELECT row_number() OVER (ORDER BY product_id ASC NULLS LAST, category ASC NULLS LAST)::BIGINT AS product_key, product_id, category
  FROM (SELECT DISTINCT product_id, category FROM inventory_feed)),
dim_weather AS (
  SELECT row_number() OVER (ORDER BY weather_condition ASC NULLS LAST)::BIGINT AS weather_key, weather_condition AS weather_type
  FROM (SELECT DISTINCT weather_condition FROM inventory_feed)),
dim_season AS (
  SELECT row_number() OVER (ORDER BY seasonality ASC NULLS LAST)::BIGINT AS season_key, seasonality AS season_name
  FROM (SELECT DISTINCT seasonality FROM inventory_feed))"""
