"""Approximate aggregates with stated error bounds.

All three are mergeable sketches or partial aggregates, so a store or category
holding a third of all rows is summarised per task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# percentile_approx relative rank error is 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_sales_quantiles(log: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of units sold per store and category.

    ``percentile_approx`` returns a value present in the group whose rank is
    within ``n / accuracy`` of the exact rank.
    """
    sold = log.where(F.col("units_sold").isNotNull())
    return sold.groupBy("store_id", "category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("units_sold", 0.5, accuracy).cast("int").alias("p50_units"),
        F.percentile_approx("units_sold", 0.9, accuracy).cast("int").alias("p90_units"),
    )


def approx_distinct_products(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct product ids per store over all feed rows."""
    return feed.groupBy("store_id").agg(F.approx_count_distinct("product_id", rsd).alias("approx_products"))


def approx_top_products(log: DataFrame, k: int = 10) -> DataFrame:
    """Best-selling products per category, ranked by total units sold.

    Totals per (category, product) come from a partially aggregated group-by,
    so they are exact; the top ``k`` per category is then taken with a
    per-task partial limit before the shuffle by category.  A product whose
    sales are all missing counts as one that sold nothing.
    """
    totals = log.groupBy("category", "product_id").agg(F.coalesce(F.sum("units_sold"), F.lit(0)).alias("approx_units"))
    w = Window.partitionBy("category").orderBy(F.col("approx_units").desc(), "product_id")
    return (
        totals.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("category", "rank", "product_id", F.col("approx_units").cast("bigint"))
    )
