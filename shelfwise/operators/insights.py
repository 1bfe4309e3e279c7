"""Dashboard tables: top-understocked products, class cross-tabs, rankings.

These are the tables a dashboard shows, built from the stock and turnover
reports.  Rankings run on aggregated rows (one per store, region or pair), and
``row_number() <= n`` filters are planned with a partial per-task limit before
the shuffle, so a hot store never gathers more than ``n`` rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shelfwise.functions.exact import mean, ratio
from shelfwise.operators.replenishment import lead_times
from shelfwise.operators.stock import store_product_velocity_unsorted, understock_rate_unsorted, understocked
from shelfwise.operators.turnover import turnover_classes_unsorted
from shelfwise.schema import PAIR
from shelfwise.functions.sqltext import LOG_SQL, exact_mean_sql, exact_ratio_sql
from shelfwise.operators.replenishment import DELIVERIES_SQL
from shelfwise.operators.sales import _GROSS_SQL
from shelfwise.operators.stock import STORE_PRODUCT_VELOCITY_SQL, UNDERSTOCK_RATE_SQL
from shelfwise.operators.turnover import TURNOVER_CLASSES_SQL

# ABC class limits: cumulative revenue share (percent) reached before a product.
ABC_A_LIMIT = 80
ABC_B_LIMIT = 95


def top_understocked(log: DataFrame, n: int = 5) -> DataFrame:
    """Per store, the ``n`` pairs with the highest positive understock share."""
    rates = understock_rate_unsorted(log).where(F.col("understock_pct") > 0)
    w = Window.partitionBy("store_id").orderBy(F.col("understock_pct").desc(), "product_id")
    return rates.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).withColumn("rank", F.col("rank").cast("int"))


def movement_vs_doh(log: DataFrame) -> DataFrame:
    """Velocity class against days-on-hand class, with pair-months and mean days on hand."""
    velocity = store_product_velocity_unsorted(log).select(*PAIR, F.col("movement_category").alias("velocity_category"))
    doh = turnover_classes_unsorted(log).select(*PAIR, "days_on_hand", F.col("movement_category").alias("doh_category"))
    return doh.join(velocity, PAIR).groupBy("velocity_category", "doh_category").agg(
        F.count(F.lit(1)).alias("pair_months"), mean("days_on_hand").alias("avg_days_on_hand")
    )


def _comparison(log: DataFrame, by: str) -> DataFrame:
    flag = understocked()
    totals = log.groupBy(by).agg(
        F.sum("units_sold").alias("total_units_sold"),
        mean("inventory_level").alias("avg_inventory"),
        ratio(F.sum(flag) * 100, F.count(flag)).alias("understock_pct"),
    )
    # One row per store or region: the ranking window sees only that many rows.
    rank = F.rank().over(Window.orderBy(F.col("total_units_sold").desc_nulls_last()))
    return totals.withColumn("sales_rank", rank.cast("int"))


def store_comparison(log: DataFrame) -> DataFrame:
    """Per store: units sold, mean stock, understock share and sales rank."""
    return _comparison(log, "store_id")


def region_comparison(log: DataFrame) -> DataFrame:
    """Per region text as stored: units sold, mean stock, understock share and sales rank."""
    return _comparison(log, "region")


def pair_scorecard(log: DataFrame) -> DataFrame:
    """One planning line per pair: understock share, velocity and lead time."""
    rates = understock_rate_unsorted(log).select(*PAIR, "total_days", "understock_pct")
    velocity = store_product_velocity_unsorted(log)
    leads = lead_times(log)
    return rates.join(velocity, PAIR, "left").join(leads, PAIR, "left").select(
        *PAIR,
        "total_days",
        "understock_pct",
        "avg_units_sold_per_day",
        "movement_category",
        "avg_lag_days",
        "deliveries_count",
    )


# Plain-SQL statements of what the dashboard tables return (see shelfwise.functions.sqltext).

def abc_classification(log: DataFrame, a_limit: int = ABC_A_LIMIT, b_limit: int = ABC_B_LIMIT) -> DataFrame:
    """Per store, products classed A, B or C by cumulative share of revenue.

    A pair's revenue is the exact sum of ``units_sold * price * (1 - discount / 100)``
    over its log rows, rounded half away from zero to cents (rows missing any of
    the three add nothing).  Within a store, products are ranked by revenue,
    highest first, ties by product id.  A product is ``A`` while the revenue
    share of the products ranked before it is under ``a_limit`` percent, ``B``
    while under ``b_limit``, otherwise ``C``; so the top seller is always ``A``.
    A store without revenue has only ``C`` products.  Shares are to two places.

    The ranking window runs on one row per store and product, so a store holding
    a third of all log rows still hands its window only one row per product.
    """
    gross = (F.col("price") * (F.lit(100) - F.col("discount"))).cast(DecimalType(26, 8)) * F.col("units_sold").cast(
        DecimalType(10, 0)
    )
    cents = DecimalType(22, 2)
    revenue = log.groupBy(*PAIR).agg(
        (F.round(F.coalesce(F.sum(gross), F.lit(0)), 0) * F.lit(0.01).cast(DecimalType(3, 2))).cast(cents).alias("revenue")
    )
    ranked = Window.partitionBy("store_id").orderBy(F.col("revenue").desc(), "product_id")
    before = F.coalesce(F.sum("revenue").over(ranked.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast(cents)
    through = F.sum("revenue").over(ranked.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast(cents)
    total = F.sum("revenue").over(Window.partitionBy("store_id")).cast(cents)

    def share(part):
        return F.round(part * 100 / F.when(F.col("_total") != 0, F.col("_total")), 2).cast(DecimalType(18, 2))

    return (
        revenue.select(
            *PAIR,
            "revenue",
            F.row_number().over(ranked).cast("int").alias("revenue_rank"),
            before.alias("_before"),
            through.alias("_through"),
            total.alias("_total"),
        )
        .select(
            *PAIR,
            "revenue",
            "revenue_rank",
            share(F.col("revenue")).alias("revenue_share_pct"),
            share(F.col("_through")).alias("cumulative_share_pct"),
            F.when((F.col("_total") > 0) & (F.col("_before") * 100 < F.col("_total") * a_limit), F.lit("A"))
            .when((F.col("_total") > 0) & (F.col("_before") * 100 < F.col("_total") * b_limit), F.lit("B"))
            .otherwise(F.lit("C"))
            .alias("abc_class"),
        )
    )


TOP_UNDERSTOCKED_SQL = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY store_id ORDER BY understock_pct DESC, product_id) AS INTEGER) AS rank
FROM ({UNDERSTOCK_RATE_SQL}) WHERE understock_pct > 0
QUALIFY rank <= 5"""

MOVEMENT_VS_DOH_SQL = f"""
SELECT v.movement_category AS velocity_category, t.movement_category AS doh_category,
       CAST(count(*) AS BIGINT) AS pair_months, {exact_mean_sql('t.days_on_hand')} AS avg_days_on_hand
FROM ({TURNOVER_CLASSES_SQL}) t JOIN ({STORE_PRODUCT_VELOCITY_SQL}) v USING (store_id, product_id)
GROUP BY ALL"""

_COMPARISON_SQL = """
WITH {log},
t AS (SELECT {by}, CAST(sum(units_sold) AS BIGINT) AS total_units_sold, {mean_inv} AS avg_inventory,
             {pct} AS understock_pct
      FROM log GROUP BY {by})
SELECT *, CAST(rank() OVER (ORDER BY total_units_sold DESC NULLS LAST) AS INTEGER) AS sales_rank FROM t"""

STORE_COMPARISON_SQL = _COMPARISON_SQL.format(
    log=LOG_SQL,
    by="store_id",
    mean_inv=exact_mean_sql("inventory_level"),
    pct=exact_ratio_sql(
        "100 * count(*) FILTER (WHERE inventory_level < demand_forecast)",
        "count(*) FILTER (WHERE inventory_level IS NOT NULL AND demand_forecast IS NOT NULL)",
    ),
)
REGION_COMPARISON_SQL = STORE_COMPARISON_SQL.replace("store_id", "region")

PAIR_SCORECARD_SQL = f"""
WITH {LOG_SQL}, {DELIVERIES_SQL}
SELECT u.store_id, u.product_id, u.total_days, u.understock_pct, v.avg_units_sold_per_day, v.movement_category,
       l.avg_lag_days, l.deliveries_count
FROM ({UNDERSTOCK_RATE_SQL}) u
JOIN ({STORE_PRODUCT_VELOCITY_SQL}) v USING (store_id, product_id)
LEFT JOIN lead l USING (store_id, product_id)"""

ABC_CLASSIFICATION_SQL = f"""
WITH {LOG_SQL},
r AS (SELECT store_id, product_id,
             COALESCE({exact_ratio_sql(_GROSS_SQL, '10000000000')}, 0)::DECIMAL(22,2) AS revenue
      FROM log GROUP BY store_id, product_id),
w AS (SELECT *,
             row_number() OVER (PARTITION BY store_id ORDER BY revenue DESC, product_id) AS revenue_rank,
             COALESCE(sum(revenue) OVER (PARTITION BY store_id ORDER BY revenue DESC, product_id
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before_share,
             sum(revenue) OVER (PARTITION BY store_id ORDER BY revenue DESC, product_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS through_share,
             sum(revenue) OVER (PARTITION BY store_id) AS total
      FROM r)
SELECT store_id, product_id, revenue, revenue_rank::INTEGER AS revenue_rank,
       {exact_ratio_sql('100 * revenue', 'total')} AS revenue_share_pct,
       {exact_ratio_sql('100 * through_share', 'total')} AS cumulative_share_pct,
       CASE WHEN total > 0 AND before_share * 100 < total * {ABC_A_LIMIT} THEN 'A'
            WHEN total > 0 AND before_share * 100 < total * {ABC_B_LIMIT} THEN 'B'
            ELSE 'C' END AS abc_class
FROM w"""
