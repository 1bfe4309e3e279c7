"""Which stores should send how many units of a product to which others.

A store whose stock is above its reorder point has the difference to give, one below it lacks the difference.  Per product, the
units to give are lined up store by store, and so are the missing ones; units at the same place in both lines are moved.

A running total says where each store's units end in its line.  Between two neighbouring ends of either line, one store gives
to one other, so the plan is a single pass over the ends of both lines.  There are never more moves than stores, however many
stores carry the product, and no unit is a row of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.sqltext import LOG_SQL
from shelfwise.operators.replenishment import DELIVERIES_SQL, REORDER_POINT_SQL
from shelfwise.schema import PAIR


def stock_balances(latest: DataFrame, targets: DataFrame) -> DataFrame:
    """(store_id, product_id, balance): stock less reorder point of each pair that has both.

    ``latest`` holds the log's rows of its last date, ``targets`` a ``reorder_point`` per pair.
    """
    stock = latest.groupBy(*PAIR).agg(F.sum("inventory_level").alias("stock"))
    balance = (F.col("stock") - F.col("reorder_point")).cast("bigint").alias("balance")
    return stock.join(targets.select(*PAIR, "reorder_point"), PAIR).select(*PAIR, balance).where(F.col("balance").isNotNull())


def stock_transfer_plan(balances: DataFrame) -> DataFrame:
    """Moves between stores that even out ``balances`` (store_id, product_id, balance; one row per pair).

    Both lines start with the largest balances, equal ones by store.  A product's moves add up to the lesser of what its
    stores can give and what they lack.
    """
    gives = F.col("balance") > 0
    line = Window.partitionBy("product_id", gives).orderBy(F.abs("balance").desc(), "store_id").rowsBetween(Window.unboundedPreceding, 0)
    lined_up = balances.where("balance != 0").withColumn("end", F.sum(F.abs("balance")).over(line))
    # Both lines may have an end at the same place.
    ends = lined_up.groupBy("product_id", "end").agg(F.max(F.when(gives, F.col("store_id"))).alias("giver"), F.max(F.when(~gives, F.col("store_id"))).alias("taker"))
    backwards = Window.partitionBy("product_id").orderBy(F.col("end").desc())
    so_far = backwards.rowsBetween(Window.unboundedPreceding, 0)
    moves = ends.select(
        "product_id",
        F.last("giver", ignorenulls=True).over(so_far).alias("from_store_id"),
        F.last("taker", ignorenulls=True).over(so_far).alias("to_store_id"),
        (F.col("end") - F.coalesce(F.lead("end").over(backwards), F.lit(0))).alias("units"),
    )
    # Beyond the end of the shorter line, nobody gives or nobody takes.
    return moves.where(F.col("from_store_id").isNotNull() & F.col("to_store_id").isNotNull())


# Plain SQL of the plan, stated as a join of overlapping stretches of both lines.

STOCK_TRANSFER_PLAN_SQL = f"""
WITH {LOG_SQL}, {DELIVERIES_SQL},
points AS (SELECT l.store_id, l.product_id, {REORDER_POINT_SQL} AS reorder_point FROM lead l JOIN sales s USING (store_id, product_id)),
stock AS (SELECT store_id, product_id, sum(inventory_level) AS stock FROM log WHERE log_date = (SELECT max(log_date) FROM log) GROUP BY ALL),
balances AS (SELECT store_id, product_id, CAST(stock - reorder_point AS BIGINT) AS balance FROM stock JOIN points USING (store_id, product_id)),
lines AS (SELECT *, sum(abs(balance)) OVER (PARTITION BY product_id, balance > 0 ORDER BY abs(balance) DESC, store_id ROWS UNBOUNDED PRECEDING) AS stop
          FROM balances WHERE balance <> 0)
SELECT g.product_id, g.store_id AS from_store_id, t.store_id AS to_store_id,
       CAST(least(g.stop, t.stop) - greatest(g.stop - abs(g.balance), t.stop - abs(t.balance)) AS BIGINT) AS units
FROM lines g JOIN lines t ON g.product_id = t.product_id AND g.balance > 0 AND t.balance < 0
 AND g.stop > t.stop - abs(t.balance) AND t.stop > g.stop - abs(g.balance)"""
