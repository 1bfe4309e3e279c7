"""Goods received against what was ordered and what the stock log says.

The stock log and the receipts are put below each other and aggregated once per pair and day, rather than joined: each side
combines partially where it is read, and one shuffle serves both.  A receipt that was delivered twice as the same row counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.sqltext import LOG_SQL
from shelfwise.schema import PAIR


def order_fulfilment(log: DataFrame, receipts: DataFrame) -> DataFrame:
    """How much of each pair's order of a day was received, and when.

    A receipt that names no order date belongs to the pair's latest order before the day it was received.  Receipts of
    unknown orders are listed too, with the status 'Unknown'; those that no order can be found for are left out.
    """
    ordered = log.where("units_ordered > 0").groupBy(*PAIR, F.col("log_date").alias("day")).agg(F.sum("units_ordered").alias("units_ordered"))
    booked = receipts.distinct().where("units_received > 0").select(*PAIR, F.col("received_date").alias("day"), "order_date", "received_date", "units_received")
    events = ordered.withColumn("order_date", F.col("day")).unionByName(booked, allowMissingColumns=True)
    before = Window.partitionBy(*PAIR).orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    latest_order = F.max(F.when(F.col("units_ordered").isNotNull(), F.col("day"))).over(before)
    orders = events.withColumn("order_date", F.coalesce("order_date", latest_order)).where("order_date is not null").groupBy(*PAIR, "order_date").agg(
        F.sum("units_ordered").alias("units_ordered"),
        F.coalesce(F.sum("units_received"), F.lit(0)).cast("bigint").alias("units_received"),
        F.min("received_date").alias("first_receipt"),
        F.max("received_date").alias("last_receipt"),
    )
    status = (
        F.when(F.col("units_ordered").isNull(), "Unknown")
        .when(F.col("units_received") == 0, "Open")
        .when(F.col("units_received") < F.col("units_ordered"), "Short")
        .otherwise("Full")
    )
    return orders.withColumn("status", status)


def _complete_sum(column: str) -> Column:
    """The total over a day's log rows, null if there are none or any of them is null."""
    return F.when(F.count(column) == F.count("logged"), F.sum(column))


def stock_reconciliation(log: DataFrame, receipts: DataFrame) -> DataFrame:
    """Days on which a pair's stock isn't that of the day before, plus goods received, less units sold.

    Only days are checked whose stock and sales, and the stock of the calendar day before, are all known.
    """
    logged = log.select(*PAIR, "log_date", F.lit(True).alias("logged"), "inventory_level", "units_sold")
    booked = receipts.distinct().select(*PAIR, F.col("received_date").alias("log_date"), "units_received").where("log_date is not null")
    days = logged.unionByName(booked, allowMissingColumns=True).groupBy(*PAIR, "log_date").agg(
        _complete_sum("inventory_level").alias("stock"),
        _complete_sum("units_sold").alias("sold"),
        F.coalesce(F.sum("units_received"), F.lit(0)).alias("received"),
    )
    day_before = Window.partitionBy(*PAIR).orderBy(F.unix_date("log_date")).rangeBetween(-1, -1)
    expected = F.max("stock").over(day_before) + F.col("received") - F.col("sold")
    return (
        days.withColumn("expected_stock", expected)
        .where("stock != expected_stock")
        .select(*PAIR, "log_date", "stock", "expected_stock", (F.col("stock") - F.col("expected_stock")).alias("difference"))
    )


ORDER_FULFILMENT_SQL = f"""
WITH {LOG_SQL},
orders AS (
  SELECT store_id, product_id, log_date AS order_date, sum(units_ordered) AS units_ordered
  FROM log WHERE units_ordered > 0 GROUP BY ALL),
booked AS (SELECT DISTINCT * FROM goods_receipts WHERE units_received > 0),
dated AS (
  SELECT store_id, product_id, received_date, units_received,
         coalesce(order_date, (SELECT max(o.order_date) FROM orders o WHERE o.store_id = b.store_id
                                 AND o.product_id = b.product_id AND o.order_date < b.received_date)) AS order_date
  FROM booked b),
received AS (
  SELECT store_id, product_id, order_date, sum(units_received) AS units_received,
         min(received_date) AS first_receipt, max(received_date) AS last_receipt
  FROM dated WHERE order_date IS NOT NULL GROUP BY ALL)
SELECT store_id, product_id, order_date, CAST(units_ordered AS BIGINT), CAST(coalesce(units_received, 0) AS BIGINT), first_receipt, last_receipt,
       CASE WHEN units_ordered IS NULL THEN 'Unknown' WHEN units_received IS NULL THEN 'Open'
            WHEN units_received < units_ordered THEN 'Short' ELSE 'Full' END
FROM orders FULL JOIN received USING (store_id, product_id, order_date)"""

STOCK_RECONCILIATION_SQL = f"""
WITH {LOG_SQL},
days AS (
  SELECT store_id, product_id, log_date,
         CASE WHEN count(inventory_level) = count(*) THEN sum(inventory_level) END AS stock,
         CASE WHEN count(units_sold) = count(*) THEN sum(units_sold) END AS sold
  FROM log GROUP BY ALL),
received AS (
  SELECT store_id, product_id, received_date AS log_date, sum(units_received) AS received
  FROM (SELECT DISTINCT * FROM goods_receipts) GROUP BY ALL),
expected AS (
  SELECT d.store_id, d.product_id, d.log_date, d.stock, b.stock + coalesce(r.received, 0) - d.sold AS expected_stock
  FROM days d
  JOIN days b ON b.store_id = d.store_id AND b.product_id = d.product_id AND b.log_date = d.log_date - 1
  LEFT JOIN received r ON r.store_id = d.store_id AND r.product_id = d.product_id AND r.log_date = d.log_date)
SELECT store_id, product_id, log_date, CAST(stock AS BIGINT), CAST(expected_stock AS BIGINT), CAST(stock - expected_stock AS BIGINT)
FROM expected WHERE stock <> expected_stock"""
