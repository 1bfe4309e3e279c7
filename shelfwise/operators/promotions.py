"""What promotions bring in, measured against the regular days before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.sqltext import LOG_SQL
from shelfwise.schema import PAIR


def promotion_payoff(log: DataFrame, days: int = 28) -> DataFrame:
    """Per category and discount: what promoted rows sold, and what as many regular rows of the `days` days before had sold.

    Revenue is after the discount.  A promoted row is measured against the mean of its pair's regular rows, whatever their
    category, in a window over the pair's own days; one without any regular row to compare with doesn't count.
    """
    revenue = F.col("units_sold") * F.col("price").cast("double") * (1 - F.col("discount").cast("double") / 100)
    sold = log.select(*PAIR, "log_date", "category", "discount", "holiday_promotion", "units_sold", revenue.alias("revenue"))
    earlier = Window.partitionBy(*PAIR).orderBy(F.unix_date("log_date")).rangeBetween(-days, -1)
    regular_mean = lambda column: F.avg(F.when(~F.col("holiday_promotion"), F.col(column))).over(earlier)
    compared = sold.where("revenue is not null").withColumns({"regular_units": regular_mean("units_sold"), "regular_revenue": regular_mean("revenue")})
    return compared.where("holiday_promotion and regular_units is not null").groupBy("category", "discount").agg(
        F.count(F.lit(1)).alias("promoted_rows"),
        *(F.sum(c).alias(c) for c in ("units_sold", "revenue", "regular_units", "regular_revenue")),
    )


PROMOTION_PAYOFF_SQL = f"""
WITH {LOG_SQL},
sold AS (
  SELECT *, units_sold * price::DOUBLE * (1 - discount::DOUBLE / 100) AS revenue
  FROM log WHERE units_sold IS NOT NULL AND price IS NOT NULL AND discount IS NOT NULL),
compared AS (
  SELECT p.log_date, p.store_id, p.region, p.product_id, p.category, p.discount, p.units_sold, p.revenue,
         avg(r.units_sold) AS regular_units, avg(r.revenue) AS regular_revenue
  FROM sold p JOIN sold r ON r.store_id = p.store_id AND r.product_id = p.product_id
                         AND r.log_date BETWEEN p.log_date - 28 AND p.log_date - 1
  WHERE p.holiday_promotion AND NOT r.holiday_promotion GROUP BY ALL)
SELECT category, discount, count(*), CAST(sum(units_sold) AS BIGINT), sum(revenue), sum(regular_units), sum(regular_revenue)
FROM compared GROUP BY category, discount"""
