"""Replays past sales under different reorder rules."""

from __future__ import annotations

import datetime as dt
from collections import deque

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.exact import ratio
from shelfwise.operators.replenishment import average_daily_sales, lead_times, reorder_points, safety_stock_levels
from shelfwise.schema import PAIR
from shelfwise.session import stored

LOT_DAYS = 7
POLICIES = ["fixed", "spread"]
REPLAYED = "store_id string, product_id string, policy string, tested_days long, demand_units long, lost_units long, short_days long, orders long, stock_days long"


def replay(demand: list[int], point: int, lot: int, lead: int) -> tuple[int, int, int, int]:
    """(lost units, days with losses, orders, sum of the stock at each day's end) of one product in one store.

    Each day, what is due arrives, demand is served while stock lasts, and a lot is ordered if stock and units on order are at
    most the reorder point.  It arrives `lead` days later.
    """
    stock, lost, short, orders, stock_days, due = point + lot, 0, 0, 0, 0, deque()
    for day, wanted in enumerate(demand):
        while due and due[0] <= day:
            due.popleft()
            stock += lot
        served = min(stock, wanted)
        stock -= served
        lost += wanted - served
        short += wanted > served
        if stock + lot * len(due) <= point:
            due.append(day + lead)
            orders += 1
        stock_days += stock
    return lost, short, orders, stock_days


def reorder_policies(history: DataFrame) -> DataFrame:
    """(pair, point under each rule, lot, lead), learnt from `history`; pairs without any point or sales have none.

    Both rules need the lead times and average sales, so these are stored, with one row for each pair.
    """
    leads, sales = stored(lead_times(history), "lead-times"), stored(average_daily_sales(history), "average-sales")
    fixed = reorder_points(history, leads, sales=sales).withColumn("fixed", F.col("reorder_point").cast("long"))
    spread = safety_stock_levels(history, leads=leads, sales=sales).select(*PAIR, F.round("reorder_point").cast("long").alias("spread"))
    known = fixed.join(spread, PAIR).where("coalesce(fixed, spread) is not null and avg_daily_demand > 0")
    return known.select(*PAIR, *POLICIES, F.ceil(LOT_DAYS * F.col("avg_daily_demand")).cast("long").alias("lot"), F.ceil("avg_lag_days").cast("long").alias("lead"))


def reorder_policy_backtest(log: DataFrame, start: dt.date = dt.date(2023, 1, 1)) -> DataFrame:
    """Lost sales, orders and average stock per pair under both reorder rules, replayed from `start` to the pair's last day.

    The rules know only what was logged before `start`.  Days without a record have no demand.  A task gets one row for each
    day of a pair, so a group is as long as the period, however many rows the log has.
    """
    tested = log.where(F.col("log_date") >= F.lit(start))
    daily = tested.groupBy(*PAIR, "log_date").agg(F.greatest(F.coalesce(F.sum("units_sold"), F.lit(0)), F.lit(0)).alias("demand"))
    policies = reorder_policies(log.where(F.col("log_date") < F.lit(start)))

    def replay_pair(key: tuple, days: pd.DataFrame) -> pd.DataFrame:
        places = [(day - start).days for day in days["log_date"]]
        demand = [0] * (max(places) + 1)
        for place, units in zip(places, days["demand"]):
            demand[place] = int(units)
        lot, lead = int(days["lot"].iloc[0]), int(days["lead"].iloc[0])
        points = {policy: days[policy].iloc[0] for policy in POLICIES}
        return pd.DataFrame([(*key, policy, len(demand), sum(demand), *replay(demand, int(point), lot, lead)) for policy, point in points.items() if pd.notna(point)])

    replayed = daily.join(policies, PAIR).groupBy(*PAIR).applyInPandas(replay_pair, REPLAYED)
    return replayed.withColumn("avg_stock", ratio("stock_days", "tested_days")).drop("stock_days")
