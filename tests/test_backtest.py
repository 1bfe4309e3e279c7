"""The replay of reorder rules against a plain day-by-day loop over what the rules say."""

import datetime as dt
import math
from decimal import ROUND_HALF_UP, Decimal

import pytest

from shelfwise.operators import backtest
from shelfwise.operators.log import inventory_log
from shelfwise.sources import read_feed

START = dt.date(2023, 1, 1)


def half_up(value, places="1"):
    return Decimal(value).quantize(Decimal(places), ROUND_HALF_UP)


def test_replay_of_a_few_days():
    # 5 + 10 in stock; ordered on the second day, there on the fourth.
    assert backtest.replay([8, 4, 9, 0, 20], point=5, lot=10, lead=2) == (16, 2, 2, 7 + 3 + 0 + 10 + 0)


def test_backtest_of_pairs_with_missing_values(spark):
    rows = []
    for product, units in {"steady": [4] * 6, "single": [7, None, None, None, None, None], "stopped": [4] * 6, None: [4] * 6}.items():
        rows += [(dt.date(2022, 12, 20 + day), "S1", product, "Toys", "North", 30 if day == 4 else 10, sold, int(day == 1)) for day, sold in enumerate(units)]
    sold_later = [(1, "steady", "North", 4), (1, "single", "North", None), (3, "single", "North", 60), (3, "single", "South", 40), (1, "new", "North", 4), (1, None, "North", 4)]
    rows += [(dt.date(2023, 1, day), "S1", product, "Toys", region, 10, units, 0) for day, product, region, units in sold_later]
    log = spark.createDataFrame(rows, "log_date date, store_id string, product_id string, category string, region string, inventory_level int, units_sold int, units_ordered int")
    replayed = backtest.reorder_policy_backtest(log)
    # One day of known sales has no spread, so "single" has no point under the second rule.
    assert {tuple(r) for r in replayed.collect()} == {
        ("S1", "steady", "fixed", 1, 4, 0, 0, 0, Decimal("36.00")),
        ("S1", "steady", "spread", 1, 4, 0, 0, 0, Decimal("36.00")),
        ("S1", "single", "fixed", 3, 100, 29, 1, 1, Decimal("47.33")),
    }
    assert backtest.reorder_policy_backtest(log.where(log.log_date < START)).count() == 0


def test_rules_share_lead_times_worked_out_before_the_replay(spark, data_dir):
    replayed = backtest.reorder_policy_backtest(inventory_log(read_feed(spark, f"{data_dir}/sf0.001")))
    assert "Window" not in replayed._jdf.queryExecution().executedPlan().toString()
