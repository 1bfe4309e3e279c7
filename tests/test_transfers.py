"""Transfer plans keep to what stores have and lack, and grow with the number of stores only."""

import random

from pyspark.sql import functions as F

from shelfwise.operators.transfers import stock_balances, stock_transfer_plan

BALANCES = "store_id string, product_id string, balance bigint"


def unit_by_unit(balances):
    """The plan of one product, with each unit as an element of a list."""
    line = lambda sign: [s for s, b in sorted(balances, key=lambda x: (-abs(x[1]), x[0])) for _ in range(max(0, sign * b))]
    moves = {}
    for pair in zip(line(1), line(-1)):
        moves[pair] = moves.get(pair, 0) + 1
    return moves


def test_plan_equals_moving_single_units(spark):
    draw = random.Random(8)
    products = {f"P{p}": [(f"S{s}", draw.choice([0, 1, -1, 3, -3, draw.randint(-40, 40)])) for s in range(draw.randint(1, 12))] for p in range(80)}
    rows = [(s, p, b) for p, stores in products.items() for s, b in stores]
    got = {}
    for r in stock_transfer_plan(spark.createDataFrame(rows, BALANCES)).collect():
        assert got.setdefault(r.product_id, {}).setdefault((r.from_store_id, r.to_store_id), r.units) == r.units
    assert got == {p: moves for p, stores in products.items() if (moves := unit_by_unit(stores))}


def test_a_product_in_many_stores(spark):
    sign = F.when(F.col("id") % 2 == 0, 1).otherwise(-1)
    balances = spark.range(20000).select(F.format_string("S%05d", "id").alias("store_id"), F.lit("P").alias("product_id"), (sign * (1_000_000_000 + F.col("id") % 977)).alias("balance"))
    plan = stock_transfer_plan(balances)
    given = balances.where("balance > 0").join(plan.groupBy("from_store_id").agg(F.sum("units").alias("units")), F.col("store_id") == F.col("from_store_id"), "left")
    taken = balances.where("balance < 0").join(plan.groupBy("to_store_id").agg(F.sum("units").alias("units")), F.col("store_id") == F.col("to_store_id"), "left")
    assert plan.count() < 20000
    assert given.where("units > balance").count() == taken.where("units > -balance").count() == 0
    have, lack = (balances.agg(F.sum(F.greatest(F.lit(0), s * F.col("balance")))).first()[0] for s in (1, -1))
    assert plan.agg(F.sum("units")).first()[0] == min(have, lack)


def test_pairs_without_stock_or_reorder_point_take_no_part(spark):
    latest = spark.createDataFrame([("S1", "P", 5), ("S1", "P", None), ("S2", "P", None), ("S3", "P", 9), ("S4", "P", 1)], "store_id string, product_id string, inventory_level int")
    targets = spark.createDataFrame([("S1", "P", 3), ("S2", "P", 3), ("S4", "P", None)], "store_id string, product_id string, reorder_point int")
    assert [tuple(r) for r in stock_balances(latest, targets).collect()] == [("S1", "P", 2)]
