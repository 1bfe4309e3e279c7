"""Two-place values are the exact quotient rounded half away from zero."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.functions.exact import days_on_hand_class, ratio, velocity_class


def expected(n, d):
    if d == 0:
        return None
    return (Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_ratio_edges(spark):
    pairs = [(201, 200), (1, 200), (-201, 200), (1, 201), (5, 0), (-1, 3), (2, 3), (10**15, 7), (1, 10**12 - 1)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.q for r in df.select(ratio("n", "d").alias("q")).collect()]
    assert got == [expected(n, d) for n, d in pairs]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(-10**6, 10**6)), min_size=1, max_size=40))
def test_ratio_matches_decimal(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.q for r in df.select(ratio("n", "d").alias("q")).collect()]
    assert got == [expected(n, d) for n, d in pairs]


def test_decimal_numerators(spark):
    df = spark.createDataFrame([(Decimal("0.0050"), 1), (Decimal("-0.0050"), 1), (Decimal("10.0049"), 1)], "n decimal(18,4), d int")
    got = [r.q for r in df.select(ratio("n", "d").alias("q")).collect()]
    assert got == [Decimal("0.01"), Decimal("-0.01"), Decimal("10.00")]


def test_classes(spark):
    df = spark.createDataFrame([(Decimal("100.00"),), (Decimal("99.99"),), (Decimal("90.00"),), (Decimal("89.99"),), (None,)], "v decimal(18,2)")
    got = [r.c for r in df.select(velocity_class("v").alias("c")).collect()]
    assert got == ["Fast-Moving", "Medium-Moving", "Medium-Moving", "Slow-Moving", "Slow-Moving"]
    df = spark.createDataFrame([(Decimal("17.99"),), (Decimal("18.00"),), (Decimal("20.00"),), (Decimal("20.01"),), (None,)], "v decimal(18,2)")
    got = [r.c for r in df.select(days_on_hand_class("v").alias("c")).collect()]
    assert got == ["Fast-Moving", "Medium-Moving", "Medium-Moving", "Slow-Moving", "Slow-Moving"]
