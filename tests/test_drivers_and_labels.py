"""Sales drivers against a plain loop, conformed labels, and safety stock in its edge cases.  All rows are made up for the tests."""

import datetime as dt
import math
import random
from collections import Counter
from decimal import Decimal

import pytest
from shelfwise.operators.labels import LABEL_COLUMNS, conform_labels
from shelfwise.schema import FEED_FIELDS
from pyspark.sql.types import StructType

LOG = StructType(FEED_FIELDS)


def log_row(day=0, store="S1", product="P1", category="Toys", region="North", stock=5, sold=1, ordered=0, price="2", discount="0", weather="Sunny", promotion=False, rival="2", season="Winter"):
    amount = lambda text: None if text is None else Decimal(text)
    return (dt.date(2023, 1, 1) + dt.timedelta(days=day), store, product, category, region, stock, sold, ordered, amount("1"), amount(price), amount(discount), weather, promotion, amount(rival), season)


def test_labels_agree_on_one_spelling(spark):
    wide, thin = " ", " "
    regions = ["North", "North ", "north", f"north{wide}", f"{thin}NORTH", "NORTH", "North  East", f"north  east{wide}", None, " ", "", "Süd", "SÜD"]
    feed = spark.createDataFrame([log_row(i, region=region, weather="sunny" if i else "Sunny") for i, region in enumerate(regions)], LOG)
    once = conform_labels(feed)
    got = {r.log_date.day - 1: (r.region, r.weather_condition) for r in once.collect()}
    # Two rows each have North, north and NORTH: the least in binary order wins.
    want = ["NORTH"] * 6 + ["North  East"] * 2 + [None, "", "", "SÜD", "SÜD"]
    assert got == {i: (region, "sunny") for i, region in enumerate(want)}
    assert once.columns == feed.columns
    assert Counter(map(tuple, conform_labels(once).collect())) == Counter(map(tuple, once.collect()))


def test_no_two_conformed_labels_differ_in_case_or_space_only(spark, data_dir):
    feed = spark.read.parquet(f"{data_dir}/odd/inventory_feed.parquet")
    conformed = conform_labels(feed)
    assert conformed.count() == feed.count()
    for column in LABEL_COLUMNS:
        labels = [r[0] for r in conformed.select(column).distinct().collect() if r[0] is not None]
        assert len({label.strip().lower() for label in labels}) == len(labels)
