"""Round trips, key numbering and the constraint gate of the model save."""

import datetime as dt
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from shelfwise.functions.keys import number_rows
from shelfwise.operators import model


def odd_rows():
    ts = dt.datetime(2023, 1, 2, 3, 4, 5, 123456)
    base = [dt.date(2023, 1, 1), "ST1", "SKU1", "Toys", "North", 5, 1, 0, Decimal("1.2345"), Decimal("2.5000"),
            Decimal("0.0000"), "Sunny", True, Decimal("2.4000"), "Winter", ts, "f.csv"]
    rows = [tuple(base)]
    rows.append(tuple(base[:3] + ["Toys, \"Fun\"\nline", "North ", None, None, None, None, None, None, "", None, None, " Winter ", ts, "f.csv"]))
    rows.append(tuple([None] + base[1:]))
    return rows + rows[:1]


def test_keys_follow_binary_order_nulls_last(spark):
    values = [(f"k{i:04d}",) for i in range(500)] + [(None,), ("K",), ("k ",), ("k ",)]
    df = spark.createDataFrame(values, "v string").repartition(13)
    got = [(r.key, r.v) for r in number_rows(df, ["v"], "key", start=10).orderBy("key").collect()]
    ordered = sorted([v for (v,) in values if v is not None], key=lambda s: s.encode("utf-8")) + [None]
    assert got == [(10 + i, v) for i, v in enumerate(ordered)]
