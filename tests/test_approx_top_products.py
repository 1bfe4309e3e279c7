"""Top products against totals worked out by hand."""

import datetime as dt

from shelfwise.operators.approx import approx_top_products


def test_every_product_of_a_small_category_is_listed(spark):
    day = dt.date(2022, 1, 1)
    rows = [(day, "Toys", "A", 5), (day, "Toys", "A", 2), (day, "Toys", "B", None), (day, "Toys", "C", 9), (day, "Pens", "D", None)]
    log = spark.createDataFrame(rows, "log_date date, category string, product_id string, units_sold int")
    got = {tuple(r) for r in approx_top_products(log, 3).collect()}
    assert got == {("Toys", 1, "C", 9), ("Toys", 2, "A", 7), ("Toys", 3, "B", 0), ("Pens", 1, "D", 0)}
