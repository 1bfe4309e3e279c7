"""ABC classes on hand-made rows with known answers."""

from decimal import Decimal as D

from shelfwise.operators.insights import abc_classification

SCHEMA = "store_id string, product_id string, units_sold int, price decimal(18,4), discount decimal(18,4)"


def test_abc_classes_by_cumulative_revenue(spark):
    rows = [
        # S1: P1 earns 90 of 100, so it alone passes 80%; P2 and P3 tie at 5 and are ordered by id.
        ("S1", "P1", 9, D("10"), D("0")),
        ("S1", "P3", 1, D("5"), D("0")),
        ("S1", "P2", 1, D("10"), D("50")),
        # S2: a null price adds nothing; shares 50, 30, 20 give A, A, B.
        ("S2", "Q1", 5, D("10"), D("0")),
        ("S2", "Q2", 3, D("10"), D("0")),
        ("S2", "Q2", 4, None, D("0")),
        ("S2", "Q3", 2, D("10"), D("0")),
        # S3: no revenue at all, so every product is C with no share.
        ("S3", "R1", None, D("3"), D("0")),
        ("S3", "R2", 0, D("3"), D("0")),
    ]
    got = {
        (r.store_id, r.product_id): (r.revenue, r.revenue_rank, r.revenue_share_pct, r.cumulative_share_pct, r.abc_class)
        for r in abc_classification(spark.createDataFrame(rows, SCHEMA)).collect()
    }
    assert got == {
        ("S1", "P1"): (D("90.00"), 1, D("90.00"), D("90.00"), "A"),
        ("S1", "P2"): (D("5.00"), 2, D("5.00"), D("95.00"), "B"),
        ("S1", "P3"): (D("5.00"), 3, D("5.00"), D("100.00"), "C"),
        ("S2", "Q1"): (D("50.00"), 1, D("50.00"), D("50.00"), "A"),
        ("S2", "Q2"): (D("30.00"), 2, D("30.00"), D("80.00"), "A"),
        ("S2", "Q3"): (D("20.00"), 3, D("20.00"), D("100.00"), "B"),
        ("S3", "R1"): (D("0.00"), 1, None, None, "C"),
        ("S3", "R2"): (D("0.00"), 2, None, None, "C"),
    }
