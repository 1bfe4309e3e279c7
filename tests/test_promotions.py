"""Promotion payoff against plain SQL, within what sums of doubles allow."""

import pytest

from conftest import duck
from shelfwise.operators.promotions import PROMOTION_PAYOFF_SQL
from shelfwise.plans import reports


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_payoff_equals_sql(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    got = {(r[0], r[1]): r[2:] for r in reports.promotion_payoff(spark, folder).collect()}
    want = {(r[0], r[1]): r[2:] for r in duck(folder).execute(PROMOTION_PAYOFF_SQL).fetchall()}
    assert got and got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == pytest.approx(values, rel=1e-9)
