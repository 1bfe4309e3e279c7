"""Exact decimal arithmetic for report measures.

Report values are rounded half away from zero from the exact quotient.  Spark's
``avg`` of an integer is a double and its ``avg`` of a decimal keeps only four
extra places, so both can round twice.  ``ratio`` instead divides a
``decimal(22,4)`` numerator by a ``decimal(15,2)`` denominator, which Spark
types as ``decimal(38,18)``: eighteen places are enough for the quotient of any
numerator below 10^18 by any denominator below 10^13 to be on the correct side
of every two-place half point, so the final ``round`` is exact.  Everything
stays a JVM expression inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

NUMERATOR = DecimalType(22, 4)
DENOMINATOR = DecimalType(15, 2)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator, denominator, places: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero.

    A zero or null denominator gives null instead of an error.
    """
    den = _col(denominator).cast(DENOMINATOR)
    den = F.when(den != 0, den)
    quotient = _col(numerator).cast(NUMERATOR) / den
    return F.round(quotient, places).cast(DecimalType(18, places))


def mean(column) -> Column:
    """Exact mean of the non-null values, to two places; null if none."""
    c = _col(column)
    return ratio(F.sum(c), F.count(c))


def round_to_int(value) -> Column:
    """Round a decimal half away from zero to an integral ``decimal(18,0)``."""
    return F.round(_col(value), 0).cast(DecimalType(18, 0))


def velocity_class(avg_units, fast: int = 100, medium: int = 90) -> Column:
    """Class an average daily sale: ``>= fast`` fast, ``>= medium`` medium, else slow.

    Missing averages are slow movers, as in the original reports.
    """
    v = _col(avg_units)
    return (
        F.when(v >= fast, F.lit("Fast-Moving"))
        .when(v >= medium, F.lit("Medium-Moving"))
        .otherwise(F.lit("Slow-Moving"))
    )


def days_on_hand_class(days, fast: int = 18, medium: int = 20) -> Column:
    """Class days on hand: below ``fast`` fast, up to ``medium`` inclusive medium, else slow."""
    d = _col(days)
    return (
        F.when(d < fast, F.lit("Fast-Moving"))
        .when(d.between(fast, medium), F.lit("Medium-Moving"))
        .otherwise(F.lit("Slow-Moving"))
    )
