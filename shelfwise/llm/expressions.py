"""Small column expressions that several text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space, as a character class of a regular expression.
BLANK = r"\x20\x09-\x0D"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often `body` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """The words of a text: what stands between ASCII white space.  Null gives none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{BLANK}]+"), "")


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and all else as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def in_parts(whole: Column) -> Column:
    """An array cut into parts of about the square root of its length."""
    width = F.greatest(F.lit(1), F.ceil(F.sqrt(F.size(whole))).cast("int"))
    return F.filter(F.transform(F.sequence(F.lit(0), width - 1), lambda i: F.slice(whole, i * width + 1, width)), lambda part: F.size(part) > 0)


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The numbers, none below 0, combined from the first up to each one, such as running totals.

    Appending copies an array, so it is done within parts: an array of 100,000 numbers then takes a second, not hours.
    """
    last = lambda found: F.coalesce(F.get(found, F.size(found) - 1), F.lit(0))
    within = lambda part: F.aggregate(part, F.array().cast("array<int>"), lambda found, x: F.concat(found, F.array(combine(last(found), x))))

    def add_earlier(parts: Column) -> Column:
        earlier = lambda ends, i: F.coalesce(F.get(ends, i - 1), F.lit(0))
        shift = lambda ends: F.flatten(F.transform(parts, lambda part, i: F.transform(part, lambda x: combine(earlier(ends, i), x))))
        return let(within(F.transform(parts, last)), shift)

    return let(numbers, lambda whole: let(F.transform(in_parts(whole), within), add_earlier))
