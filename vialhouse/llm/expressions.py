"""Helpers for operators that are written as SQL expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and hand it to ``body``.

    A plain column that is used inside a lambda function gets inlined there, and is then evaluated
    anew for every element of the array.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def share(part: Column, whole: Column) -> Column:
    """A count as a share of another, and 0 of nothing."""
    return part / F.greatest(whole, F.lit(1))


def count_matches(text: Column, pattern: str) -> Column:
    """How often a regular expression matches."""
    return F.regexp_count(text, F.lit(pattern))
