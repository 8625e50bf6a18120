"""Aggregation and arithmetic helpers shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum a column, optionally filtered by ``where``. Return 0 if there are no non-null values."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0))


def safe_divide(numerator: Column | str, denominator: str) -> Column:
    """Divide two columns, returning null unless the denominator is positive."""
    return F.when(F.col(denominator) > 0, F.try_divide(numerator, denominator))
