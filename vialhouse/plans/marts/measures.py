"""Report allocation measures that cannot be parsed as integers and become null in the marts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vialhouse.functions.values import INTEGER_PATTERN, matches_pattern, parse_integer
from vialhouse.plans.marts.center_weeks import WEEK_COLUMN
from vialhouse.sources.inputs import read_table
from vialhouse.sources.tables import Warehouse

_MEASURES = ["doses_allouees", "rdv_pris"]
_ROW_KEY = ("execution_date", "id")
_CENTER_WEEK_KEY = ("id_centre", "code_departement", WEEK_COLUMN)


class UnreadableMeasureError(ValueError):
    """Raised when a mart job in strict mode cannot parse a measure as an integer."""


def mart_measure_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return a report of measures that become null in the marts, such as ``12.0`` or ``NC``."""
    return report_unreadable(
        Warehouse(spark, warehouse_dir), read_table(spark, data_dir, "allocations")
    )


def report_unreadable(
    warehouse: Warehouse, allocations: DataFrame, *extra_columns: str
) -> DataFrame:
    """Write ``reports/unreadable_allocations``: one row per allocation and measure, with the ``keep`` columns."""
    value = F.col("value")
    reason = (
        F.when(matches_pattern(value, INTEGER_PATTERN), "out_of_range")
        .otherwise("not_integer")
        .alias("reason")
    )
    invalid_measures = (
        allocations.unpivot(
            [*_ROW_KEY, *_CENTER_WEEK_KEY, *extra_columns],
            _MEASURES,
            "column_name",
            "value",
        )
        .filter(is_unreadable(value))
        .groupBy(
            *_ROW_KEY, "column_name", value, reason, *_CENTER_WEEK_KEY, *extra_columns
        )
        .agg(F.count("*").alias("n_copies"))
    )
    return warehouse.report("unreadable_allocations", invalid_measures)


def is_unreadable(measure: Column) -> Column:
    """Return whether a value is non-null but cannot be parsed as a 32-bit integer."""
    return measure.isNotNull() & parse_integer(measure).isNull()
