"""Demand and supply aggregates per centre and week, shared by the marts, reports and streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vialhouse.functions.values import parse_integer
from vialhouse.operators.rows import filter_not_null
from vialhouse.sources.inputs import read_tables

# Mobile teams share one id nationwide, so centres need a composite key of id and department.
CENTER_KEY = ("id_centre", "departement")
WEEK_COLUMN = "date_debut_semaine"
CENTER_WEEK_KEY = (*CENTER_KEY, WEEK_COLUMN)


def aggregate_weekly_demand(appointments: DataFrame) -> DataFrame:
    """Sum appointments per centre-week, across all dose ranks, as ``demand``."""
    return appointments.groupBy(*CENTER_WEEK_KEY).agg(F.sum("nb").alias("demand"))


def aggregate_allocation_lots(allocations: DataFrame) -> DataFrame:
    """Sum ``doses`` and ``planned`` bookings, grouped by centre-week and raw measure values.

    Allocations with identical raw measures form one lot; those with different values form separate lots.
    """
    return (
        _rename_department_key(allocations)
        .groupBy(*CENTER_WEEK_KEY, "doses_allouees", "rdv_pris")
        .count()
        .select(
            *CENTER_WEEK_KEY,
            (parse_integer(F.col("doses_allouees")) * F.col("count")).alias("doses"),
            (parse_integer(F.col("rdv_pris")) * F.col("count")).alias("planned"),
        )
    )


def build_center_weeks(appointments: DataFrame, allocations: DataFrame) -> DataFrame:
    """Sum ``demand``, ``doses`` and ``planned`` for every centre-week in either table.

    Measures with no values are null. ``booked`` flags centre-weeks present in the appointments.
    Allocations with a null key column are dropped. A single aggregation over the union replaces
    two aggregations and an outer join.
    """
    demand = appointments.select(
        *CENTER_WEEK_KEY, F.col("nb").alias("demand"), F.lit(True).alias("booked")
    )
    supply = filter_not_null(
        _rename_department_key(allocations), *CENTER_WEEK_KEY
    ).select(
        *CENTER_WEEK_KEY,
        F.lit(False).alias("booked"),
        parse_integer(F.col("doses_allouees")).alias("doses"),
        parse_integer(F.col("rdv_pris")).alias("planned"),
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("demand", "doses", "planned"))
    combined_df = demand.unionByName(supply, allowMissingColumns=True)
    return combined_df.groupBy(*CENTER_WEEK_KEY).agg(
        *sum_exprs, F.bool_or("booked").alias("booked")
    )


def read_center_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``demand`` and ``doses`` for centre-weeks with no null key columns."""
    center_weeks = build_center_weeks(
        *read_tables(spark, data_dir, "appointments", "allocations")
    )
    return filter_not_null(center_weeks, *CENTER_WEEK_KEY).select(
        *CENTER_WEEK_KEY, "demand", "doses"
    )


def _rename_department_key(allocations: DataFrame) -> DataFrame:
    return allocations.withColumnRenamed("code_departement", "departement")
