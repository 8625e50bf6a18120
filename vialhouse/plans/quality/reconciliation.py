"""Reconcile the overload mart's totals against its source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vialhouse.functions.aggregates import total
from vialhouse.plans.marts.center_weeks import (
    CENTER_WEEK_KEY,
    aggregate_allocation_lots,
)
from vialhouse.sources.inputs import read_tables


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report appointments overcounted and doses dropped by the mart, per department."""
    return reconcile(*read_tables(spark, data_dir, "appointments", "allocations"))


def reconcile(appointments: DataFrame, allocations: DataFrame) -> DataFrame:
    """Compare source totals with the mart's expected totals without building the mart.

    The mart repeats a week's appointments for each allocation lot, and drops lots for weeks
    without appointments.
    """
    demand = appointments.select(
        *CENTER_WEEK_KEY, "nb", F.lit(True).alias("is_booking")
    )
    supply = aggregate_allocation_lots(allocations).withColumn(
        "is_booking", F.lit(False)
    )
    center_weeks = (
        demand.unionByName(supply, allowMissingColumns=True)
        .groupBy(*CENTER_WEEK_KEY)
        .agg(
            F.sum("nb").alias("nb"),
            F.sum("doses").alias("doses"),
            F.bool_or("is_booking").alias("has_bookings"),
            F.count_if(~F.col("is_booking")).alias("n_lots"),
        )
    )
    is_matched = F.least(
        "has_bookings",
        F.col("n_lots") > 0,
        *(F.col(key).isNotNull() for key in CENTER_WEEK_KEY)
    )
    booked_in_source = total("nb")
    doses_in_source = total("doses")
    booked_in_mart = total(
        F.col("nb") * F.when(is_matched, F.col("n_lots")).otherwise(1)
    )
    doses_in_mart = total("doses", where=is_matched)
    return center_weeks.groupBy("departement").agg(
        booked_in_source.alias("booked"),
        booked_in_mart.alias("booked_in_mart"),
        (booked_in_mart - booked_in_source).alias("overcount"),
        doses_in_source.alias("doses"),
        doses_in_mart.alias("doses_in_mart"),
        (doses_in_source - doses_in_mart).alias("doses_lost"),
    )
