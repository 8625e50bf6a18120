"""Totals and trends for booked appointments."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vialhouse.functions.aggregates import total
from vialhouse.functions.dates import month_start
from vialhouse.operators.rows import filter_not_null
from vialhouse.plans.marts.center_weeks import WEEK_COLUMN
from vialhouse.sources.inputs import read_table


def demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly and overall appointment totals by dose number at department, region and national level."""
    return roll_up_demand(read_table(spark, data_dir, "appointments"))


def roll_up_demand(appointments_df: DataFrame) -> DataFrame:
    """Roll up appointments, labelling each level with ``area`` and ``period`` to tell subtotals from null keys.

    Rows are pre-aggregated by centre and month before being expanded into the six grouping sets.
    """
    dose_number = F.coalesce("rang_vaccinal", F.lit(0))
    aggregations = {
        "booked": total("nb"),
        "first_doses": total("nb", where=dose_number == 1),
        "second_doses": total("nb", where=dose_number == 2),
        "later_doses": total("nb", where=dose_number >= 3),
        "other_doses": total("nb", where=dose_number < 1),
        "by_insurer": total("nb_rdv_cnam"),
    }
    keys = ["code_region", "departement", "month"]
    monthly_df = (
        appointments_df.withColumn("month", month_start(WEEK_COLUMN))
        .groupBy(*keys, "id_centre")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    grouping_sets = [
        area_keys + period_keys
        for area_keys, period_keys in product([keys[:2], keys[:1], []], [["month"], []])
    ]
    area_level = F.when(F.grouping("departement") == 0, "department").when(
        F.grouping("code_region") == 0, "region"
    )
    return (
        monthly_df.groupingSets(grouping_sets, *keys)
        .agg(
            area_level.otherwise("nation").alias("area"),
            F.when(F.grouping("month") == 0, "month").otherwise("all").alias("period"),
            *(F.sum(name).alias(name) for name in aggregations),
            F.count_distinct("id_centre").alias("n_centers"),
        )
        .select("area", "period", *keys, *aggregations, "n_centers")
    )


def weekly_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly appointments per centre with week-over-week change, four-week moving average and running total."""
    return compute_demand_trend(read_table(spark, data_dir, "appointments"))


def compute_demand_trend(appointments_df: DataFrame) -> DataFrame:
    """Compute weekly trends using day-based range frames, so gaps do not pull older weeks into a window."""
    center_window = Window.partitionBy("id_centre").orderBy("day")
    return (
        filter_not_null(appointments_df, "id_centre", WEEK_COLUMN, "nb")
        .groupBy("id_centre", WEEK_COLUMN)
        .agg(F.sum("nb").alias("demand"))
        .withColumn("day", F.unix_date(WEEK_COLUMN))
        .withColumns(
            {
                "change": F.col("demand")
                - F.sum("demand").over(center_window.rangeBetween(-7, -7)),
                "mean_4w": F.avg("demand").over(center_window.rangeBetween(-27, 0)),
                "running_total": F.sum("demand").over(center_window),
            }
        )
        .drop("day")
    )
