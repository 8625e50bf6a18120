"""Dashboard table combining all four feeds by department and week."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vialhouse.functions.aggregates import safe_divide
from vialhouse.functions.dates import week_start
from vialhouse.functions.values import parse_head_count, parse_integer
from vialhouse.operators.rows import LOAD_ORDER
from vialhouse.plans.analytics.coverage import ALL_AGES, ALL_VACCINES
from vialhouse.plans.analytics.stock import SERIES_KEY
from vialhouse.plans.marts.center_weeks import WEEK_COLUMN
from vialhouse.sources.inputs import read_tables
from vialhouse.sources.tables import Warehouse

_SCORECARD_KEY = ("departement", "week")
_MEASURES = ("booked", "allocated", "closing_stock", "first_injections")


def department_week_scorecard(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return the scorecard of bookings, allocations, closing stock and first injections."""
    scorecard_df = build_scorecard(
        *read_tables(
            spark, data_dir, "appointments", "allocations", "stock_levels", "coverage"
        )
    )
    return (
        Warehouse(spark, warehouse_dir)
        .table("department_week_scorecard")
        .replace(scorecard_df)
    )


def build_scorecard(
    appointments_df: DataFrame,
    allocations_df: DataFrame,
    stock_df: DataFrame,
    coverage_df: DataFrame,
) -> DataFrame:
    """Return one row per department and week present in any feed, with null measures for feeds that have no data.

    Each feed contributes its own measure column to a union, which avoids join fan-out.
    """
    department = F.col("code_departement")
    is_total = (F.col("classe_age") == ALL_AGES) & (
        F.col("type_vaccin") == ALL_VACCINES
    )
    measure_dfs = [
        _with_scorecard_key(appointments_df, F.col("departement"), WEEK_COLUMN).select(
            *_SCORECARD_KEY, F.col("nb").alias("booked")
        ),
        _with_scorecard_key(allocations_df, department, WEEK_COLUMN).select(
            *_SCORECARD_KEY, parse_integer(F.col("doses_allouees")).alias("allocated")
        ),
        _with_scorecard_key(stock_df, department, "date")
        .groupBy(*_SCORECARD_KEY, *SERIES_KEY)
        .agg(
            _last("nb_doses", among=F.col("nb_doses").isNotNull()).alias(
                "closing_stock"
            )
        ),
        _with_scorecard_key(
            coverage_df, F.substring_index("departement_residence", "-", 1), "date"
        )
        .groupBy(*_SCORECARD_KEY, "departement_residence")
        .agg(
            parse_head_count(_last("effectif_1_inj", among=is_total)).alias(
                "first_injections"
            )
        ),
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), measure_dfs)
        .groupBy(*_SCORECARD_KEY)
        .agg(*(F.sum(name).alias(name) for name in _MEASURES))
        .withColumn("weeks_of_stock", safe_divide("closing_stock", "booked"))
    )


def _with_scorecard_key(
    df: DataFrame, department: Column, date_column: str
) -> DataFrame:
    valid_df = df.filter(department.isNotNull() & F.col(date_column).isNotNull())
    return valid_df.withColumns(
        {"departement": department, "week": week_start(date_column)}
    )


def _last(column: str, among: Column) -> Column:
    return F.max_by(column, F.when(among, F.struct("date", *LOAD_ORDER)))
