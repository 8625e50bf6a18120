"""Dashboard tables updated incrementally from the appointment, allocation and stock streams.

These streams use no watermark. Corrections arrive months late and some rows are dated years ahead,
so future-dated rows would advance the watermark and cause the corrections to be dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vialhouse.functions.dates import LATE_AFTER_DAYS, week_start
from vialhouse.operators.rows import LOAD_ORDER, get_latest_records, filter_not_null
from vialhouse.plans.analytics.stock import SERIES_KEY, filter_valid_readings
from vialhouse.plans.marts.center_weeks import (
    CENTER_WEEK_KEY,
    WEEK_COLUMN,
    build_center_weeks,
)
from vialhouse.sources.inputs import stream_table
from vialhouse.sources.tables import Warehouse
from vialhouse.streaming.sinks import build_stateful_session, upsert_changes


def stream_weekly_demand(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Update and return the weekly appointment totals per department."""
    totals_df = aggregate_department_totals(
        stream_table(
            build_stateful_session(spark, state_partitions), data_dir, "appointments"
        )
    )
    table = Warehouse(spark, warehouse_dir).table("live_weekly_demand")
    return upsert_changes(totals_df, table, ["departement", "week"])


def aggregate_department_totals(appointments: DataFrame) -> DataFrame:
    """Aggregate row count, bookings, late row count and last run date per department and week (starting Monday)."""
    return appointments.groupBy(
        "departement", week_start(WEEK_COLUMN).alias("week")
    ).agg(
        F.count("*").alias("n_rows"),
        F.sum("nb").alias("booked"),
        F.count_if(F.datediff("execution_date", WEEK_COLUMN) > LATE_AFTER_DAYS).alias(
            "n_late"
        ),
        F.max("execution_date").alias("last_run"),
    )


def stream_overload_status(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Update and return each centre-week's overload status from the appointment and allocation streams."""
    session = build_stateful_session(spark, state_partitions)
    status_df = compute_overload_status(
        *(
            stream_table(session, data_dir, name)
            for name in ("appointments", "allocations")
        )
    )
    table = Warehouse(spark, warehouse_dir).table("live_overload_status", "quarter")
    return upsert_changes(
        status_df.withColumn("quarter", F.trunc(WEEK_COLUMN, "quarter")),
        table,
        CENTER_WEEK_KEY,
    ).drop("quarter")


def compute_overload_status(
    appointments: DataFrame, allocations: DataFrame
) -> DataFrame:
    """Classify each centre-week by comparing demand with allocated doses.

    Both streams feed a single aggregation, so state holds a few sums per centre-week and no input rows.
    """
    demand, doses = F.col("demand"), F.col("doses")
    status = (
        F.when(demand.isNull(), "no_demand")
        .when(doses.isNull(), "no_allocation")
        .when(demand > doses, "overloaded")
        .otherwise("ok")
    )
    center_weeks_df = build_center_weeks(
        filter_not_null(appointments, *CENTER_WEEK_KEY), allocations
    )
    return center_weeks_df.select(
        *CENTER_WEEK_KEY, demand, doses, status.alias("status")
    )


def stream_latest_stock(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Update and return the current stock per site and vaccine."""
    stock = get_current_stock(
        stream_table(
            build_stateful_session(spark, state_partitions), data_dir, "stock_levels"
        )
    )
    return upsert_changes(
        stock,
        Warehouse(spark, warehouse_dir).bucketed_table("live_stock", "finess"),
        SERIES_KEY,
    )


def get_current_stock(stock: DataFrame) -> DataFrame:
    """Return the latest valid reading per site and vaccine, with an out-of-stock flag.

    A correction replaces the reading for its date; a late-arriving reading for an earlier date is ignored.
    """
    columns = ["code_departement", "date", "nb_ucd", "nb_doses", "execution_date"]
    latest_df = get_latest_records(
        filter_valid_readings(stock), SERIES_KEY, columns, ["date", *LOAD_ORDER]
    )
    return latest_df.withColumn("out_of_stock", F.col("nb_doses") <= 0)
