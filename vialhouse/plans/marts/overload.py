"""The overload mart: weekly appointments, allocated doses and planned bookings per centre."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vialhouse.functions.dates import date_literal, is_in_dates, period_label
from vialhouse.functions.values import parse_integer
from vialhouse.operators.ordered import sort_with_rank
from vialhouse.operators.rows import conform_to_schema, collect_distinct_dates
from vialhouse.plans.marts.center_weeks import (
    CENTER_WEEK_KEY,
    WEEK_COLUMN,
    aggregate_allocation_lots,
    build_center_weeks,
    aggregate_weekly_demand,
)
from vialhouse.plans.marts.dimensions import build_calendar, with_calendar
from vialhouse.plans.marts.measures import is_unreadable, report_unreadable
from vialhouse.schemas import OVERLOAD_MONITORING
from vialhouse.session import run_concurrently
from vialhouse.sources.inputs import read_table, read_tables
from vialhouse.sources.tables import Table, Warehouse

# Maps centre-week measures to their output column names in the mart.
_MEASURES = {
    "demand": "nb_rdv_pris",
    "doses": "doses_allouees",
    "planned": "rdv_planifies",
}


def overload_monitoring(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild and return the overload mart, and report unparseable allocation measures."""
    appointments, allocations = read_tables(
        spark, data_dir, "appointments", "allocations"
    )
    warehouse = Warehouse(spark, warehouse_dir)
    mart_df = build_overload_by_lot(appointments, allocations, build_calendar(spark))
    stored_df, _ = run_concurrently(
        spark,
        lambda: warehouse.table("overload_monitoring").replace(mart_df),
        lambda: report_unreadable(warehouse, allocations),
    )
    return stored_df


def build_overload_by_lot(
    appointments: DataFrame, allocations: DataFrame, calendar_df: DataFrame
) -> DataFrame:
    """Left join weekly demand to allocation lots, producing one row per centre-week and lot.

    A lot groups identical allocations. Appointment totals repeat for each lot, so ``nb_rdv_pris`` must
    not be summed at this grain. Use ``build_overload_by_key`` for additive totals.
    """
    # Force a sort-merge join: both sides grow with the data but compress well enough to trigger an auto-broadcast.
    joined_df = aggregate_weekly_demand(appointments).join(
        aggregate_allocation_lots(allocations).hint("merge"),
        list(CENTER_WEEK_KEY),
        "left",
    )
    return conform_to_schema(
        _with_periods(joined_df.withColumnsRenamed(_MEASURES), calendar_df),
        OVERLOAD_MONITORING,
    )


def calendar_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return appointment totals per centre-week with all calendar attributes."""
    weekly_demand = aggregate_weekly_demand(read_table(spark, data_dir, "appointments"))
    return with_calendar(
        weekly_demand.withColumnsRenamed(_MEASURES), build_calendar(spark)
    )


def calendar_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return allocation lots with calendar attributes, including weeks with no appointments."""
    lots = aggregate_allocation_lots(read_table(spark, data_dir, "allocations"))
    return with_calendar(lots.withColumnsRenamed(_MEASURES), build_calendar(spark))


def overload_monitoring_by_key(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the overload mart at centre-week grain, and report unparseable allocation measures."""
    appointments, allocations = read_tables(
        spark, data_dir, "appointments", "allocations"
    )
    report_unreadable(Warehouse(spark, warehouse_dir), allocations)
    return _with_periods(
        build_overload_by_key(appointments, allocations), build_calendar(spark)
    ).select(
        *CENTER_WEEK_KEY,
        "mois",
        "annee",
        "week_num",
        *_MEASURES.values(),
        "mois_anee",
        "semaine_annee",
    )


def build_overload_by_key(appointments: DataFrame, allocations: DataFrame) -> DataFrame:
    """Return one row of appointment and allocation totals for each centre-week that has appointments."""
    booked_weeks = build_center_weeks(appointments, allocations).filter("booked")
    return booked_weeks.select(*CENTER_WEEK_KEY, *_MEASURES).withColumnsRenamed(
        _MEASURES
    )


def sort_planned_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and sort the overload mart by planned bookings, descending with nulls first."""
    appointments, allocations = read_tables(
        spark, data_dir, "appointments", "allocations"
    )
    return sort_with_rank(
        build_overload_by_lot(appointments, allocations, build_calendar(spark)),
        "rdv_planifies",
    )


def overload_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    since: date = date(2022, 7, 1),
) -> DataFrame:
    """Incrementally refresh and return the weekly mart using rows loaded on or after ``since``.

    If the mart does not exist, it is first backfilled from earlier rows. ``rebuilt`` flags the weeks
    written by the refresh.
    """
    appointments, allocations = read_tables(
        spark, data_dir, "appointments", "allocations"
    )
    mart = Warehouse(spark, warehouse_dir).table("overload_by_week", WEEK_COLUMN)
    if not mart.exists():
        _overwrite_week_partitions(
            mart,
            appointments,
            allocations,
            F.col("execution_date") < date_literal(since),
        )
    refreshed_weeks = refresh_weeks(mart, appointments, allocations, since)
    return mart.read().withColumn("rebuilt", is_in_dates(WEEK_COLUMN, refreshed_weeks))


def refresh_weeks(
    mart: Table, appointments: DataFrame, allocations: DataFrame, since: date
) -> list[date | None]:
    """Rebuild week partitions of any age that have rows loaded on or after ``since``, and return their dates."""
    loads = appointments.select(WEEK_COLUMN, "execution_date").union(
        allocations.select(WEEK_COLUMN, "execution_date")
    )
    affected_weeks = collect_distinct_dates(
        loads.filter(F.col("execution_date") >= date_literal(since)), F.col(WEEK_COLUMN)
    )
    _overwrite_week_partitions(
        mart, appointments, allocations, is_in_dates(WEEK_COLUMN, affected_weeks)
    )
    return affected_weeks


def _overwrite_week_partitions(
    mart: Table, appointments: DataFrame, allocations: DataFrame, predicate: Column
) -> None:
    overload_df = build_overload_by_key(
        appointments.filter(predicate), allocations.filter(predicate)
    )
    mart.replace_partitions(overload_df.hint("rebalance", WEEK_COLUMN))


def allocations_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate vials, doses and planned bookings by calendar month and department."""
    return sum_allocations(
        read_table(spark, data_dir, "allocations"), build_calendar(spark)
    )


def sum_allocations(allocations: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Sum valid integer measures by month and department, and count rows with any unparseable measure."""
    measure_aliases = {
        "nombre_ucd": "vials",
        "doses_allouees": "doses",
        "rdv_pris": "planned",
    }
    return (
        with_calendar(allocations, calendar_df)
        .groupBy("annee", "mois", "code_departement")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("id_centre").alias("n_centers"),
            *(
                F.sum(parse_integer(F.col(column))).alias(alias)
                for column, alias in measure_aliases.items()
            ),
            F.count_if(_any_unreadable(list(measure_aliases))).alias("n_unreadable"),
        )
    )


def _any_unreadable(measure_columns: Sequence[str]) -> Column:
    return F.greatest(*(is_unreadable(F.col(name)) for name in measure_columns))


def _with_periods(df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    return with_calendar(df, calendar_df).withColumns(
        {
            "week_num": F.col("week_num").cast("string"),
            "mois_anee": period_label("mois", "annee"),
            "semaine_annee": period_label(F.col("week_num").cast("string"), "annee"),
        }
    )
