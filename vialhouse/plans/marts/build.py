"""Data mart job that builds three dimensions and two marts from the base tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vialhouse.functions.directory import DEFAULT_PROVIDER
from vialhouse.plans.marts.centers import aggregate_appointments_by_count
from vialhouse.plans.marts.dimensions import (
    build_calendar,
    get_center_names,
    build_geo_dimension,
)
from vialhouse.plans.marts.measures import UnreadableMeasureError, report_unreadable
from vialhouse.plans.marts.overload import build_overload_by_lot
from vialhouse.session import run_concurrently
from vialhouse.sources.inputs import read_table, read_tables
from vialhouse.sources.scratch import frees_scratch
from vialhouse.sources.tables import Warehouse

CALENDAR = "dim_date"

# Tables that are overwritten on every run.
DERIVED_TABLES = ("dim_center", "dim_geo", "overload_monitoring", "center_appointments")

# Table name -> (key column for the distinct count, measure column for the control total).
_CONTROL_COLUMNS = {
    CALENDAR: ("jour", "is_week_day"),
    "dim_center": ("gid", None),
    "dim_geo": ("com_cp", None),
    "overload_monitoring": ("id_centre", "nb_rdv_pris"),
    "center_appointments": ("gid", "nb_of_appointments"),
}


def build_datamart(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    provider: str = DEFAULT_PROVIDER,
    strict: bool = False,
) -> DataFrame:
    """Publish the five tables and return their row counts, distinct key counts and control totals.

    A missing base table fails the job before anything is written. Measures that cannot be parsed as integers
    are reported and treated as null. With ``strict``, they fail the job and existing tables are left unchanged.
    """
    allocations, *_ = read_tables(
        spark, data_dir, "allocations", "appointments", "centers", "gazetteer"
    )
    warehouse = Warehouse(spark, warehouse_dir)
    invalid_measures, _ = run_concurrently(
        spark,
        lambda: report_unreadable(warehouse, allocations),
        lambda: ensure_calendar(warehouse),
    )
    if strict and not invalid_measures.isEmpty():
        raise UnreadableMeasureError(
            f"See {warehouse.path('reports/unreadable_allocations')}"
        )
    run_concurrently(
        spark,
        *(
            partial(rebuild, warehouse, data_dir, provider, name)
            for name in DERIVED_TABLES
        ),
    )
    return reduce(
        DataFrame.union,
        (_summarize_table(warehouse, name) for name in _CONTROL_COLUMNS),
    )


def ensure_calendar(warehouse: Warehouse) -> None:
    """Create the calendar table only if it is missing, since an existing one may have a custom date range."""
    warehouse.table(CALENDAR).create_if_absent(build_calendar(warehouse.spark))


@frees_scratch
def rebuild(
    warehouse: Warehouse,
    data_dir: str,
    provider: str,
    name: str,
    tag: str | None = None,
) -> None:
    """Rebuild one of ``DERIVED_TABLES`` from the base tables in ``data_dir`` and the stored calendar."""
    read_base = partial(read_table, warehouse.spark, data_dir)
    match name:
        case "dim_center":
            df = get_center_names(read_base("centers"))
        case "dim_geo":
            df = build_geo_dimension(read_base("centers"), read_base("gazetteer"))
        case "overload_monitoring":
            df = build_overload_by_lot(
                read_base("appointments"),
                read_base("allocations"),
                warehouse.table(CALENDAR).read(),
            )
        case "center_appointments":
            df = aggregate_appointments_by_count(
                read_base("centers"), read_base("appointments"), provider
            )
        case _:
            raise ValueError(f"{name} is not a derived table")
    warehouse.table(name).replace(df, tag)


def _summarize_table(warehouse: Warehouse, name: str) -> DataFrame:
    key_column, measure_column = _CONTROL_COLUMNS[name]
    df = warehouse.table(name).read()
    return df.agg(
        F.lit(name).alias("table_name"),
        F.count("*").alias("n_rows"),
        F.count_distinct(key_column).alias("n_keys"),
        (F.sum(measure_column) if measure_column else F.lit(None).cast("bigint")).alias(
            "total"
        ),
    )
