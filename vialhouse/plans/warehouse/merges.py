"""Incrementally merge new rows into existing tables by key instead of running a full reload."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vialhouse.functions.dates import date_literal, is_in_dates
from vialhouse.operators.rows import LOAD_ORDER, collect_distinct_dates, fingerprint
from vialhouse.plans.marts.dimensions import TRACKED_COLUMNS, get_current_centers
from vialhouse.sources.inputs import read_table, read_tables
from vialhouse.sources.tables import Table, Warehouse

APPOINTMENT_KEY = (
    "id_centre",
    "nom_centre",
    "departement",
    "date_debut_semaine",
    "rang_vaccinal",
)
_COUNT_COLUMNS = ("nb", "nb_rdv_cnam", "nb_rdv_rappel")


def appointments_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    since: date = date(2022, 1, 1),
) -> DataFrame:
    """Upsert the runs on or after ``since`` into a table seeded from earlier runs, with one row per key.

    ``action`` indicates whether each key was ``inserted``, ``updated`` or ``kept`` unchanged by those runs.
    """
    appointments = read_table(spark, data_dir, "appointments")
    table = Warehouse(spark, warehouse_dir).table("current_appointments", "quarter")
    is_recent = F.col("execution_date") >= date_literal(since)
    if not table.exists():
        merge_appointments(appointments.filter(~is_recent), table)
    merge_appointments(appointments.filter(is_recent), table)
    is_new = F.col("first_loaded") >= date_literal(since)
    action = F.when(~is_recent, "kept").when(is_new, "inserted").otherwise("updated")
    return table.read().select(
        *APPOINTMENT_KEY, *_COUNT_COLUMNS, "execution_date", action.alias("action")
    )


def merge_appointments(appointments: DataFrame, table: Table) -> None:
    """Upsert the latest version of each key, rewriting only the affected quarter partitions.

    Existing and incoming rows are deduplicated together, so the merge is idempotent and order-independent.
    """
    quarter = F.trunc("date_debut_semaine", "quarter")
    rows = appointments.select(
        *APPOINTMENT_KEY,
        *_COUNT_COLUMNS,
        *LOAD_ORDER,
        quarter.alias("quarter"),
        F.col("execution_date").alias("first_loaded")
    )
    if table.exists():
        partition_filter = is_in_dates(
            "quarter", collect_distinct_dates(appointments, quarter)
        )
        rows = rows.unionByName(table.read().filter(partition_filter))
    merged = rows.groupBy(*APPOINTMENT_KEY, "quarter").agg(
        F.max(F.struct(*LOAD_ORDER, *_COUNT_COLUMNS)).alias("newest"),
        F.min("first_loaded").alias("first_loaded"),
    )
    latest_rows = merged.select(*APPOINTMENT_KEY, "newest.*", "first_loaded", "quarter")
    table.replace_partitions(latest_rows.hint("rebalance", "quarter"))


def center_directory_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the current centre directory into the stored table, seeded from the latest archived snapshot."""
    centers, archive = read_tables(spark, data_dir, "centers", "center_archive")
    table = Warehouse(spark, warehouse_dir).table("center_directory")
    latest_snapshot = archive.filter(
        F.col("execution_date") == archive.agg(F.max("execution_date")).scalar()
    )
    table.create_if_absent(
        get_current_centers(latest_snapshot, *TRACKED_COLUMNS).select(
            "gid",
            F.lit("unchanged").alias("action"),
            F.lit(None).cast("string").alias("changed"),
            *TRACKED_COLUMNS
        )
    )
    source_fingerprint = fingerprint(
        centers.select("gid", *LOAD_ORDER, *TRACKED_COLUMNS)
    )
    if table.tag() != source_fingerprint:
        table.replace(merge_directory(table.read(), centers), tag=source_fingerprint)
    return table.read()


def merge_directory(stored_centers: DataFrame, centers: DataFrame) -> DataFrame:
    """Return the merged centre directory, with each row's merge ``action`` and ``changed`` columns.

    A missing centre is soft-deleted: it keeps its last values and is marked ``deleted`` until it reappears.
    """
    existing = stored_centers.select(
        "gid", F.struct("action", *TRACKED_COLUMNS).alias("old")
    )
    incoming = get_current_centers(centers, *TRACKED_COLUMNS).select(
        "gid", F.struct(*TRACKED_COLUMNS).alias("new")
    )
    changed_columns = F.concat_ws(
        ",",
        *(
            F.when(~F.col("old")[name].eqNullSafe(F.col("new")[name]), name)
            for name in TRACKED_COLUMNS
        )
    )
    action = (
        F.when(F.col("new").isNull(), "deleted")
        .when(F.col("old").isNull() | (F.col("old.action") == "deleted"), "inserted")
        .when(changed_columns != "", "updated")
        .otherwise("unchanged")
    )
    return (
        existing.join(incoming, "gid", "full")
        .withColumns(
            {
                "action": action,
                "details": F.coalesce("new", F.col("old").dropFields("action")),
            }
        )
        .select(
            "gid",
            "action",
            F.when(F.col("action") == "updated", changed_columns).alias("changed"),
            "details.*",
        )
    )
