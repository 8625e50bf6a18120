"""The centre mart: appointments per directory centre, flagged by booking provider."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vialhouse.functions.directory import DEFAULT_PROVIDER, provider_flag
from vialhouse.operators.ordered import sort_with_rank
from vialhouse.operators.rows import conform_to_schema
from vialhouse.schemas import CENTER_APPOINTMENTS, parse_ddl_columns
from vialhouse.session import run_concurrently
from vialhouse.sources.inputs import read_tables
from vialhouse.sources.scratch import frees_scratch, materialize
from vialhouse.sources.tables import Warehouse


@frees_scratch
def center_appointments(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    provider: str = DEFAULT_PROVIDER,
) -> DataFrame:
    """Rebuild and return the centre mart."""
    mart_df = aggregate_appointments_by_count(
        *read_tables(spark, data_dir, "centers", "appointments"), provider
    )
    return Warehouse(spark, warehouse_dir).table("center_appointments").replace(mart_df)


def aggregate_appointments_by_count(
    centers: DataFrame, appointments: DataFrame, provider: str = DEFAULT_PROVIDER
) -> DataFrame:
    """Sum appointments by directory entry, centre name in the appointments, and weekly count.

    Counts of 10, 10 and 5 produce two rows with totals of 20 and 5. An entry listed twice doubles its totals.
    Use ``aggregate_appointments_by_key`` for one total per entry.
    """
    return conform_to_schema(
        _build_count_groups(centers, appointments, provider), CENTER_APPOINTMENTS
    )


@frees_scratch
def sort_hidden_key(
    spark: SparkSession, data_dir: str, provider: str = DEFAULT_PROVIDER
) -> DataFrame:
    """Rank and sort the centre mart by weekly count, a grouping key that is dropped from the output."""
    count_groups = _build_count_groups(
        *read_tables(spark, data_dir, "centers", "appointments"), provider
    )
    return sort_with_rank(
        count_groups.select(*parse_ddl_columns(CENTER_APPOINTMENTS), "nb"), "nb"
    ).drop("nb")


def center_appointments_by_key(
    spark: SparkSession, data_dir: str, provider: str = DEFAULT_PROVIDER
) -> DataFrame:
    """Return the centre mart with one appointment total per directory entry."""
    return aggregate_appointments_by_key(
        *read_tables(spark, data_dir, "centers", "appointments"), provider
    )


def aggregate_appointments_by_key(
    centers: DataFrame, appointments: DataFrame, provider: str = DEFAULT_PROVIDER
) -> DataFrame:
    """Return each distinct directory entry with the appointment total for its id, or null if it has none."""
    totals = appointments.groupBy(F.col("id_centre").alias("gid")).agg(
        F.sum("nb").alias("nb_of_appointments")
    )
    return conform_to_schema(
        _count_directory_entries(centers, provider).join(
            materialize(totals), "gid", "left"
        ),
        CENTER_APPOINTMENTS,
    )


def _count_directory_entries(centers: DataFrame, provider: str) -> DataFrame:
    """Count occurrences of each distinct entry. The id is cast to string so that ``007`` does not match 7."""
    return centers.groupBy(
        F.col("gid").cast("string").alias("gid"),
        F.col("nom").alias("nom_centre"),
        provider_flag(F.col("rdv_site_web"), provider).alias("is_with_provider"),
        F.col("com_cp").alias("cp_commune"),
    ).agg(F.count("*").alias("listings"))


def _build_count_groups(
    centers: DataFrame, appointments: DataFrame, provider: str
) -> DataFrame:
    """Join directory entries to appointment totals grouped by id, name and weekly count.

    To avoid join fan-out, both sides are pre-aggregated and totals are multiplied by the listing count.
    The outer join is written as an inner join plus an anti join because the skewed id is on the
    appointments side, and Spark cannot split a skewed key on the nullable side of an outer join.
    """
    bookings = appointments.select(
        F.col("id_centre").alias("gid"), F.col("nom_centre").alias("booked_as"), "nb"
    )
    totals = (
        bookings.groupBy("gid", "booked_as", "nb")
        .agg(F.sum("nb").alias("total"))
        .drop("booked_as")
    )
    entries, count_groups = run_concurrently(
        centers.sparkSession,
        lambda: materialize(_count_directory_entries(centers, provider)),
        lambda: materialize(totals),
    )
    unmatched_entries = entries.join(
        count_groups.select("gid").distinct(), "gid", "left_anti"
    )
    joined_df = entries.join(count_groups, "gid").unionByName(
        unmatched_entries, allowMissingColumns=True
    )
    return joined_df.withColumn(
        "nb_of_appointments", F.col("total") * F.col("listings")
    )
