"""The calendar, centre and geography dimensions."""

from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vialhouse.functions.dates import CALENDAR_END, CALENDAR_START, calendar_attributes
from vialhouse.operators.rows import get_latest_records, filter_not_null
from vialhouse.sources.inputs import read_table, read_tables
from vialhouse.sources.tables import Warehouse

# Centre attributes tracked for changes over time.
TRACKED_COLUMNS = ("nom", "com_cp", "rdv_site_web", "date_ouverture", "date_fermeture")

# Postcodes with this prefix are placeholders for "abroad or unknown".
_UNKNOWN_LOCATION_PREFIX = "99"


def build_calendar(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build the calendar dimension with one row per day (``jour``) from ``start`` to ``end`` inclusive."""
    dates_df = spark.range(1, numPartitions=1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("jour")
    )
    return dates_df.withColumns(calendar_attributes(F.col("jour")))


def with_calendar(
    df: DataFrame, calendar_df: DataFrame, date_column: str = "date_debut_semaine"
) -> DataFrame:
    """Left join calendar attributes on ``date_column``. Dates outside the calendar get null attributes."""
    # Safe to broadcast: the calendar has one row per day regardless of data volume.
    return df.join(
        F.broadcast(calendar_df), F.col(date_column) == F.col("jour"), "left"
    ).drop("jour")


def get_current_centers(centers: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the most recently loaded directory entry for each ``gid``."""
    return get_latest_records(filter_not_null(centers, "gid"), ["gid"], columns)


def dim_center(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild and return the centre dimension."""
    dim_df = get_center_names(read_table(spark, data_dir, "centers"))
    return Warehouse(spark, warehouse_dir).table("dim_center").replace(dim_df)


def get_center_names(centers: DataFrame) -> DataFrame:
    """Return distinct (id, name) pairs. An id with multiple names has one row per name."""
    return centers.select("gid", F.col("nom").alias("nom_centre")).distinct()


def dim_geo(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild and return the geography dimension using exact postcode matching."""
    dim_df = build_geo_dimension(*read_tables(spark, data_dir, "centers", "gazetteer"))
    return Warehouse(spark, warehouse_dir).table("dim_geo").replace(dim_df)


def dim_geo_normalized(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild and return the geography dimension using normalized join keys, so ``75020.0`` matches ``75020``."""
    dim_df = build_geo_dimension(
        *read_tables(spark, data_dir, "centers", "gazetteer"), match="normalized"
    )
    return Warehouse(spark, warehouse_dir).table("dim_geo_normalized").replace(dim_df)


def build_geo_dimension(
    centers: DataFrame,
    gazetteer: DataFrame,
    match: Literal["exact", "normalized"] = "exact",
) -> DataFrame:
    """Join the centres' distinct postcodes and communes to every department matching the postcode.

    Both sides are deduplicated before the join to avoid fan-out on frequent postcodes.
    """
    postcode = F.col("com_cp")
    join_key = {"exact": postcode, "normalized": F.substring_index(postcode, ".", 1)}[
        match
    ]
    locations = (
        centers.filter(~postcode.startswith(_UNKNOWN_LOCATION_PREFIX))
        .select("com_cp", "com_nom")
        .distinct()
    )
    department_lookup = gazetteer.select(
        "code_postal", "nom_departement", "nom_region"
    ).distinct()
    return locations.join(
        department_lookup, join_key == F.col("code_postal"), "left"
    ).select(
        "com_cp",
        F.substring(postcode, 1, 2).alias("short_cp"),
        F.col("com_nom").alias("nom_commune"),
        "nom_departement",
        "nom_region",
    )
