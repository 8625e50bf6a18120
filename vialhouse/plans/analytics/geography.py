"""Geospatial reports: distance to the nearest centre and service area clustering."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vialhouse.functions.geo import has_valid_coordinates
from vialhouse.operators.clustering import fit_centroids, with_nearest_centroid
from vialhouse.operators.nearest import nearest_sites
from vialhouse.operators.rows import get_latest_records, filter_not_null
from vialhouse.plans.marts.dimensions import get_current_centers
from vialhouse.sources.inputs import read_table, read_tables
from vialhouse.sources.scratch import materialize


def nearest_open_center(
    spark: SparkSession, data_dir: str, as_of_date: date = date(2021, 7, 1)
) -> DataFrame:
    """Return each commune's nearest open centre and the number open within 20 km on ``as_of_date``."""
    return compute_center_access(
        *read_tables(spark, data_dir, "gazetteer", "centers"), as_of_date
    )


def compute_center_access(
    gazetteer_df: DataFrame,
    centers_df: DataFrame,
    as_of_date: date,
    radius_km: int = 20,
) -> DataFrame:
    """Find the nearest open centres by great-circle distance, ignoring borders and skipping invalid coordinates."""
    communes_df = (
        get_latest_records(
            filter_not_null(gazetteer_df, "code_commune_insee"),
            ["code_commune_insee"],
            ["latitude", "longitude"],
        )
        .filter(has_valid_coordinates(F.col("latitude"), F.col("longitude")))
        .toDF("place", "lat", "lon")
    )
    is_open = (F.col("date_ouverture") <= as_of_date) & (
        F.coalesce("date_fermeture", F.lit(as_of_date)) >= as_of_date
    )
    open_centers_df = _get_geolocated_centers(
        centers_df, "date_ouverture", "date_fermeture"
    ).filter(is_open)
    sites_df = open_centers_df.select("gid", "latitude", "longitude").toDF(
        "site", "lat", "lon"
    )
    nearest_df = nearest_sites(communes_df, sites_df, radius_km)
    return nearest_df.toDF(
        "code_commune_insee", "gid", "distance_km", f"n_within_{radius_km}km"
    )


def center_service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster centres by location into twelve service areas, each with a supply hub at its centroid."""
    return cluster_service_areas(read_table(spark, data_dir, "centers"))


def cluster_service_areas(centers_df: DataFrame, n_clusters: int = 12) -> DataFrame:
    """Cluster centres with valid coordinates by Euclidean distance in degrees."""
    points_df = materialize(_get_geolocated_centers(centers_df))
    return with_nearest_centroid(points_df, fit_centroids(points_df, n_clusters))


def _get_geolocated_centers(centers_df: DataFrame, *columns: str) -> DataFrame:
    latitude = F.col("lat_coor1")
    longitude = F.col("long_coor1")
    geolocated_df = get_current_centers(
        centers_df, "lat_coor1", "long_coor1", *columns
    ).filter(has_valid_coordinates(latitude, longitude))
    return geolocated_df.select(
        "gid",
        latitude.cast("double").alias("latitude"),
        longitude.cast("double").alias("longitude"),
        *columns,
    )
