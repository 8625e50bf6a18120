"""Coordinates and distances on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates(latitude: Column, longitude: Column) -> Column:
    """Check that coordinates are within valid degree ranges and not the (0, 0) missing-value placeholder."""
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return in_range & ((latitude != 0) | (longitude != 0))


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance in km between two points given in degrees."""
    lat_term = F.sin(F.radians(lat_b - lat_a) / 2) ** 2
    lon_term = (
        F.sin(F.radians(lon_b - lon_a) / 2) ** 2
        * F.cos(F.radians(lat_a))
        * F.cos(F.radians(lat_b))
    )
    return (
        2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(lat_term + lon_term, F.lit(1.0))))
    )


def cartesian_km(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert to Earth-centered x, y and z, which avoids discontinuities at the poles and the antimeridian."""
    lat = F.radians(latitude)
    lon = F.radians(longitude)
    return {
        "x": EARTH_RADIUS_KM * F.cos(lat) * F.cos(lon),
        "y": EARTH_RADIUS_KM * F.cos(lat) * F.sin(lon),
        "z": EARTH_RADIUS_KM * F.sin(lat),
    }


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)
