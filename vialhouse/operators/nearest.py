"""Exact geospatial nearest-neighbour search and radius counts without a cross join.

Sites are indexed in a hierarchical grid that stores a bounding box and site count per cell. Each
place traverses the grid with one equi-join per level. Cells entirely within the radius contribute
their precomputed count, and a cell is expanded only if it crosses the radius boundary or may contain
the nearest site. This avoids a row explosion both in dense areas and for places far from any site.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vialhouse.functions.aggregates import total
from vialhouse.functions.geo import cartesian_km, chord_km, great_circle_km
from vialhouse.operators.rows import repartition_across_cores
from vialhouse.session import run_concurrently
from vialhouse.sources.scratch import frees_scratch, materialize

# Level 0 is a single 512-degree cell. Each level splits cells 8 by 8, down to about 5 cm.
_ROOT_CELL_DEGREES = 512
_SPLIT_FACTOR = 8
_GRID_LEVELS = 10
_POINTS_PER_LEAF = 64

# Bounds are widened by this tolerance so that rounding errors cannot prune a relevant cell.
_TOLERANCE_KM = 1e-6
_AXES = ("x", "y", "z")


@frees_scratch
def nearest_sites(places: DataFrame, sites: DataFrame, radius_km: float) -> DataFrame:
    """Return the nearest ``site``, its ``distance_km`` and the radius count ``n_within`` for each ``place``.

    Both inputs have one row per ID, with ``lat`` and ``lon`` in degrees. Ties are broken by the smallest
    site ID. If there are no sites, ``site`` and ``distance_km`` are null.
    """
    points = sites.groupBy("lat", "lon").agg(
        F.min("site").alias("site"), F.count("*").alias("n_sites")
    )
    write_tasks = (
        partial(materialize, df) for df in (places, _build_grid_index(points))
    )
    places, cells = run_concurrently(places.sparkSession, *write_tasks)
    max_dense_level = (
        cells.filter(F.col("n_points") > _POINTS_PER_LEAF)
        .agg(F.max("level"))
        .first()[0]
        or 0
    )
    depth = min(max_dense_level + 1, _GRID_LEVELS)

    candidate_cells = _traverse_grid(
        repartition_across_cores(places, "place"), cells, depth, chord_km(radius_km)
    )
    leaf_points = points.select(
        _grid_cell_id(F.lit(depth)).alias("parent"),
        F.struct("lat", "lon").alias("point"),
        "site",
        "n_sites",
    )
    distance = F.col("distance_km")
    sort_key = F.struct(F.rint(distance * 1e9).alias("micrometres"), "site", distance)
    matches = (
        candidate_cells.join(leaf_points, "parent")
        .withColumn(
            "distance_km",
            great_circle_km(*map(F.col, ("lat", "lon", "point.lat", "point.lon"))),
        )
        .groupBy("place")
        .agg(
            F.min(sort_key).alias("nearest"),
            (
                F.max("counted")
                + total("n_sites", where=F.col("counting") & (distance <= radius_km))
            ).alias("n"),
        )
    )
    return places.join(matches, "place", "left").select(
        "place",
        "nearest.site",
        "nearest.distance_km",
        F.coalesce("n", F.lit(0)).alias("n_within"),
    )


def _grid_cell_id(level: Column) -> Column:
    """Return the ID of the grid cell that contains ``lat`` and ``lon`` at the given level."""
    scale = F.pow(F.lit(_SPLIT_FACTOR), level) / _ROOT_CELL_DEGREES
    return F.shiftleft(F.floor((F.col("lat") + 90) * scale), 32) + F.floor(
        (F.col("lon") + 180) * scale
    )


def _build_grid_index(points: DataFrame) -> DataFrame:
    """Return the non-empty cells at every level, each with its counts, bounding box and a ``sample`` point."""
    level = F.col("level")
    coordinate_aggs = (
        agg_func(axis).alias(f"{prefix}_{axis}")
        for prefix, agg_func in (("min", F.min), ("max", F.max), ("sample", F.first))
        for axis in _AXES
    )
    return (
        points.withColumns(cartesian_km(F.col("lat"), F.col("lon")))
        .withColumn("level", F.explode(F.sequence(F.lit(1), F.lit(_GRID_LEVELS))))
        .groupBy(
            "level",
            _grid_cell_id(level - 1).alias("parent"),
            _grid_cell_id(level).alias("cell"),
        )
        .agg(
            F.count("*").alias("n_points"),
            F.sum("n_sites").alias("n_sites"),
            *coordinate_aggs,
        )
    )


def _traverse_grid(
    places: DataFrame, cells: DataFrame, depth: int, chord_radius: float
) -> DataFrame:
    """Pair each place with its remaining candidate cells at ``depth``, identified by ``parent``.

    ``counted`` is the number of sites in cells found entirely within the radius during traversal, and
    ``counting`` flags cells whose sites still need to be counted.
    """

    def euclidean_norm(components: Iterable[Column]) -> Column:
        return F.sqrt(sum(component * component for component in components))

    box_offsets = [
        (F.col(f"min_{axis}") - F.col(axis), F.col(axis) - F.col(f"max_{axis}"))
        for axis in _AXES
    ]
    needs_counting = F.col("counting")
    is_inside = F.col("inside")
    min_distance = F.col("near")
    place_window = Window.partitionBy("place")
    distance_cols = {
        "near": euclidean_norm(
            F.greatest(*offsets, F.lit(0.0)) for offsets in box_offsets
        )
        - _TOLERANCE_KM,
        "inside": needs_counting
        & (
            euclidean_norm(F.least(*offsets) for offsets in box_offsets) + _TOLERANCE_KM
            < chord_radius
        ),
        "to_sample": euclidean_norm(
            F.col(f"sample_{axis}") - F.col(axis) for axis in _AXES
        ),
    }
    state_updates = {
        "parent": F.col("cell"),
        "best": F.min("to_sample").over(place_window),
        "counted": F.col("counted")
        + F.sum(is_inside.cast("int") * F.col("n_sites")).over(place_window),
        "counting": needs_counting & ~is_inside & (min_distance <= chord_radius),
    }
    is_candidate = needs_counting | (min_distance <= F.col("best"))

    initial_state = {
        "parent": _grid_cell_id(F.lit(0)),
        "counting": F.lit(True),
        "counted": F.lit(0),
    }
    frontier = places.withColumns(
        {**cartesian_km(F.col("lat"), F.col("lon")), **initial_state}
    )
    for level in range(1, depth + 1):
        children = frontier.join(cells.filter(F.col("level") == level), "parent")
        frontier = (
            children.withColumns(distance_cols)
            .withColumns(state_updates)
            .filter(is_candidate)
            .select(*frontier.columns)
        )
    return frontier
