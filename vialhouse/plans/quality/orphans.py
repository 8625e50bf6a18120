"""Classify and resolve orphan centre ids, which appear in the fact tables but not in the directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vialhouse.functions.directory import clean_center_id
from vialhouse.operators.fuzzy import closest_names
from vialhouse.operators.rows import union_tables, filter_not_null
from vialhouse.sources.inputs import read_tables
from vialhouse.sources.scratch import materialize

# Maximum edit distance for fuzzy matching a centre name to a directory entry.
MAX_NAME_EDITS = 3


def orphan_center_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each orphan id in appointments and allocations with its row count, week range and reason."""
    return classify_orphans(
        *read_tables(
            spark, data_dir, "appointments", "allocations", "centers", "center_archive"
        )
    )


def classify_orphans(
    appointments: DataFrame,
    allocations: DataFrame,
    centers: DataFrame,
    archive: DataFrame,
) -> DataFrame:
    """Classify orphan ids by the reason they do not match the directory.

    An id is ``misspelt`` if it matches after cleaning, and ``retired`` if it matches only the archive.
    """
    week_column = "date_debut_semaine"
    id_stats = (
        union_tables(
            {"appointments": appointments, "allocations": allocations},
            "id_centre",
            week_column,
        )
        .groupBy("table_name", "id_centre")
        .agg(
            F.count("*").alias("n_rows"),
            F.min(week_column).alias("first_week"),
            F.max(week_column).alias("last_week"),
        )
    )
    known_ids = (
        union_tables({"centers": centers, "archive": archive}, "gid")
        .groupBy("gid")
        .agg(F.bool_or(F.col("table_name") == "centers").alias("listed"))
    )
    reason = (
        F.when(F.col("id_centre").isNull(), "null_id")
        .when(F.col("listed"), "misspelt")
        .when(~F.col("listed"), "retired")
        .otherwise("unknown")
    )
    return (
        _find_orphans(id_stats, centers)
        .join(
            known_ids,
            clean_center_id(F.col("id_centre")) == F.col("gid").cast("string"),
            "left",
        )
        .select(
            "table_name",
            "id_centre",
            reason.alias("reason"),
            "gid",
            "n_rows",
            "first_week",
            "last_week",
        )
    )


def orphan_center_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy match allocations with a missing or unknown id to centres by name and commune."""
    return match_orphans(*read_tables(spark, data_dir, "allocations", "centers"))


def match_orphans(
    allocations: DataFrame, centers: DataFrame, max_edits: int = MAX_NAME_EDITS
) -> DataFrame:
    """Match each distinct orphan to the ``gid`` with the closest name in its commune, ignoring case."""
    orphan_key = ["id_centre", "nom_centre", "commune_insee"]
    orphans = _find_orphans(
        allocations.groupBy(*orphan_key).agg(F.count("*").alias("n_rows")), centers
    )
    orphans = materialize(
        orphans.withColumns(
            {"group": F.col("commune_insee"), "name": _normalize_name("nom_centre")}
        )
    )
    candidates = filter_not_null(centers, "gid", "nom", "com_insee").select(
        F.col("com_insee").alias("group"),
        _normalize_name("nom").alias("name"),
        F.col("gid").alias("id"),
    )
    matches = closest_names(
        filter_not_null(orphans, "group", "name"), candidates, max_edits
    )
    joined_df = orphans.join(matches, ["group", "name"], "left")
    return joined_df.select(*orphan_key, "n_rows", F.col("id").alias("gid"), "distance")


def _find_orphans(df: DataFrame, centers: DataFrame) -> DataFrame:
    directory_ids = centers.select("gid").distinct()
    return df.join(
        directory_ids,
        df["id_centre"] == directory_ids["gid"].cast("string"),
        "left_anti",
    )


def _normalize_name(column: str) -> Column:
    return F.lower(F.trim(column))
