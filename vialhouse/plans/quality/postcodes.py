"""Repair postcodes that were corrupted by being parsed as numbers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vialhouse.functions.directory import repair_postcode
from vialhouse.operators.rows import filter_not_null
from vialhouse.sources.inputs import read_tables


def postcode_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each centre's repaired postcode and most likely department."""
    return assign_center_departments(
        *read_tables(spark, data_dir, "centers", "gazetteer")
    )


def assign_center_departments(centers: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Assign each centre a department based on its repaired postcode.

    A postcode spanning several departments maps to the one containing the most of its communes.
    Ties are broken by the lowest department code.
    """
    department_lookup = (
        filter_not_null(gazetteer, "code_departement")
        .groupBy(
            repair_postcode(F.col("code_postal")).alias("postcode"), "code_departement"
        )
        .agg(F.count_distinct("code_commune_insee").alias("n_communes"))
        .groupBy("postcode")
        .agg(
            F.min_by(
                "code_departement", F.struct(-F.col("n_communes"), "code_departement")
            ).alias("code_departement"),
            F.count("*").alias("n_departments"),
        )
    )
    repaired_df = (
        centers.select("gid", "com_cp")
        .distinct()
        .withColumn("postcode", repair_postcode(F.col("com_cp")))
    )
    # Safe to broadcast: there are at most 100,000 five-digit postcodes.
    joined_df = repaired_df.join(
        F.broadcast(department_lookup), "postcode", "left"
    ).fillna({"n_departments": 0})
    return joined_df.select(
        "gid", "com_cp", "postcode", "code_departement", "n_departments"
    )
