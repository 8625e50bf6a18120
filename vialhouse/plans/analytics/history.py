"""Change history of the centre directory, derived from archived snapshots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vialhouse.functions.directory import url_host
from vialhouse.operators.rows import get_latest_records, filter_not_null
from vialhouse.plans.marts.dimensions import TRACKED_COLUMNS
from vialhouse.sources.inputs import read_table
from vialhouse.sources.tables import Warehouse


def deduplicate_snapshot_entries(archive_df: DataFrame, *columns: str) -> DataFrame:
    """Keep the latest row per ``gid`` and snapshot, so per-centre windows are bounded by the snapshot count."""
    return get_latest_records(
        filter_not_null(archive_df, "gid"), ["gid", "execution_date"], columns, ["id"]
    )


def center_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history, with one row per version of a centre's tracked attributes."""
    history_df = build_center_versions(read_table(spark, data_dir, "center_archive"))
    return Warehouse(spark, warehouse_dir).table("center_history").replace(history_df)


def build_center_versions(archive_df: DataFrame) -> DataFrame:
    """Build versions that end when a tracked attribute changes or the centre is missing from a snapshot.

    ``valid_to`` is the first snapshot date on which the version no longer applies, or null if it is current.
    """
    center_window = Window.partitionBy("gid").orderBy("execution_date")
    expected_record = F.lag(
        F.struct(F.col("next_date").alias("execution_date"), *TRACKED_COLUMNS)
    ).over(center_window)
    is_same_version = F.struct("execution_date", *TRACKED_COLUMNS).eqNullSafe(
        expected_record
    )
    return (
        _with_snapshot_sequence(
            deduplicate_snapshot_entries(archive_df, *TRACKED_COLUMNS), archive_df
        )
        .withColumn("starts", ~is_same_version)
        .withColumn("version", F.count_if("starts").over(center_window).cast("int"))
        .groupBy("gid", "version", *TRACKED_COLUMNS)
        .agg(
            F.min("execution_date").alias("valid_from"),
            F.max_by("next_date", "execution_date").alias("valid_to"),
        )
        .select("gid", "version", "valid_from", "valid_to", *TRACKED_COLUMNS)
    )


def provider_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count centres that joined, left or stayed with each booking host between consecutive snapshots."""
    return count_provider_switches(read_table(spark, data_dir, "center_archive"))


def count_provider_switches(archive_df: DataFrame) -> DataFrame:
    """Count host transitions, using ``(none)`` for missing or invalid URLs and ``(absent)`` for unlisted centres."""
    host = F.coalesce(url_host(F.col("rdv_site_web")), F.lit("(none)"))
    entries_df = _with_snapshot_sequence(
        deduplicate_snapshot_entries(archive_df, "rdv_site_web").withColumn(
            "host", host
        ),
        archive_df,
    )
    # Each entry is the source of the transition to the next snapshot and the target of the one from the previous.
    transitions = F.posexplode(
        F.array("next_date", F.when(~F.col("is_first"), F.col("execution_date")))
    )
    host_aggregations = (
        F.coalesce(
            F.max(F.when(F.col("side") == side, F.col("host"))), F.lit("(absent)")
        ).alias(name)
        for side, name in enumerate(("from_host", "to_host"))
    )
    return (
        entries_df.select("gid", "host", transitions.alias("side", "step_date"))
        .filter(F.col("step_date").isNotNull())
        .groupBy("gid", F.col("step_date").alias("execution_date"))
        .agg(*host_aggregations)
        .groupBy("execution_date", "from_host", "to_host")
        .agg(F.count("*").alias("n_centers"))
    )


def _with_snapshot_sequence(entries_df: DataFrame, archive_df: DataFrame) -> DataFrame:
    """Add the next snapshot date and a flag for entries in the archive's first snapshot."""
    snapshots_df = (
        archive_df.agg(F.sort_array(F.collect_set("execution_date")).alias("dates"))
        .select("dates", F.posexplode("dates").alias("index", "execution_date"))
        .select(
            "execution_date",
            F.get("dates", F.col("index") + 1).alias("next_date"),
            (F.col("index") == 0).alias("is_first"),
        )
    )
    # Safe to broadcast: there is at most one snapshot per calendar day.
    return entries_df.join(F.broadcast(snapshots_df), "execution_date")
