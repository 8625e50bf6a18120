"""Archive daily file snapshots and compute the changes between consecutive runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vialhouse.functions.dates import is_in_dates, run_date
from vialhouse.operators.record_files import (
    filter_csv_records,
    get_data_records,
    position_range_aggs,
    join_file_metadata,
    with_previous_file,
)
from vialhouse.operators.rows import (
    collect_distinct_dates,
    get_latest_records,
    filter_newer_records,
)
from vialhouse.schemas import FILE_KEY
from vialhouse.sources.inputs import read_records, read_table
from vialhouse.sources.scratch import materialize
from vialhouse.sources.tables import Table, Warehouse

# The archive stores one file per key: the latest file of that day.
SNAPSHOT_KEY = ("source_id", "file_name", "execution_date")


def get_archive_table(warehouse: Warehouse) -> Table:
    """Return the archive table, partitioned by run date."""
    return warehouse.table("archive", "execution_date")


def archive_name() -> Column:
    """Build a snapshot's file name by inserting its date before the extension."""
    stem = F.regexp_replace("file_name", r"\.csv\z", "")
    return F.concat(
        stem, F.lit("_"), F.col("execution_date").cast("string"), F.lit(".csv")
    )


def snapshot_archive(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Archive the transformed files by run date, then read the archive back and summarize it."""
    archive = get_archive_table(Warehouse(spark, warehouse_dir))
    archive_files(read_table(spark, data_dir, "transformed_records"), archive)
    return (
        archive.read()
        .groupBy(*SNAPSHOT_KEY, "run_time")
        .agg(
            F.count("*").alias("n_records"), F.sum(F.length("record")).alias("n_chars")
        )
        .withColumn("archive_name", archive_name())
        .select(
            "source_id",
            "archive_name",
            "execution_date",
            "run_time",
            "n_records",
            "n_chars",
        )
    )


def archive_files(records: DataFrame, archive: Table) -> None:
    """Upsert the latest file per source and day, unless the same or a later run is already archived."""
    files = (
        filter_csv_records(records)
        .groupBy(*FILE_KEY)
        .agg(*position_range_aggs())
        .withColumn("execution_date", run_date())
    )
    latest_files = get_latest_records(
        files, SNAPSHOT_KEY, ["run_time", "first_pos", "last_pos"], ["run_time"]
    )
    if archive.exists():
        archived_records = archive.read().filter(
            is_in_dates("execution_date", collect_distinct_dates(records, run_date()))
        )
        latest_files = filter_newer_records(
            latest_files, archived_records, SNAPSHOT_KEY, ["run_time"]
        )
    archive.upsert(
        join_file_metadata(records, latest_files).select(
            *records.columns, "execution_date"
        ),
        SNAPSHOT_KEY,
    )


def feed_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff full daily snapshots and return the records added to or removed from each file."""
    return diff_files(read_records(spark, data_dir, "transformed_records"))


def diff_files(records: DataFrame) -> DataFrame:
    """Return the record bodies whose counts differ between a file and its previous version.

    The body excludes the first and last fields (the id and run timestamp), which change between runs.
    A record appears in at most two comparisons, so a single aggregation replaces a self-join.
    """
    files = filter_csv_records(records).groupBy(*FILE_KEY).agg(*position_range_aggs())
    file_pairs = with_previous_file(files, "first_pos", "last_pos").filter(
        F.col("previous").isNotNull()
    )
    diff_sides = F.posexplode(
        F.array("previous", F.struct("run_time", "first_pos", "last_pos"))
    ).alias("side", "file")
    exploded_pairs = file_pairs.select(
        "source_id", "file_name", F.col("run_time").alias("later_run"), diff_sides
    )
    data_fields = F.regexp_extract("record", r"(?s)\A[^,]*+,(.*),", 1)
    body = F.when(F.col("record").rlike(r"\A[^,]*+,[^,]*+,"), data_fields).otherwise(
        F.col("record")
    )
    return (
        get_data_records(
            records, materialize(exploded_pairs.select("*", "file.*").drop("file"))
        )
        .groupBy(
            "source_id",
            "file_name",
            F.col("later_run").alias("run_time"),
            body.alias("body"),
        )
        .agg(
            F.count_if(F.col("side") == 0).alias("n_before"),
            F.count_if(F.col("side") == 1).alias("n_after"),
        )
        .filter(F.col("n_before") != F.col("n_after"))
    )
