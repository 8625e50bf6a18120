"""Delivery tracking and change detection for registered sources."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vialhouse.functions.dates import run_date
from vialhouse.operators.payloads import DELIVERY_ORDER, filter_decodable
from vialhouse.operators.rows import get_latest_records
from vialhouse.schemas import INPUTS
from vialhouse.sources.inputs import read_files, read_table, read_tables
from vialhouse.sources.landing import DOWNLOADS, read_downloads
from vialhouse.sources.scratch import materialize
from vialhouse.sources.tables import Table, Warehouse

# Maximum delay after the logical run time before a file counts as late.
GRACE_PERIOD = timedelta(seconds=3600)


def import_downloads(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load a landing directory into the ``feed_sources`` and ``feed_files`` tables and list the new files.

    The directory contains the ``sources.csv`` registry, the ``downloads.csv`` log and a ``files`` subdirectory.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    sources, downloads = (
        spark.read.csv(
            f"{data_dir}/{name}.csv", schema, header=True, escape='"', mode="FAILFAST"
        )
        for name, schema in (
            ("sources", INPUTS["feed_sources"]),
            ("downloads", DOWNLOADS),
        )
    )
    warehouse.table("feed_sources").replace(sources)
    files_table = warehouse.table("feed_files")
    if files_table.exists():
        downloads = downloads.join(files_table.read(), "file_id", "left_anti")
    files_table.append(read_downloads(downloads, f"{data_dir}/files"))
    return downloads


def manifest_ingest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Record a delivery status for every registered source and run date, and report failed deliveries."""
    warehouse = Warehouse(spark, warehouse_dir)
    statuses = check_deliveries(
        *read_tables(spark, data_dir, "feed_sources", "feed_files")
    )
    deliveries = warehouse.table("deliveries").replace(statuses)
    is_failed = F.col("status").isin("missing", "transport_error", "empty")
    warehouse.report("failed_deliveries", deliveries.filter(is_failed))
    return deliveries.drop("uri")


def check_deliveries(
    sources: DataFrame, files: DataFrame, grace_period: timedelta = GRACE_PERIOD
) -> DataFrame:
    """Classify each source's latest attempt per day, left-joining from the registry to include missing deliveries."""
    attempts = files.withColumn("run_date", run_date())
    attempt = F.struct(
        "file_id",
        F.octet_length("content").cast("bigint").alias("n_bytes"),
        (F.col("received_at") > F.col("run_time") + grace_period).alias("late"),
    )
    delivered = attempts.groupBy("source_id", "run_date").agg(
        F.count("*").alias("n_attempts"),
        F.max_by(attempt, F.struct(*DELIVERY_ORDER)).alias("last"),
    )
    run_dates = attempts.agg(F.collect_set("run_date")).scalar()
    expected = sources.withColumn("run_dates", run_dates).withColumn(
        "run_date", F.explode("run_dates")
    )
    status = (
        F.when(F.col("n_attempts").isNull(), "missing")
        .when(F.col("last.n_bytes").isNull(), "transport_error")
        .when(F.col("last.n_bytes") == 0, "empty")
        .when(F.col("last.late"), "late")
        .otherwise("ok")
    )
    return expected.join(delivered, ["source_id", "run_date"], "left").select(
        "source_id",
        "run_date",
        "dataset",
        F.coalesce("n_attempts", F.lit(0)).alias("n_attempts"),
        "last.file_id",
        "last.n_bytes",
        status.alias("status"),
        "uri",
    )


def changed_sources(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare each source's latest text hash with the stored hash, and persist the new hashes."""
    sources = read_table(spark, data_dir, "feed_sources")
    files = read_files(spark, data_dir)
    registry = Warehouse(spark, warehouse_dir).table("checked_sources")
    if registry.exists():
        sources = with_previous_hashes(sources, registry.read(), "previous_hash")
    statuses = materialize(detect_hash_changes(sources, files))
    upsert_hashes(
        registry,
        statuses.withColumn("previous_hash", F.col("stored_hash")).select(
            *sources.columns
        ),
    )
    return statuses.select("source_id", "file_id", "status", "stored_hash")


def detect_hash_changes(sources: DataFrame, files: DataFrame) -> DataFrame:
    """Add each source's latest decodable ``file_id``, its change ``status`` and the hash to store."""
    latest_files = get_latest_records(
        filter_decodable(files), ["source_id"], ["file_id", "text_md5"], DELIVERY_ORDER
    )
    status = (
        F.when(F.col("file_id").isNull(), "no_file")
        .when(F.col("text_md5") == F.col("previous_hash"), "unchanged")
        .otherwise("changed")
    )
    return sources.join(latest_files, "source_id", "left").withColumns(
        {"status": status, "stored_hash": F.coalesce("text_md5", "previous_hash")}
    )


def with_previous_hashes(
    sources: DataFrame, known_hashes: DataFrame, hash_column: str
) -> DataFrame:
    """Override ``previous_hash`` for the sources that have a hash in ``known_hashes``."""
    hashes = known_hashes.select("source_id", F.col(hash_column).alias("_hash"))
    joined = sources.join(hashes, "source_id", "left")
    return joined.withColumn(
        "previous_hash", F.coalesce("_hash", "previous_hash")
    ).select(*sources.columns)


def upsert_hashes(registry: Table, sources: DataFrame) -> None:
    """Upsert new and changed sources into the registry, leaving other rows untouched."""
    registry.upsert(
        sources.subtract(registry.read()) if registry.exists() else sources,
        ["source_id"],
    )
