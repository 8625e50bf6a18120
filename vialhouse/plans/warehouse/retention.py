"""Expire old archive snapshots while retaining each source's latest valid snapshot."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vialhouse.functions.dates import is_in_dates, run_date
from vialhouse.operators.record_files import position_range_aggs, join_file_metadata
from vialhouse.operators.rows import collect_distinct_dates
from vialhouse.plans.warehouse.archive import (
    SNAPSHOT_KEY,
    archive_files,
    archive_name,
    get_archive_table,
)
from vialhouse.plans.warehouse.load import get_latest_valid_files
from vialhouse.plans.warehouse.validation import validate_files
from vialhouse.schemas import DATASETS
from vialhouse.sources.inputs import read_table
from vialhouse.sources.scratch import frees_scratch, materialize
from vialhouse.sources.tables import Table, Warehouse

log = logging.getLogger(__name__)


def archive_and_expire_snapshots(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    keep_days: int = 2,
) -> DataFrame:
    """Archive the transformed files, expire old snapshots and return each snapshot's retention action."""
    archive = get_archive_table(Warehouse(spark, warehouse_dir))
    archive_files(read_table(spark, data_dir, "transformed_records"), archive)
    return expire_snapshots(archive, keep_days)


@frees_scratch
def expire_snapshots(archive: Table, keep_days: int) -> DataFrame:
    """Retain the archive's last ``keep_days`` days (``recent``) and each feed's latest valid snapshot (``needed``).

    All other snapshots are ``expired``. Their partitions are rewritten and committed before anything is deleted,
    so retained snapshots stay readable after an interruption. Superseded directories written by this run are
    then deleted. This job does not own those from earlier runs, so they remain listed in ``unused_folders``.
    """
    if keep_days < 1:
        raise ValueError("At least one day must be kept")
    records = archive.read()
    key_columns = list(SNAPSHOT_KEY)
    snapshots = materialize(
        records.groupBy(key_columns).agg(
            *position_range_aggs(), F.count("*").alias("n_before")
        )
    )
    latest_date = F.lit(
        snapshots.agg(F.max("execution_date").cast("string")).first()[0]
    ).cast("date")
    latest_valid_files = get_latest_valid_files(
        validate_files(records, DATASETS)
    ).withColumn("execution_date", run_date())
    is_recent = F.datediff(latest_date, "execution_date") < keep_days
    action = F.coalesce(F.when(is_recent, "recent"), "action", F.lit("expired"))
    snapshots = snapshots.join(
        latest_valid_files.select(*key_columns, F.lit("needed").alias("action")),
        key_columns,
        "left",
    )
    snapshots = materialize(snapshots.withColumn("action", action))

    is_expired = F.col("action") == "expired"
    if affected_dates := collect_distinct_dates(
        snapshots.filter(is_expired), F.col("execution_date")
    ):
        retained_records = join_file_metadata(
            records.filter(is_in_dates("execution_date", affected_dates)),
            snapshots.filter(~is_expired),
            key_columns,
        )
        archive.replace_partitions(
            retained_records.select(*records.columns), also=affected_dates
        )
    archive.free_superseded()
    if unused_dirs := archive.unused_folders():
        log.warning(
            "Folders of earlier runs that may now be removed: %s",
            ", ".join(unused_dirs),
        )

    remaining_counts = (
        archive.read().groupBy(key_columns).agg(F.count("*").alias("n_after"))
    )
    summary = (
        snapshots.join(remaining_counts, key_columns, "left")
        .fillna(0, "n_after")
        .withColumn("archive_name", archive_name())
    )
    return summary.select(
        "source_id", "archive_name", "execution_date", "action", "n_before", "n_after"
    )
