"""Backfill point-in-time appointment snapshots for each run date by replaying past loads."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vialhouse.functions.dates import run_date
from vialhouse.operators.binding import to_typed_rows
from vialhouse.operators.record_files import get_data_records
from vialhouse.operators.rows import collect_distinct_dates, get_latest_records
from vialhouse.plans.warehouse.validation import validate_files
from vialhouse.schemas import APPOINTMENTS, Dataset
from vialhouse.sources.inputs import read_records
from vialhouse.sources.scratch import materialize
from vialhouse.sources.tables import Warehouse


def backfill_daily_loads(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    only: date | None = None,
) -> DataFrame:
    """Write an appointments snapshot for every run date (or just ``only``) and return weekly totals per snapshot."""
    records = read_records(spark, data_dir, "transformed_records")
    snapshots = replay_loads(
        records, APPOINTMENTS, Warehouse(spark, warehouse_dir), [only] if only else None
    )
    is_stale = (run_date() < F.col("run_date")).alias("stale")
    return (
        snapshots.groupBy("run_date", "date_debut_semaine", "source_id", is_stale)
        .agg(F.count("*").alias("n_rows"), F.sum("nb").alias("nb"))
        .groupBy("run_date", "date_debut_semaine")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("nb").alias("nb"),
            F.count("*").alias("n_sources"),
            F.count_if("stale").alias("n_stale_sources"),
        )
    )


def replay_loads(
    records: DataFrame,
    dataset: Dataset,
    warehouse: Warehouse,
    dates: Sequence[date] | None = None,
) -> DataFrame:
    """Rebuild the snapshots for ``dates`` (default: all run dates) and return the snapshot table.

    A valid file is effective from its run date until the source's next valid file. Each file is validated
    and parsed once, regardless of how many dates it covers, and a single job writes all partitions.
    """
    files = materialize(
        validate_files(records, [dataset]).withColumn("since", run_date())
    )
    dates = collect_distinct_dates(files, F.col("since")) if dates is None else dates
    daily_files = get_latest_records(
        files.filter(F.col("fault").isNull()),
        ["source_id", "file_name", "since"],
        ["run_time", "first_pos", "last_pos"],
        ["run_time"],
    ).withColumn(
        "until", F.lead("since").over(Window.partitionBy("source_id").orderBy("since"))
    )
    effective_dates = F.filter(
        F.lit([str(day) for day in dates]).cast("array<date>"),
        lambda day: (day >= F.col("since"))
        & (F.col("until").isNull() | (day < F.col("until"))),
    )
    effective_files = daily_files.withColumn("run_date", effective_dates).filter(
        F.size("run_date") > 0
    )
    rows = to_typed_rows(
        get_data_records(records, effective_files),
        dataset,
        "run_date",
        "source_id",
        "run_time",
    )
    snapshots = warehouse.table(f"{dataset.table}_snapshots", "run_date")
    snapshots.replace_partitions(
        rows.withColumn("run_date", F.explode("run_date")), also=dates
    )
    return snapshots.read()
