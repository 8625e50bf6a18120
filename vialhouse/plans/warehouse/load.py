"""Load transformed files into the six typed base tables.

Each file is a full snapshot of its source. A base table holds the rows of each source's latest
valid file, so a source's existing rows are retained if its new file is invalid or missing.
"""

from collections.abc import Sequence
from contextlib import nullcontext
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vialhouse.operators.binding import to_typed_rows
from vialhouse.operators.record_files import get_data_records
from vialhouse.operators.rows import get_latest_records, filter_newer_records
from vialhouse.plans.warehouse.validation import validate_files
from vialhouse.schemas import (
    ALLOCATIONS,
    APPOINTMENTS,
    CENTERS,
    COVERAGE,
    DATASETS,
    FILE_KEY,
    GAZETTEER,
    STOCK,
    Dataset,
)
from vialhouse.session import run_concurrently
from vialhouse.sources.inputs import read_records, read_table
from vialhouse.sources.scratch import frees_scratch, materialize, temporary
from vialhouse.sources.tables import Table, Warehouse

_FEED_KEY = ("source_id", "file_name")


def load_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all six base tables and reconcile each file against the stored rows."""
    return load_all(
        read_records(spark, data_dir, "transformed_records"),
        Warehouse(spark, warehouse_dir),
    )


def load_all(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load the six base tables and report each file as ``current``, ``superseded`` or ``rejected``."""
    files = load_files(records, DATASETS, warehouse)
    stored_counts = _read_row_lineage(warehouse, DATASETS).groupBy(*FILE_KEY).count()
    status = (
        F.when(F.col("fault").isNotNull(), "rejected")
        .when(F.col("count") > 0, "current")
        .otherwise("superseded")
    )
    return files.join(stored_counts, list(FILE_KEY), "left").select(
        *FILE_KEY,
        F.substring_index("file_name", "_ds", 1).alias("stem"),
        status.alias("status"),
        "n_records",
        F.coalesce("count", F.lit(0)).alias("n_stored"),
    )


def load_appointments(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load and return the weekly appointment counts."""
    return _load_dataset(spark, data_dir, warehouse_dir, APPOINTMENTS)


def load_centers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load and return the centre directory. Free-text fields may span multiple lines."""
    return _load_dataset(spark, data_dir, warehouse_dir, CENTERS)


def load_allocations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load and return the dose allocations. The three measures are stored as unvalidated strings."""
    return _load_dataset(spark, data_dir, warehouse_dir, ALLOCATIONS)


def load_stock(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load and return the daily stock readings."""
    return _load_dataset(spark, data_dir, warehouse_dir, STOCK)


def load_geo(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load and return the gazetteer of communes and postcodes."""
    return _load_dataset(spark, data_dir, warehouse_dir, GAZETTEER)


def load_coverage(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load and return the vaccination coverage. Text fields are limited to 255 characters."""
    return _load_dataset(spark, data_dir, warehouse_dir, COVERAGE)


@frees_scratch
def table_append(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append the current gazetteer files to a table seeded from the gazetteer, without deduplicating.

    Returns, per postcode, the row counts before and after the append and the resulting number of communes.
    """
    gazetteer = read_table(spark, data_dir, "gazetteer")
    records = read_records(spark, data_dir, "transformed_records")
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table("gazetteer_extended")
    existing_rows, files = run_concurrently(
        spark,
        lambda: table.create_if_absent(gazetteer),
        lambda: materialize(validate_files(records, [GAZETTEER])),
    )
    new_rows = to_typed_rows(
        get_data_records(records, get_latest_valid_files(files)), GAZETTEER
    )
    run_concurrently(
        spark, lambda: table.append(new_rows), lambda: report_rejected(warehouse, files)
    )

    rows = (
        table.read()
        .withColumn("after", F.lit(True))
        .unionByName(existing_rows.withColumn("after", F.lit(False)))
    )
    return rows.groupBy("code_postal").agg(
        F.count_if(~F.col("after")).alias("n_before"),
        F.count_if("after").alias("n_after"),
        F.count_distinct("code_commune_insee").alias("n_communes"),
    )


def get_base_table(warehouse: Warehouse, dataset: Dataset) -> Table:
    """Return the dataset's base table, bucketed by source so a load rewrites only the affected buckets."""
    return warehouse.bucketed_table(dataset.table, "source_id")


def load_files(
    records: DataFrame, datasets: Sequence[Dataset], warehouse: Warehouse
) -> DataFrame:
    """Upsert the latest valid files into the datasets' base tables and return each file's validation result."""
    files = materialize(validate_files(records, datasets))
    files_to_load = get_latest_valid_files(files)
    existing_datasets = [
        dataset for dataset in datasets if warehouse.table(dataset.table).exists()
    ]
    if existing_datasets:
        files_to_load = filter_newer_records(
            files_to_load,
            _read_row_lineage(warehouse, existing_datasets),
            _FEED_KEY,
            ["run_time"],
        )
    new_records = get_data_records(records, files_to_load).select(*FILE_KEY, "record")

    def upsert_dataset(staged_records: DataFrame, dataset: Dataset) -> None:
        get_base_table(warehouse, dataset).upsert(
            to_typed_rows(staged_records, dataset, "source_id", "run_time"),
            ["source_id"],
        )

    # For multiple tables, partition the records by file name in one pass so each load reads only its own data.
    with (
        temporary(new_records, "file_name")
        if len(datasets) > 1
        else nullcontext(new_records)
    ) as staged_records:
        load_tasks = (
            partial(upsert_dataset, staged_records, dataset) for dataset in datasets
        )
        run_concurrently(
            warehouse.spark, *load_tasks, partial(report_rejected, warehouse, files)
        )
    return files


def get_latest_valid_files(files: DataFrame) -> DataFrame:
    """Return each source's latest valid file with its record position range."""
    valid_files = files.filter(F.col("fault").isNull())
    return get_latest_records(
        valid_files, _FEED_KEY, ["run_time", "first_pos", "last_pos"], ["run_time"]
    )


def report_rejected(warehouse: Warehouse, files: DataFrame) -> None:
    """Write a report of the rejected files and their validation error types."""
    warehouse.report(
        "rejected_files",
        files.filter(F.col("fault").isNotNull()).select(*FILE_KEY, "fault"),
    )


@frees_scratch
def _load_dataset(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, dataset: Dataset
) -> DataFrame:
    warehouse = Warehouse(spark, warehouse_dir)
    load_files(
        read_records(spark, data_dir, "transformed_records"), [dataset], warehouse
    )
    return warehouse.table(dataset.table).read().drop("run_time")


def _read_row_lineage(warehouse: Warehouse, datasets: Sequence[Dataset]) -> DataFrame:
    """Return the source file key of each stored row."""
    tables = (
        warehouse.table(dataset.table)
        .read()
        .withColumn("file_name", F.lit(dataset.file_name))
        .select(*FILE_KEY)
        for dataset in datasets
    )
    return reduce(DataFrame.union, tables)
