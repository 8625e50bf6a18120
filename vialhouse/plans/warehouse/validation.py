"""Strict load validation: a single invalid record rejects the entire file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vialhouse.operators.binding import (
    filter_by_datasets,
    build_record_error,
    with_validation_errors,
)
from vialhouse.operators.record_files import get_data_records, position_range_aggs
from vialhouse.schemas import DATASETS, FILE_KEY, Dataset
from vialhouse.sources.inputs import read_records
from vialhouse.sources.tables import Warehouse

# Record validation failure reasons, in descending order of severity.
_FAULT_REASONS = ("malformed", "width", "bad_value", "too_long")


def validate_files(records: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    """Return one row per dataset file: position range, ``n_records`` excluding the header, and ``fault`` or null.

    The header is validated like any other record, and a file is invalid if its last invalid record comes
    after its first record. This needs a single aggregation and avoids a join to locate the header.
    """
    reason = F.get("faults", 0)["reason"]
    last_error_aggs = (
        F.max(F.when(reason == name, F.col("record_pos"))).alias(name)
        for name in _FAULT_REASONS
    )
    reject_reason = F.coalesce(
        F.when(F.col("n_records") == 0, "no_rows"),
        *(F.when(F.col(name) > F.col("first_pos"), name) for name in _FAULT_REASONS),
    )
    grouped_by_file = with_validation_errors(
        filter_by_datasets(records, datasets), datasets
    ).groupBy(*FILE_KEY)
    file_stats = grouped_by_file.agg(
        *position_range_aggs(), (F.count("*") - 1).alias("n_records"), *last_error_aggs
    )
    return file_stats.withColumn("fault", reject_reason).drop(*_FAULT_REASONS)


def build_reject_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine every record that fails a load and return the validation errors for publishers to fix."""
    invalid_records = get_invalid_records(
        read_records(spark, data_dir, "transformed_records")
    )
    quarantine = (
        Warehouse(spark, warehouse_dir).table("quarantine").replace(invalid_records)
    )
    return quarantine.select(*FILE_KEY, "record_pos", F.inline("faults"))


def get_invalid_records(
    records: DataFrame, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Return invalid data records unchanged, with their ``faults``. A file with no data yields a null ``record``."""
    records = filter_by_datasets(records, datasets)
    file_ranges = records.groupBy(*FILE_KEY).agg(*position_range_aggs())
    invalid_records = get_data_records(
        with_validation_errors(records, datasets).filter(F.size("faults") > 0),
        file_ranges,
    )
    empty_files = file_ranges.filter(F.col("first_pos") == F.col("last_pos")).select(
        *FILE_KEY,
        F.col("first_pos").alias("record_pos"),
        build_record_error("no_rows").alias("faults"),
    )
    return invalid_records.select(
        *FILE_KEY, "record_pos", "record", "faults"
    ).unionByName(empty_files, allowMissingColumns=True)
