"""Validate staged files and extract their headers and data records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vialhouse.functions.delimited import (
    count_fields,
    parse_field_values,
    is_well_formed,
)
from vialhouse.operators.record_files import get_block_id, filter_csv_records
from vialhouse.schemas import FILE_KEY

_BLOCK_KEY = [*FILE_KEY, "block"]


def validate_blocks(records: DataFrame) -> DataFrame:
    """Validate staged files in a single pass, returning one row per block of records with its file's metadata.

    ``n_before`` counts the file's non-empty records before the block. ``header`` is the file's first
    non-empty record, located at ``header_pos`` and parsed into ``names``; ``n_rows`` counts the data rows.
    ``fault`` is ``malformed``, ``too_wide`` (a row has more fields than the header), ``no_rows`` or null.
    """
    record = F.col("record")
    blocks = (
        filter_csv_records(records)
        .groupBy(*FILE_KEY, get_block_id("record_pos").alias("block"))
        .agg(
            F.count_if(record != "").alias("n_records"),
            F.min(F.when(record != "", F.struct("record_pos", "record"))).alias(
                "opening"
            ),
            F.bool_and(is_well_formed(record)).alias("well_formed"),
            F.max(count_fields(record)).alias("widest"),
        )
    )
    running_window = Window.partitionBy(*FILE_KEY).orderBy("block")
    file_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    validation_error = (
        F.when(~F.col("well_formed"), "malformed")
        .when(F.col("n_records") < 2, "no_rows")
        .when(F.col("widest") > F.size("names"), "too_wide")
    )
    return (
        blocks.withColumns(
            {
                "first_block": F.row_number().over(running_window) == 1,
                "n_before": F.sum("n_records").over(running_window)
                - F.col("n_records"),
                "n_records": F.sum("n_records").over(file_window),
                "opening": F.min("opening").over(file_window),
                "well_formed": F.bool_and("well_formed").over(file_window),
                "widest": F.max("widest").over(file_window),
            }
        )
        .withColumns(
            {
                "header_pos": F.col("opening.record_pos"),
                "header": F.col("opening.record"),
            }
        )
        .withColumns(
            {
                "names": parse_field_values(F.col("header")),
                "n_rows": F.greatest(F.col("n_records") - 1, F.lit(0)),
            }
        )
        .withColumn("fault", validation_error)
        .drop("n_records", "opening", "well_formed", "widest")
    )


def summarize_files(blocks: DataFrame) -> DataFrame:
    """Reduce the output of ``validate_blocks`` to one row per file."""
    return blocks.filter("first_block").select(*FILE_KEY, "names", "n_rows", "fault")


def get_valid_records(records: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the data records of files that passed validation, joined with their block metadata."""
    nonempty_records = records.filter(F.col("record") != "").withColumn(
        "block", get_block_id("record_pos")
    )
    joined = nonempty_records.join(blocks.filter(F.col("fault").isNull()), _BLOCK_KEY)
    return joined.filter(F.col("record_pos") > F.col("header_pos"))


def with_row_ids(records: DataFrame) -> DataFrame:
    """Add a consecutive ``id``, starting at 1 per file, to the output of ``get_valid_records``.

    Rows are numbered within each block, then offset by the number of data records in preceding blocks.
    """
    block_row_number = F.row_number().over(
        Window.partitionBy(*_BLOCK_KEY).orderBy("record_pos")
    )
    return records.withColumn(
        "id", F.greatest(F.col("n_before") - 1, F.lit(0)) + block_row_number
    )
