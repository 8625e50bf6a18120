"""Per-file operations on a table with one row per CSV record.

A single file can dominate the table, so to avoid skew, records are never shuffled by file alone.
File metadata is aggregated first and then joined to the records in blocks of adjacent positions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vialhouse.functions.dates import format_run_time
from vialhouse.operators.ordered import with_previous
from vialhouse.schemas import FILE_KEY

BLOCK_BITS = 18
_MAX_SALTS = 1 << 16


def filter_csv_records(records: DataFrame) -> DataFrame:
    """Keep records from ``.csv`` files, excluding others such as incomplete ``.csv.tmp`` files."""
    return records.filter(F.col("file_name").endswith(".csv"))


def get_block_id(position_col: str) -> Column:
    """Return the block ID for a position. Positions are unique within a file, which bounds the block size."""
    return F.shiftright(position_col, BLOCK_BITS)


def position_range_aggs() -> list[Column]:
    """Return the per-file ``first_pos`` and ``last_pos`` aggregates required by ``join_file_metadata``."""
    return [
        F.min("record_pos").alias("first_pos"),
        F.max("record_pos").alias("last_pos"),
    ]


def join_file_metadata(
    records: DataFrame, files: DataFrame, join_keys: Sequence[str] = FILE_KEY
) -> DataFrame:
    """Inner-join records to their file metadata, which must include the ``position_range_aggs`` columns.

    The join is salted by block, and a file's metadata is replicated only for the blocks it spans:
    a small file needs one row, while a large file is spread across many tasks.
    """
    first_block = get_block_id("first_pos")
    blocks = F.sequence(
        first_block, F.least(get_block_id("last_pos"), first_block + _MAX_SALTS - 1)
    )
    files = files.withColumn("_salt", F.explode(blocks)).withColumn(
        "_salt", F.pmod("_salt", _MAX_SALTS)
    )
    records = records.withColumn(
        "_salt", F.pmod(get_block_id("record_pos"), _MAX_SALTS)
    )
    return records.join(files, [*join_keys, "_salt"]).drop("_salt")


def get_data_records(records: DataFrame, files: DataFrame) -> DataFrame:
    """Join records to the given files with ``join_file_metadata`` and drop the header rows."""
    return join_file_metadata(records, files).filter(
        F.col("record_pos") > F.col("first_pos")
    )


def with_previous_file(files: DataFrame, *columns: str) -> DataFrame:
    """Add ``previous``, the ``run_time`` and ``columns`` of the preceding file with the same source and name."""
    run_minute = F.substring_index(format_run_time(), ":", 2)
    return with_previous(
        files,
        "previous",
        F.struct("run_time", *columns),
        group=["source_id", "file_name"],
        order=["run_time"],
        block=run_minute,
    )


def union_with_headers(
    files: DataFrame, records: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Union each file's ``header``, at position 0, with its data records, which are numbered from 1."""
    header_position = F.lit(0).cast("bigint").alias("record_pos")
    headers = files.select(
        *FILE_KEY, header_position, F.col("header").alias("record"), *passthrough_cols
    )
    return headers.unionByName(records.select(*headers.columns))
