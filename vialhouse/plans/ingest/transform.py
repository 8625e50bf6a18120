"""Transform job that adds the row ids and run timestamp required by the loads to staged files."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vialhouse.functions.dates import run_date, format_run_time
from vialhouse.functions.delimited import (
    format_record,
    count_index_columns,
    rewrite_fields,
    rewrite_clean_record,
    split_fields,
    drop_index_header,
)
from vialhouse.operators.record_files import union_with_headers
from vialhouse.plans.ingest import staging
from vialhouse.schemas import FILE_KEY
from vialhouse.session import run_concurrently
from vialhouse.sources.csv_files import export_records
from vialhouse.sources.inputs import read_records
from vialhouse.sources.scratch import frees_scratch, materialize
from vialhouse.sources.tables import Warehouse


def transform_staged_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Transform all valid staged files and return the stored records, excluding headers."""
    records = consume_staged(
        read_records(spark, data_dir, "staged_records"), Warehouse(spark, warehouse_dir)
    )
    return records.filter("record_pos > 0").select(
        *FILE_KEY, F.col("record_pos").alias("id"), "record"
    )


def staged_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the transform, returning each file's column and row counts and ``ok`` or a failure reason."""
    file_summaries = staging.summarize_files(
        staging.validate_blocks(read_records(spark, data_dir, "staged_records"))
    )
    n_columns = F.coalesce(F.array_size("names"), F.lit(0)).alias("n_columns")
    return file_summaries.select(
        *FILE_KEY, F.coalesce("fault", F.lit("ok")).alias("status"), n_columns, "n_rows"
    )


@frees_scratch
def consume_staged(
    records: DataFrame, warehouse: Warehouse, csv_dir: str | None = None
) -> DataFrame:
    """Transform unprocessed files, upsert them into ``transformed_records`` and return that table.

    The files are also exported as CSV to ``csv_dir``, by default a new directory under ``exports/transformed``.
    A file is recorded in ``consumed_files`` only after both writes succeed. Failed files are reported on every run.
    """
    output_table = warehouse.table("transformed_records", "run_date")
    consumed_table = warehouse.table("consumed_files")
    if consumed_table.exists():
        records = records.join(consumed_table.read(), list(FILE_KEY), "left_anti")
    blocks = materialize(staging.validate_blocks(records))
    file_summaries = staging.summarize_files(blocks)

    def write_outputs() -> None:
        stored_df = output_table.upsert(
            transform(records, blocks).withColumn("run_date", run_date()), FILE_KEY
        )
        export_records(
            stored_df, csv_dir or warehouse.path(f"exports/transformed/{uuid4().hex}")
        )
        consumed_table.append(
            file_summaries.filter(F.col("fault").isNull()).select(*FILE_KEY)
        )

    failed_files = file_summaries.filter(F.col("fault").isNotNull()).drop("names")
    run_concurrently(
        warehouse.spark,
        write_outputs,
        lambda: warehouse.report("failed_transforms", failed_files),
    )
    return output_table.read()


def transform(records: DataFrame, blocks: DataFrame) -> DataFrame:
    """Rewrite each valid file with a positional row id, its source columns and the run timestamp.

    Drops any leftover index column, pads short records and replaces null tokens with empty fields.
    Other values are left unchanged to preserve leading zeros in codes.
    """
    column_names = F.col("names")
    width = F.col("width")
    blocks = blocks.filter(F.col("fault").isNull()).withColumns(
        {
            "header": format_record(
                F.concat(
                    F.lit(["id"]),
                    drop_index_header(column_names),
                    F.lit(["execution_date"]),
                )
            ),
            "first_field": count_index_columns(column_names) + 1,
            "width": F.size(column_names) - count_index_columns(column_names),
            "stamp": format_run_time(),
        }
    )
    record = F.col("record")
    # A quoted index may contain commas, so those records fall back to full field parsing.
    without_index = F.when(
        ~record.startswith('"'),
        F.substr(record, F.length(F.substring_index(record, ",", 1)) + 2),
    )
    values = F.when(
        width > 0, F.coalesce("tidy", rewrite_fields(F.col("fields"), width))
    )
    transformed_df = (
        staging.with_row_ids(staging.get_valid_records(records, blocks))
        .withColumn(
            "own_fields",
            F.when(F.col("first_field") == 1, record).otherwise(without_index),
        )
        .withColumn("tidy", rewrite_clean_record(F.col("own_fields"), width))
        .withColumn(
            "fields",
            F.when(
                F.col("tidy").isNull(),
                F.slice(split_fields(record), "first_field", "width"),
            ),
        )
        .withColumns(
            {
                "record_pos": F.col("id"),
                "record": F.concat_ws(",", "id", values, "stamp"),
            }
        )
    )
    return union_with_headers(blocks.filter("first_block"), transformed_df)
