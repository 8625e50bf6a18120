"""First phase of the daily job: parse and validate landed files in one pass and assign each a status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vialhouse.functions.dates import run_date, format_run_time
from vialhouse.operators import payloads
from vialhouse.operators.binding import (
    dispatch_by_dataset,
    filter_by_datasets,
    with_validation_errors,
)
from vialhouse.operators.payloads import DELIVERY_ORDER
from vialhouse.operators.record_files import position_range_aggs
from vialhouse.operators.rows import get_latest_records, with_column_evaluated_once
from vialhouse.plans.warehouse.archive import SNAPSHOT_KEY
from vialhouse.schemas import DATASETS, FILE_KEY
from vialhouse.sources.inputs import read_files, read_table
from vialhouse.sources.scratch import frees_scratch, materialize

_FILE_METADATA_COLUMNS = (*FILE_KEY, "text_md5", "stored_hash", "is_late", "error")

# Statuses of files that became their source's current version, even if superseded later the same day.
PUBLISHED_STATUSES = ("loaded", "superseded")


@frees_scratch
def daily_file_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the daily job on an empty warehouse and report whether it would load, skip or reject each file."""
    files = get_new_files(
        read_table(spark, data_dir, "feed_sources"), read_files(spark, data_dir)
    )
    return classify_files(parse_files(files)).select(
        "file_id", *FILE_KEY, "status", "bad_row"
    )


def get_new_files(
    sources: DataFrame,
    files: DataFrame,
    file_log: DataFrame | None = None,
    published_sources: DataFrame | None = None,
) -> DataFrame:
    """Return the files not in ``file_log`` whose source is registered under one of the six datasets.

    ``published_sources`` holds each source's latest valid file. Its hash becomes ``stored_hash``, and
    any file that precedes it in delivery order is flagged ``is_late``.
    """
    registered_sources = filter_by_datasets(
        sources.select(
            "source_id", F.concat("dataset", F.lit(".csv")).alias("file_name")
        ),
        DATASETS,
    )
    if published_sources is None:
        default_columns = {
            "stored_hash": F.lit(None).cast("string"),
            "is_late": F.lit(False),
        }
        return payloads.get_pending_files(
            files, registered_sources, file_log
        ).withColumns(default_columns)
    delivery_order = F.struct(*DELIVERY_ORDER)
    source_state = published_sources.select(
        "source_id",
        delivery_order.alias("published"),
        F.col("text_md5").alias("stored_hash"),
    )
    is_late = F.coalesce(delivery_order < F.col("published"), F.lit(False))
    pending_files = payloads.get_pending_files(
        files,
        materialize(registered_sources.join(source_state, "source_id", "left")),
        file_log,
    )
    return pending_files.withColumns(
        {"is_late": is_late, "is_first": F.col("is_first") & ~is_late}
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Parse ``get_new_files`` output into numbered, timestamped, validated records. Unparsed files yield one row each."""
    parsed_files = payloads.with_parsed_records(
        payloads.with_changed_text(files, "stored_hash")
    )
    expected_column_count = dispatch_by_dataset(
        DATASETS, lambda dataset: F.lit(len(dataset.columns) - 2)
    )
    shape_error = F.when(F.col("n_rows") == 0, "no_rows").when(
        F.col("n_columns") != expected_column_count, "width"
    )
    checked_files = parsed_files.withColumns(
        {
            "error": F.coalesce("error", shape_error),
            "records": F.when(shape_error.isNull(), F.col("records")),
            "stamp": format_run_time(),
        }
    )
    record = F.concat(
        F.col("row_no").cast("string"), F.lit(","), "record", F.lit(","), "stamp"
    )
    rows = with_column_evaluated_once(
        payloads.explode_to_csv_rows(checked_files, *_FILE_METADATA_COLUMNS, "stamp"),
        "record",
        record,
    )
    position = F.col("row_no").alias("record_pos")
    error_reason = F.get("faults", 0)["reason"].alias("fault")
    return with_validation_errors(rows, DATASETS).select(
        "file_id", *_FILE_METADATA_COLUMNS, position, "record", error_reason
    )


def classify_files(parsed_rows: DataFrame) -> DataFrame:
    """Aggregate ``parse_files`` output to one row per file, assigning ``status`` as if files arrived one at a time.

    The status is ``loaded``, ``superseded`` (by a file loaded later the same day), ``unchanged``,
    ``late`` (an earlier run processed a newer valid file) or an error code.
    """
    first_invalid_row = F.min(
        F.when(F.col("fault").isNotNull(), F.col("record_pos"))
    ).alias("bad_row")
    error = F.coalesce(
        "error",
        F.when(F.col("bad_row").isNotNull(), "bad_value").when(
            F.col("is_late"), "late"
        ),
    )
    files = (
        parsed_rows.groupBy("file_id", *_FILE_METADATA_COLUMNS)
        .agg(*position_range_aggs(), first_invalid_row)
        .withColumn("error", error)
    )
    skip_reason = F.coalesce("error", F.when(F.col("unchanged"), "unchanged"))
    files = materialize(
        payloads.with_unchanged_flag(files, "stored_hash").withColumn(
            "status", skip_reason
        )
    )

    published_files = files.filter(F.col("status").isNull()).withColumn(
        "execution_date", run_date()
    )
    latest_files = get_latest_records(
        published_files, SNAPSHOT_KEY, ["file_id"], DELIVERY_ORDER
    ).selectExpr("file_id", "'loaded' AS last")
    status = F.coalesce("status", "last", F.lit("superseded"))
    return files.join(latest_files, "file_id", "left").select(
        "file_id",
        *FILE_KEY,
        "text_md5",
        status.alias("status"),
        "bad_row",
        "first_pos",
        "last_pos"
    )
