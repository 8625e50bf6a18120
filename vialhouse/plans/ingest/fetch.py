"""Fetch job: stage landed files of any charset and delimiter as comma-delimited UTF-8 CSV."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vialhouse.functions.dates import run_date
from vialhouse.functions.delimited import format_record
from vialhouse.operators import payloads
from vialhouse.operators.payloads import DELIVERY_ORDER
from vialhouse.operators.record_files import position_range_aggs, join_file_metadata
from vialhouse.operators.rows import get_latest_records
from vialhouse.plans.ingest import legacy_charsets
from vialhouse.plans.ingest.deliveries import upsert_hashes, with_previous_hashes
from vialhouse.schemas import FILE_KEY
from vialhouse.session import run_concurrently
from vialhouse.sources.csv_files import export_records
from vialhouse.sources.inputs import read_files, read_table
from vialhouse.sources.scratch import frees_scratch, materialize
from vialhouse.sources.tables import Warehouse

_COUNT_COLUMNS = ("n_columns", "n_rows", "n_skipped")
_FILE_METADATA_COLUMNS = (
    "dataset",
    "uri",
    "previous_hash",
    "text_md5",
    "error",
    *_COUNT_COLUMNS,
)


def fetch_and_stage(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    guess_charsets: bool = False,
) -> DataFrame:
    """Stage the changed files of all registered sources and return each file's status.

    A non-UTF-8 file without a byte-order mark is decoded as Windows-1252. With ``guess_charsets``,
    its charset is instead inferred from its content and reported in ``reports/charset_guesses``.
    """
    sources = read_table(spark, data_dir, "feed_sources")
    files = read_files(spark, data_dir)
    fetch_log = stage_files(
        sources, files, Warehouse(spark, warehouse_dir), guess_charsets=guess_charsets
    )
    return fetch_log.select(
        "file_id", "source_id", "dataset", "status", *_COUNT_COLUMNS
    )


@frees_scratch
def stage_files(
    sources: DataFrame,
    files: DataFrame,
    warehouse: Warehouse,
    csv_dir: str | None = None,
    guess_charsets: bool = False,
) -> DataFrame:
    """Process the files not yet in ``fetch_log`` and return the updated log.

    Every staged file is written as CSV to ``csv_dir``, by default a new directory under ``exports/staged``.
    Each run's latest non-empty attempt is also upserted into ``staged_records`` for the transform job.
    The log and hashes are written last, so an interrupted run can safely be retried.
    """
    log_table = warehouse.table("fetch_log")
    processed = log_table.read() if log_table.exists() else None
    if processed is not None:
        sources = materialize(_with_staged_hashes(sources, processed))
    pending = payloads.get_pending_files(files, sources, processed)
    if guess_charsets:
        guesses = warehouse.report(
            "charset_guesses", legacy_charsets.guess_charsets(pending).filter("guessed")
        )
        pending = legacy_charsets.transcode_known_charsets(pending, guesses)

    parsed = materialize(parse_files(pending))
    statuses = materialize(classify_files(parsed))
    staged = statuses.filter(F.col("status") == "staged").select(
        "file_id",
        *FILE_KEY,
        F.lit(0).alias("first_pos"),
        F.col("n_rows").alias("last_pos"),
    )
    failed = statuses.filter(F.col("status").endswith("_error")).select(
        "file_id", "source_id", "uri", "status"
    )
    latest_records = (
        _get_file_records(parsed, _get_latest_nonempty_files(staged))
        .drop("file_id")
        .withColumn("run_date", run_date())
    )
    run_concurrently(
        warehouse.spark,
        lambda: export_records(
            _get_file_records(parsed, staged),
            csv_dir or warehouse.path(f"exports/staged/{uuid4().hex}"),
        ),
        lambda: warehouse.table("staged_records", "run_date").upsert(
            latest_records, FILE_KEY
        ),
        lambda: warehouse.report("failed_fetches", failed),
    )
    log_table.append(statuses.drop("file_name"))
    upsert_hashes(
        warehouse.table("staged_sources"), _with_staged_hashes(sources, statuses)
    )
    return log_table.read()


def parse_files(pending: DataFrame) -> DataFrame:
    """Decode and parse each file once into CSV records with a leading unnamed, zero-based index column.

    Every file, even a failed one, has a row at position 0 with its header and a ``file`` metadata struct.
    """
    header = F.when(F.col("n_columns") > 0, format_record(payloads.get_header_names()))
    parsed = payloads.with_parsed_records(
        payloads.with_changed_text(pending, "previous_hash")
    ).withColumns(
        {
            "file_name": F.concat("dataset", F.lit(".csv")),
            "file": F.struct(
                *_FILE_METADATA_COLUMNS,
                F.concat_ws(",", F.lit(""), header).alias("header"),
            ),
        }
    )
    row_no = F.col("row_no")
    is_header = F.col("record_pos") == 0
    positions = F.when(F.col("file").isNull(), F.array(row_no)).otherwise(
        F.sequence(F.lit(0), F.zeroifnull(row_no))
    )
    record = F.when(is_header, F.col("file.header")).otherwise(
        F.concat_ws(",", row_no - 1, "record")
    )
    rows = payloads.explode_to_csv_rows(parsed, *FILE_KEY, once=["file"]).withColumn(
        "record_pos", F.explode(positions)
    )
    file_metadata = F.when(is_header, F.col("file")).alias("file")
    return rows.select(
        "file_id", *FILE_KEY, "record_pos", record.alias("record"), file_metadata
    )


def classify_files(parsed: DataFrame) -> DataFrame:
    """Return one row per file in the ``parse_files`` output, with its ``status`` and, if staged, its counts."""
    files = (
        parsed.filter("record_pos = 0")
        .select("file_id", *FILE_KEY, "file.*")
        .drop("header")
    )
    files = payloads.with_unchanged_flag(files, "previous_hash")
    status = F.coalesce(
        "error", F.when(F.col("unchanged"), "unchanged"), F.lit("staged")
    )
    counts = (
        F.when(status == "staged", F.col(name)).alias(name) for name in _COUNT_COLUMNS
    )
    return files.select(
        "file_id",
        *FILE_KEY,
        "dataset",
        "uri",
        "text_md5",
        status.alias("status"),
        *counts,
    )


def filter_latest_attempts(records: DataFrame) -> DataFrame:
    """Keep the staged records of the latest non-empty attempt per source and run. Requires a ``file_id`` column."""
    files = records.groupBy("file_id", *FILE_KEY).agg(*position_range_aggs())
    return _get_file_records(
        records, materialize(_get_latest_nonempty_files(files))
    ).drop("file_id")


def _get_latest_nonempty_files(files: DataFrame) -> DataFrame:
    nonempty_files = files.filter(F.col("last_pos") > F.col("first_pos"))
    return get_latest_records(
        nonempty_files, FILE_KEY, ["file_id", "first_pos", "last_pos"], ["file_id"]
    )


def _get_file_records(records: DataFrame, files: DataFrame) -> DataFrame:
    return join_file_metadata(records, files, ["file_id", *FILE_KEY]).select(
        "file_id", *FILE_KEY, "record_pos", "record"
    )


def _with_staged_hashes(sources: DataFrame, fetch_log: DataFrame) -> DataFrame:
    staged = fetch_log.filter(F.col("status") == "staged")
    return with_previous_hashes(
        sources,
        get_latest_records(staged, ["source_id"], ["text_md5"], DELIVERY_ORDER),
        "text_md5",
    )
