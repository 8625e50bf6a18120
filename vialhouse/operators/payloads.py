"""Decode binary file payloads and parse them into rows of fields.

Each file is a single value, so one task decodes it and finds its record boundaries in linear passes.
The records are then repartitioned by block so that the expensive field parsing runs in parallel.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vialhouse.functions import delimited
from vialhouse.functions.charsets import decode_text, text_hash
from vialhouse.operators.ordered import with_previous
from vialhouse.operators.rows import with_column_evaluated_once
from vialhouse.sources.scratch import materialize

# Deliveries are ordered by run time, with the file ID as a tiebreaker for retries.
DELIVERY_ORDER = ("run_time", "file_id")

_BLOCK_BITS = 10


def get_pending_files(
    files: DataFrame, sources: DataFrame, processed_files: DataFrame | None
) -> DataFrame:
    """Return the files from ``sources`` not in ``processed_files``, with their source's columns and ``is_first``.

    ``is_first`` marks each source's earliest pending file. Files are selected using only metadata columns.
    ``content`` is then scanned only within the selected ID and run time ranges and joined once on the
    unique ``file_id``, so neither historical data nor source skew slows down decoding.
    """
    pending_keys = files.select("source_id", *DELIVERY_ORDER)
    if processed_files is not None:
        pending_keys = materialize(
            pending_keys.join(processed_files, "file_id", "left_anti").join(
                sources, "source_id", "left_semi"
            )
        )
        key_ranges = pending_keys.agg(
            *(
                F.array(F.min(name), F.max(name)).cast("array<string>")
                for name in DELIVERY_ORDER
            )
        )
        for name, bounds in zip(DELIVERY_ORDER, key_ranges.first(), strict=True):
            files = files.filter(
                F.col(name).between(
                    *(
                        F.lit(bound).cast(files.schema[name].dataType)
                        for bound in bounds
                    )
                )
            )
    earliest_files = pending_keys.groupBy("source_id").agg(
        F.min(F.struct(*DELIVERY_ORDER))["file_id"].alias("file_id")
    )
    file_metadata = pending_keys.join(sources, "source_id").join(
        earliest_files.selectExpr("file_id", "true AS is_first"), "file_id", "left"
    )
    file_metadata = file_metadata.fillna(False, "is_first")
    return files.drop("source_id", "run_time").join(
        materialize(file_metadata), "file_id"
    )


def with_changed_text(pending_files: DataFrame, stored_hash_col: str) -> DataFrame:
    """Decode the output of ``get_pending_files``, nulling ``text`` if a source's first file matches the stored hash."""
    is_unchanged = F.col("is_first") & (F.col("text_md5") == F.col(stored_hash_col))
    return with_decoded_text(pending_files).withColumn(
        "text", F.when(is_unchanged, None).otherwise(F.col("text"))
    )


def with_decoded_text(files: DataFrame) -> DataFrame:
    """Decode ``content`` into ``text`` and add ``text_md5`` and ``n_chars``.

    All three are null if the content is missing or cannot be decoded, and ``error`` gives the reason.
    """
    text = F.col("text")
    error = F.when(F.col("content").isNull(), "transport_error").when(
        text.isNull(), "decode_error"
    )
    return with_column_evaluated_once(
        files, "text", decode_text(F.col("content"))
    ).withColumns(
        {
            "text_md5": text_hash(text),
            "n_chars": F.length(text).cast("bigint"),
            "error": error,
        }
    )


def filter_decodable(files: DataFrame) -> DataFrame:
    """Keep the files that can be decoded, adding the columns from ``with_decoded_text``."""
    return with_decoded_text(files).filter(F.col("text").isNotNull())


def with_parsed_records(files: DataFrame) -> DataFrame:
    """Replace ``text`` with its ``delimiter`` and a ``records`` array that starts with the header.

    Empty lines and records with more fields than the header are dropped. ``n_columns`` counts the
    header fields, ``n_rows`` the retained data records and ``n_skipped`` those with too many fields.
    An existing ``delimiter`` takes precedence over the detected one.
    """
    text = F.col("text")
    delimiter = F.col("delimiter")
    header = F.col("_header")
    n_columns = F.when(header == "", 0).when(
        header != "", F.size(delimited.split_fields(header, delimiter))
    )
    existing_delimiter = [delimiter] if "delimiter" in files.columns else []
    files = with_column_evaluated_once(
        files,
        "delimiter",
        F.coalesce(*existing_delimiter, delimited.detect_delimiter(text)),
    )
    files = files.withColumn(
        "_header", delimited.first_record(text, delimiter)
    ).withColumn("n_columns", n_columns)
    files = with_column_evaluated_once(
        files, "_all", delimited.split_records(text, delimiter, F.col("n_columns"))
    )
    n_records = F.array_size("records").cast("bigint")
    return (
        files.withColumn("records", F.array_remove("_all", ""))
        .withColumn("n_rows", F.when(n_records > 0, n_records - 1).otherwise(n_records))
        .withColumn("n_skipped", F.array_size("_all") - n_records)
        .drop("text", "_header", "_all")
    )


def explode_to_field_rows(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode ``with_parsed_records`` output into ``file_id``, ``passthrough_cols``, ``row_no`` and ``fields``.

    Rows are numbered from 1 and padded to the header's column count. Missing values are null.
    """
    values = delimited.pad_with_nulls(
        delimited.parse_values_lenient(F.col("record"), F.col("delimiter")),
        F.col("n_columns"),
    )
    return _explode_and_repartition(files, passthrough_cols, F.posexplode).select(
        "file_id", *passthrough_cols, "row_no", values.alias("fields")
    )


def explode_to_csv_rows(
    files: DataFrame, *passthrough_cols: str, once: Sequence[str] = ()
) -> DataFrame:
    """Explode records like ``explode_to_field_rows``, but serialize the fields as a comma-separated ``record``.

    A file without data rows produces one row with null ``row_no`` and ``record``.
    The columns in ``once`` are populated only on each file's first row.
    """
    clean_record = delimited.rewrite_clean_record(
        F.col("record"), F.col("n_columns"), F.col("delimiter")
    )
    fields = F.when(
        F.col("tidy").isNull(),
        delimited.split_fields(F.col("record"), F.col("delimiter")),
    )
    record = F.coalesce(
        "tidy", delimited.rewrite_fields(F.col("fields"), F.col("n_columns"))
    )
    rows = (
        _explode_and_repartition(files, passthrough_cols, F.posexplode_outer, once)
        .withColumn("tidy", clean_record)
        .withColumn("fields", fields)
    )
    return rows.select(
        "file_id", *passthrough_cols, *once, "row_no", record.alias("record")
    )


def get_header_names() -> Column:
    """Extract a file's column names from the output of ``with_parsed_records``."""
    return delimited.parse_field_values(F.get("records", 0), F.col("delimiter"))


def with_unchanged_flag(files: DataFrame, stored_hash_col: str) -> DataFrame:
    """Add ``unchanged``, which is true if a file has the same ``text_md5`` as its source's previous file.

    Files with an ``error`` are not compared. A source's first file is compared with ``stored_hash_col``.
    """
    is_valid = F.col("error").isNull()
    files = with_previous(
        files.withColumn("_sound", is_valid),
        "_before",
        F.col("text_md5"),
        group=["source_id", "_sound"],
        order=DELIVERY_ORDER,
        block=F.struct("run_time", F.shiftright("file_id", 16)),
    )
    hash_matches = F.col("text_md5").eqNullSafe(F.coalesce("_before", stored_hash_col))
    return files.withColumn("unchanged", is_valid & hash_matches).drop(
        "_sound", "_before"
    )


def _explode_and_repartition(
    files: DataFrame,
    passthrough_cols: Sequence[str],
    explode_func: Callable[[Column], Column],
    once: Sequence[str] = (),
) -> DataFrame:
    exploded_records = explode_func(
        F.slice("records", 2, F.col("n_rows").cast("int"))
    ).alias("index", "record")
    rows = files.select(
        "file_id", *passthrough_cols, *once, "delimiter", "n_columns", exploded_records
    )
    rows = rows.withColumns(
        {name: F.when(F.col("index") > 0, None).otherwise(F.col(name)) for name in once}
    )
    numbered_rows = rows.withColumn("row_no", F.col("index").cast("bigint") + 1).drop(
        "index"
    )
    return numbered_rows.repartition("file_id", F.shiftright("row_no", _BLOCK_BITS))
