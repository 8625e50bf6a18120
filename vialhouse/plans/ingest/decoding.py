"""Decode and parse landed files with an unknown charset and delimiter."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vialhouse.functions import delimited
from vialhouse.functions.charsets import detect_charset
from vialhouse.operators.payloads import (
    explode_to_field_rows,
    filter_decodable,
    with_parsed_records,
    with_decoded_text,
)
from vialhouse.sources.inputs import read_files
from vialhouse.sources.tables import Warehouse

# Number of lines sampled from the start of a file for delimiter detection.
HEAD_LINES = 5


def charset_transcode(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store every landed file's text as UTF-8 in ``utf8_files`` and report undecodable files."""
    warehouse = Warehouse(spark, warehouse_dir)
    utf8_files = warehouse.table("utf8_files").replace(
        transcode(read_files(spark, data_dir))
    )
    undecodable = utf8_files.filter(~F.col("decoded")).select(
        "file_id", "source_id", "run_time", "charset"
    )
    warehouse.report("undecodable_files", undecodable)
    return utf8_files.select("file_id", "charset", "decoded", "n_chars", "text_md5")


def transcode(files: DataFrame) -> DataFrame:
    """Transcode ``content`` to UTF-8 without a byte-order mark and record the original charset."""
    decoded_files = with_decoded_text(files.filter(F.col("content").isNotNull()))
    return decoded_files.withColumns(
        {
            "charset": detect_charset(F.col("content")),
            "decoded": F.col("text").isNotNull(),
            "content": F.col("text").cast("binary"),
        }
    ).drop("text", "error")


def delimiter_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decodable file's delimiter as detected on all lines, on the first five, and as used for parsing."""
    return detect_delimiters(read_files(spark, data_dir))


def detect_delimiters(files: DataFrame) -> DataFrame:
    """Return one row per decodable file with its line count and its full-file, sampled and effective delimiters."""
    text = F.col("text")
    decoded_files = filter_decodable(files).withColumn(
        "full_delimiter", delimited.detect_line_delimiter(text)
    )
    return decoded_files.select(
        "file_id",
        delimited.count_lines(text).alias("n_lines"),
        "full_delimiter",
        delimited.detect_line_delimiter(text, HEAD_LINES).alias("head_delimiter"),
        F.coalesce("full_delimiter", delimited.detect_header_delimiter(text)).alias(
            "used_delimiter"
        ),
    )


def csv_scan_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data rows of every decodable file, dropping rows with too many fields and padding short ones."""
    return scan_files(read_files(spark, data_dir))


def scan_files(files: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse ``content`` into ``row_no`` and ``fields``, retaining ``file_id`` and ``extra_columns``."""
    return explode_to_field_rows(
        with_parsed_records(filter_decodable(files)), *extra_columns
    )
