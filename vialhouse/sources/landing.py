"""Ingest folders of raw files as job input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vialhouse.functions.delimited import split_all_records
from vialhouse.operators.rows import conform_to_schema
from vialhouse.schemas import INPUTS, RECORDS
from vialhouse.sources.folders import Folder

# Download log schema. ``path`` is relative to the download folder, or null if nothing was received.
DOWNLOADS = """file_id bigint, source_id bigint, run_time timestamp_ntz, received_at timestamp_ntz,
    path string, n_bytes bigint"""


def read_downloads(downloads: DataFrame, folder: str) -> DataFrame:
    """Join the download log to the file contents and return rows in the ``feed_files`` schema.

    The log is the left side of the join because Spark lists neither missing nor empty files. A file that
    is missing, or whose size differs from the log, is treated as a failed transfer and has null content.
    """
    spark = downloads.sparkSession
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    log_df = downloads.withColumn(
        "path", F.concat(F.lit(f"{Folder(spark, folder).uri}/"), "path")
    )
    expected_size = F.coalesce("n_bytes", "length")
    content = F.when(expected_size == 0, F.lit(b"")).when(
        expected_size == F.col("length"), F.col("content")
    )
    return conform_to_schema(
        log_df.join(files_df, "path", "left").withColumn("content", content),
        INPUTS["feed_files"],
    )


def read_record_folder(
    spark: SparkSession,
    folder: str,
    source_id: int,
    run_time: datetime,
    multi_line: bool = False,
) -> DataFrame:
    """Read one run's UTF-8 comma-delimited CSV files as staged or transformed records.

    By default, files of any size can be split across tasks. With ``multi_line``, quoted fields may contain
    line breaks and, as with Spark's CSV reader, each file is read by a single task.
    """
    text_df = spark.read.text(folder, wholetext=multi_line).select(
        "value",
        "_metadata.file_name",
        F.col("_metadata.file_block_start").alias("split"),
    )
    if multi_line:
        records = text_df.select(
            "file_name",
            F.posexplode(split_all_records(F.col("value"))).alias(
                "record_pos", "record"
            ),
        )
    else:
        # A split of n bytes has at most n + 1 lines, so these positions preserve file order.
        line_number = F.row_number().over(
            Window.partitionBy("file_name", "split").orderBy("read_order")
        )
        records = text_df.withColumn(
            "read_order", F.monotonically_increasing_id()
        ).select(
            "file_name",
            (2 * F.col("split") + line_number).alias("record_pos"),
            F.col("value").alias("record"),
        )
    return conform_to_schema(
        records.withColumns(
            {"source_id": F.lit(source_id), "run_time": F.lit(str(run_time))}
        ),
        RECORDS,
    )
