"""Streaming ingestion of landed and staged files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vialhouse.functions.aggregates import total
from vialhouse.functions.dates import run_date
from vialhouse.operators import payloads
from vialhouse.operators.payloads import DELIVERY_ORDER
from vialhouse.operators.record_files import filter_csv_records
from vialhouse.operators.rows import get_latest_records, filter_newer_records, no_rows
from vialhouse.schemas import FILE_KEY
from vialhouse.sources.inputs import ensure_min_parallelism, read_table, stream_table
from vialhouse.sources.scratch import frees_scratch, materialize
from vialhouse.sources.tables import Table, Warehouse
from vialhouse.streaming.sinks import (
    append_exactly_once,
    for_each_batch,
    build_stateful_session,
)


def stream_file_arrival(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    num_buckets: int = 128,
) -> DataFrame:
    """Publish each source's latest valid file as files arrive, and return a summary per source."""
    sources = read_table(spark, data_dir, "feed_sources")
    files = stream_table(spark, data_dir, "feed_files")
    published_df = publish_arrivals(
        files, sources, Warehouse(spark, warehouse_dir), num_buckets
    )
    summary_df = published_df.groupBy("source_id", "file_id", "run_time").agg(
        F.count("*").alias("n_rows"),
        total(F.size(F.array_compact("fields"))).alias("n_values"),
    )
    return (
        sources.select("source_id", "dataset")
        .join(summary_df, "source_id", "left")
        .fillna(0, ["n_rows", "n_values"])
    )


def publish_arrivals(
    files: DataFrame, sources: DataFrame, warehouse: Warehouse, num_buckets: int
) -> DataFrame:
    """Upsert a stream of files into ``published_rows`` and return the table's contents.

    Sources are hashed into ``num_buckets`` partitions, and each micro-batch rewrites only the affected ones.
    The bucket count is stored with the table on the first write.
    """
    table = warehouse.bucketed_table("published_rows", "source_id", num_buckets)
    publish = partial(publish_batch, sources=sources, table=table)
    for_each_batch(files, table, publish)
    if not table.exists():
        publish(no_rows(warehouse.spark, files.schema))
    return table.read()


@frees_scratch
def publish_batch(files: DataFrame, sources: DataFrame, table: Table) -> None:
    """Replace the rows of each registered source that has a newer valid file in the batch.

    Unregistered and stale files are filtered out by ID, and only rows from each source's latest file are stored.
    """

    def parse_files(selected_df: DataFrame) -> DataFrame:
        landed_df = ensure_min_parallelism(files, "file_id").join(
            materialize(selected_df.select("file_id")), "file_id"
        )
        return payloads.with_parsed_records(payloads.filter_decodable(landed_df))

    candidates_df = files.select("source_id", *DELIVERY_ORDER).join(
        sources, "source_id", "left_semi"
    )
    if table.exists():
        candidates_df = filter_newer_records(
            candidates_df,
            table.read().filter(F.col("row_no") == 1),
            ["source_id"],
            DELIVERY_ORDER,
        )
    latest_df = get_latest_records(
        parse_files(candidates_df).filter(F.col("n_rows") > 0),
        ["source_id"],
        ["file_id"],
        DELIVERY_ORDER,
    )
    table.upsert(
        payloads.explode_to_field_rows(parse_files(latest_df), "source_id", "run_time"),
        ["source_id"],
    )


def stream_consume_once(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest newly staged records into a persistent table and return a summary per file."""
    return consume_records(
        stream_table(spark, data_dir, "staged_records"), Warehouse(spark, warehouse_dir)
    )


def consume_records(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append a stream's non-empty CSV records to ``consumed_records`` exactly once.

    A file's records may span several deliveries. Returns one row per file in that table.
    """
    valid_df = (
        filter_csv_records(records)
        .filter(F.col("record") != "")
        .withColumn("execution_date", run_date())
    )
    consumed_df = append_exactly_once(
        valid_df, warehouse, "consumed_records", "execution_date"
    )
    return consumed_df.groupBy(*FILE_KEY, "execution_date").agg(
        F.count("*").alias("n_records"),
        F.sum(F.length("record")).alias("n_chars"),
        F.max("record_pos").alias("last_pos"),
    )


def stream_new_payloads(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Deduplicate incoming payloads per source and return metadata for all distinct payloads seen so far."""
    files = stream_table(
        build_stateful_session(spark, state_partitions), data_dir, "feed_files"
    )
    return deduplicate_payloads(files, Warehouse(spark, warehouse_dir)).drop("text")


def deduplicate_payloads(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Deduplicate by source and text, regardless of charset, and append to ``new_payloads``. State holds only hashes."""
    decoded_df = payloads.filter_decodable(files).select(
        "source_id", "text_md5", "n_chars", "file_id", "text"
    )
    return append_exactly_once(
        decoded_df.dropDuplicates(["source_id", "text_md5"]), warehouse, "new_payloads"
    )
