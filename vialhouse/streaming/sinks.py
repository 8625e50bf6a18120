"""Streaming sinks that resume from the last checkpoint and process all available input.

Each call returns once the query has caught up, so a scheduler can trigger it at any frequency.
Checkpoints and state are stored in the warehouse alongside the target table.
"""

from collections.abc import Callable, Sequence
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from vialhouse.operators.rows import no_rows
from vialhouse.sources.tables import Table, Warehouse

# Without a watermark, state is never evicted, so keep it on disk in RocksDB and use changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.shuffle.partitions": "32",
}


def build_stateful_session(
    spark: SparkSession, state_partitions: int | None = None
) -> SparkSession:
    """Return a copy of the session configured for stateful streaming, leaving the caller's session unchanged.

    ``_STATE_SETTINGS`` provides defaults for unset configs. ``state_partitions`` defaults to the
    session's shuffle partition count and cannot be changed after the query's first run.
    """
    session = spark.newSession()
    overrides = (
        {"spark.sql.shuffle.partitions": str(state_partitions)}
        if state_partitions
        else {}
    )
    for key, value in (
        _STATE_SETTINGS | spark.conf.getAll | overrides
    ).items() - session.conf.getAll.items():
        # The session conf may include application-level configs, which cannot be set at runtime and are already shared.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    return session


def append_exactly_once(
    stream_df: DataFrame, warehouse: Warehouse, table_name: str, *partition_by: str
) -> DataFrame:
    """Append a stream to a Parquet directory in the warehouse exactly once, and return its full contents."""
    table_path = warehouse.path(table_name)
    _run_until_caught_up(
        stream_df.writeStream.format("parquet")
        .option("path", f"{table_path}/data")
        .partitionBy(*partition_by),
        table_path,
    )
    return (
        warehouse.spark.read.schema(stream_df.schema)
        .parquet(f"{table_path}/data")
        .select(*stream_df.columns)
    )


def upsert_changes(
    stream_df: DataFrame, table: Table, keys: Sequence[str]
) -> DataFrame:
    """Upsert a streaming aggregate into a table and return the table's contents.

    Each micro-batch contains the full updated values for the changed keys, so replays are idempotent.
    """
    for_each_batch(stream_df, table, lambda batch_df: table.upsert(batch_df, keys))
    return table.create_if_absent(no_rows(table.spark, stream_df.schema))


def for_each_batch(
    stream_df: DataFrame, table: Table, process_batch: Callable[[DataFrame], object]
) -> None:
    """Call ``process_batch`` on each micro-batch of new or updated rows.

    The callback must be idempotent, since a batch may be replayed.
    """
    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    )
    _run_until_caught_up(writer, table.path)


def _run_until_caught_up(writer: DataStreamWriter, table_path: str) -> None:
    query = (
        writer.option("checkpointLocation", f"{table_path}/_progress")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
