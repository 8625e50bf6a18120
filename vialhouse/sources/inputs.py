"""Read job input tables using their declared schemas."""

from pyspark.sql import Column, DataFrame, SparkSession

from vialhouse.operators.record_files import get_block_id
from vialhouse.operators.rows import repartition_across_cores
from vialhouse.schemas import FILE_KEY, INPUTS, parse_ddl_columns
from vialhouse.sources.folders import Folder
from vialhouse.sources.tables import MissingTableError, Warehouse


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` (a file or folder), falling back to the warehouse table of that name.

    This lets one job's warehouse be the next job's input. Raises ``MissingTableError`` if neither exists.
    """
    if Folder(spark, data_dir).has(f"{name}.parquet"):
        return spark.read.schema(INPUTS[name]).parquet(f"{data_dir}/{name}.parquet")
    return (
        Warehouse(spark, data_dir)
        .table(name)
        .read()
        .select(*parse_ddl_columns(INPUTS[name]))
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from ``data_dir``."""
    return [read_table(spark, data_dir, name) for name in names]


def read_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed files for decoding and parsing."""
    return ensure_min_parallelism(read_table(spark, data_dir, "feed_files"), "file_id")


def read_records(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read staged or transformed records for parsing."""
    return ensure_min_parallelism(
        read_table(spark, data_dir, name), *FILE_KEY, get_block_id("record_pos")
    )


def ensure_min_parallelism(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition a scan that has fewer partitions than there are cores. Larger scans are not shuffled."""
    has_idle_cores = (
        df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism
    )
    return repartition_across_cores(df, *keys) if has_idle_cores else df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read ``<name>.parquet`` as a streaming file source."""
    if not Folder(spark, data_dir).has(f"{name}.parquet"):
        raise MissingTableError(f"There is no {name}.parquet in {data_dir}")
    reader = spark.readStream.schema(INPUTS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source accepts a single file only when its path is written as a glob.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
