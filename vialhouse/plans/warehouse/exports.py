"""Export the base tables as CSV for data exchange, or in a clustered layout for lookups and joins."""

import math
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vialhouse.operators.ordered import with_row_index
from vialhouse.session import run_concurrently
from vialhouse.sources.clustered import BucketedTable, write_clustered
from vialhouse.sources.csv_files import read_csv, write_csv
from vialhouse.sources.inputs import read_table
from vialhouse.sources.tables import Warehouse

# Clustering keys: centre, week and department, in the same order for both tables.
LAYOUT_KEYS = {
    "appointments": ("id_centre", "date_debut_semaine", "departement"),
    "allocations": ("id_centre", "date_debut_semaine", "code_departement"),
}
# One task reads a whole bucket for a join or aggregation, so a bucket's keys must fit in that task's memory.
_ROWS_PER_BUCKET = 1_000_000
_MIN_BUCKETS = 8


def csv_sink(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    index: bool = False,
) -> DataFrame:
    """Export the centre directory to a new folder under ``exports/centers`` and read it back."""
    output_dir = Warehouse(spark, warehouse_dir).path(f"exports/centers/{uuid4().hex}")
    return export_csv(read_table(spark, data_dir, "centers"), output_dir, index)


def export_csv(df: DataFrame, output_dir: str, index: bool = False) -> DataFrame:
    """Write ``df`` as CSV and read it back. ``index`` prepends an unnamed, zero-based index column."""
    output_df = (
        with_row_index(df, "_index").select("_index", *df.columns) if index else df
    )
    write_csv(output_df.withColumnRenamed("_index", ""), output_dir)
    return read_csv(df.sparkSession, output_dir, output_df.schema).select(*df.columns)


def clustered_write(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write appointments and allocations with matching bucketing and summarize the layout per centre."""
    tables = {name: read_table(spark, data_dir, name) for name in LAYOUT_KEYS}
    clustered_tables = write_clustered_tables(
        tables, LAYOUT_KEYS, Warehouse(spark, warehouse_dir)
    )
    return reduce(
        DataFrame.union,
        (_summarize_layout(name, table) for name, table in clustered_tables.items()),
    )


def write_clustered_tables(
    tables: Mapping[str, DataFrame],
    keys: Mapping[str, Sequence[str]],
    warehouse: Warehouse,
    num_buckets: int | None = None,
) -> dict[str, BucketedTable]:
    """Cluster each table on its keys with a shared bucket count, sized for the largest table by default."""
    if num_buckets is None:
        max_row_count = max(
            run_concurrently(warehouse.spark, *(df.count for df in tables.values()))
        )
        num_buckets = max(_MIN_BUCKETS, math.ceil(max_row_count / _ROWS_PER_BUCKET))
        num_buckets = min(
            num_buckets,
            int(warehouse.spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )
    write_tasks = (
        partial(
            write_clustered,
            df,
            warehouse.path(f"clustered/{name}"),
            keys[name],
            num_buckets,
        )
        for name, df in tables.items()
    )
    return dict(
        zip(tables, run_concurrently(warehouse.spark, *write_tasks), strict=True)
    )


def _summarize_layout(table_name: str, table: BucketedTable) -> DataFrame:
    """Count rows per key within each bucket, then aggregate by centre using as many partitions as buckets."""
    key_columns = ["id_centre", "week", "department"]
    stored_rows = (
        table.read()
        .select(*table.keys, F.xxhash64(F.input_file_name()))
        .toDF(*key_columns, "file")
    )
    return (
        stored_rows.groupBy(*key_columns, "file")
        .count()
        .withColumn(
            "first_file",
            F.row_number().over(Window.partitionBy(*key_columns).orderBy("file")) == 1,
        )
        .repartition(table.buckets, "id_centre")
        .groupBy("id_centre")
        .agg(
            F.sum("count").alias("n_rows"),
            F.count_if("first_file").alias("n_keys"),
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
            F.count_distinct("file").alias("n_files"),
        )
        .select(F.lit(table_name).alias("table_name"), "*")
    )
