"""Reusable DataFrame operations."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vialhouse.schemas import parse_ddl_columns

# Orders loaded records from oldest to newest: by execution date, then by id within a run.
LOAD_ORDER = ("execution_date", "id")


def get_latest_records(
    df: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
    order_by: Sequence[str] = LOAD_ORDER,
) -> DataFrame:
    """Return the latest ``value_columns`` for each key according to ``order_by``, including null keys.

    Using an aggregate supports streaming and allows partial aggregation before the shuffle, even for skewed keys.
    """
    latest = F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_last")
    return df.groupBy(*keys).agg(latest).select(*keys, "_last.*")


def filter_newer_records(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep records that are newer by ``order_by`` than all existing records with the same non-null key."""
    latest_df = (
        existing_df.select(*keys, *order_by)
        .distinct()
        .groupBy(*keys)
        .agg(F.max(F.struct(*order_by)).alias("_held"))
    )
    is_newer = F.col("_held").isNull() | (F.struct(*order_by) > F.col("_held"))
    return df.join(latest_df, list(keys), "left").filter(is_newer).drop("_held")


def collect_distinct_dates(df: DataFrame, date_column: Column) -> list[date | None]:
    """Collect distinct dates to the driver. The result size is bounded by the date range, not the row count."""
    return [row[0] for row in df.select(date_column).distinct().collect()]


def repartition_across_cores(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition to the larger of the default parallelism and the configured shuffle partition count.

    Spark sizes tasks by bytes, which underestimates the work for rows that are expensive to process or fan out.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    return df.repartition(
        max(spark.sparkContext.defaultParallelism, shuffle_partitions), *keys
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return df.filter(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def union_tables(tables: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    """Union the given ``columns`` across tables, tagging each row with its source ``table_name``."""
    tagged_dfs = (
        df.select(F.lit(name).alias("table_name"), *columns)
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame without starting a Python worker."""
    return spark.range(0).select(
        *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )


def conform_to_schema(df: DataFrame, ddl: str) -> DataFrame:
    """Select the columns in ``ddl`` in schema order and cast them to their declared types."""
    return df.select(
        *(
            F.col(name).cast(data_type)
            for name, data_type in parse_ddl_columns(ddl).items()
        )
    )


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated exactly once per row.

    Predicate pushdown inlines a regular column's expression into every filter pushed past it.
    Wrapping the expression in a generator prevents this.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def fingerprint(df: DataFrame) -> str:
    """Return a ``count:checksum`` fingerprint that is independent of row order and partitioning."""
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38,0)")
    count, checksum = df.agg(F.count("*"), F.sum(row_hash)).first()
    return f"{count}:{checksum or 0}"
