"""Data freshness metrics for each load run."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vialhouse.functions.aggregates import total
from vialhouse.functions.dates import LATE_AFTER_DAYS
from vialhouse.operators.rows import union_tables
from vialhouse.sources.inputs import read_table

# Event date column (day or week start) for each table.
EVENT_DATE_COLUMNS = {
    "appointments": "date_debut_semaine",
    "allocations": "date_debut_semaine",
    "stock_levels": "date",
    "coverage": "date",
}
_RUN_KEY = ["table_name", "execution_date"]


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate and late-arriving row counts, and median and maximum lag in days, per feed and run."""
    tables = {
        name: read_table(spark, data_dir, name).withColumnRenamed(date_column, "day")
        for name, date_column in EVENT_DATE_COLUMNS.items()
    }
    return measure_lags(tables)


def measure_lags(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute freshness metrics per run for tables whose event date column is named ``day``.

    The exact median is computed from each run's row counts per day, which avoids sorting individual rows.
    Ids are dense row numbers, so they are packed into 64-bit bitmaps to reduce shuffle size.
    """
    combined_df = union_tables(tables, "execution_date", "id", "day")
    distinct_id_counts = (
        combined_df.groupBy(*_RUN_KEY, F.shiftright("id", 6))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(id & 63))")).alias("seen"))
        .groupBy(*_RUN_KEY)
        .agg(F.sum(F.bit_count("seen")).alias("n_ids"))
    )
    lag = F.col("lag")
    dated_count = F.sum(F.when(lag.isNotNull(), F.col("count")))
    run_window = Window.partitionBy(*_RUN_KEY)
    lag_stats = (
        combined_df.groupBy(*_RUN_KEY, "day")
        .count()
        .withColumn("lag", F.datediff("execution_date", "day"))
        .withColumn(
            "past_half",
            dated_count.over(run_window.orderBy("lag")) * 2
            >= dated_count.over(run_window),
        )
        .groupBy(*_RUN_KEY)
        .agg(
            total("count").alias("n_rows"),
            total("count", where=lag.isNull()).alias("n_undated"),
            total("count", where=lag > LATE_AFTER_DAYS).alias("n_late"),
            F.min(F.when(F.col("past_half"), lag)).alias("median_lag"),
            F.max(lag).alias("max_lag"),
            F.max("day").alias("newest_date"),
        )
    )
    duplicate_count = (F.col("n_rows") - F.col("n_ids")).alias("n_repeated")
    return lag_stats.join(distinct_id_counts, _RUN_KEY).select(
        *_RUN_KEY,
        "n_rows",
        duplicate_count,
        "n_undated",
        "n_late",
        "median_lag",
        "max_lag",
        "newest_date"
    )
