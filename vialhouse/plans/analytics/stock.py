"""Stock levels and movements, derived from readings that contain gaps and corrections."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from vialhouse.functions.aggregates import safe_divide, total
from vialhouse.functions.dates import month_start
from vialhouse.operators.rows import get_latest_records, filter_not_null
from vialhouse.sources.inputs import read_table

# Identifies a stock time series: one per site and vaccine.
SERIES_KEY = ("finess", "type_de_vaccin")


def filter_valid_readings(stock: DataFrame) -> DataFrame:
    """Keep readings with a non-null site, vaccine, date and dose count."""
    return filter_not_null(stock, *SERIES_KEY, "date", "nb_doses")


def stock_daily_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily doses in stock per department and vaccine, forward-filling missing site readings."""
    return compute_daily_stock(read_table(spark, data_dir, "stock_levels"))


def compute_daily_stock(stock: DataFrame, valid_days: int = 7) -> DataFrame:
    """Forward-fill readings and aggregate them by department, vaccine and day.

    Each reading applies until the next one, for at most ``valid_days`` including the reading date.
    """
    days_until_next = F.datediff(F.lead("date").over(_series_window()), "date")
    return (
        _get_latest_daily_readings(stock, "code_departement")
        .withColumn("n_days", F.least(days_until_next, F.lit(valid_days)))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("n_days") - 1)))
        .groupBy(
            "code_departement",
            "type_de_vaccin",
            F.date_add("date", F.col("age")).alias("jour"),
        )
        .agg(
            F.sum("nb_doses").alias("doses"),
            F.count("*").alias("n_sites"),
            F.count_if(F.col("age") > 0).alias("n_carried"),
        )
    )


def stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly deliveries, usage, stock-outs and days of cover per site and vaccine."""
    return compute_monthly_movements(read_table(spark, data_dir, "stock_levels"))


def compute_monthly_movements(stock: DataFrame) -> DataFrame:
    """Aggregate changes between readings by month, counting increases as received and decreases as used."""
    doses = F.col("nb_doses")
    previous_doses = F.col("before")
    days_in_month = F.dayofmonth(F.last_day("month")).cast("bigint")
    return (
        _get_latest_daily_readings(stock)
        .withColumn("before", F.lag(doses.cast("bigint")).over(_series_window()))
        .groupBy(*SERIES_KEY, month_start("date").alias("month"))
        .agg(
            F.count("*").alias("n_readings"),
            total(doses - previous_doses, where=doses > previous_doses).alias(
                "received"
            ),
            total(previous_doses - doses, where=doses < previous_doses).alias("used"),
            F.count_if((doses <= 0) & (previous_doses > 0)).alias("n_stockouts"),
            F.max_by(doses, "date").alias("closing_doses"),
        )
        .withColumn(
            "days_of_cover", safe_divide(F.col("closing_doses") * days_in_month, "used")
        )
    )


def _get_latest_daily_readings(stock: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate to the latest reading per series and day, which bounds each series to one row per day."""
    return get_latest_records(
        filter_valid_readings(stock), [*SERIES_KEY, "date"], ["nb_doses", *columns]
    )


def _series_window() -> WindowSpec:
    return Window.partitionBy(*SERIES_KEY).orderBy("date")
