"""Booking provider market share and channel attribution."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vialhouse.functions.aggregates import safe_divide, total
from vialhouse.functions.dates import month_start
from vialhouse.functions.directory import DEFAULT_PROVIDER, provider_flag
from vialhouse.plans.analytics.history import deduplicate_snapshot_entries
from vialhouse.plans.marts.center_weeks import CENTER_WEEK_KEY, WEEK_COLUMN
from vialhouse.sources.inputs import read_tables


def provider_share_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider's share of listed centres and their appointments, by region and month."""
    return compute_provider_shares(
        *read_tables(spark, data_dir, "appointments", "centers")
    )


def compute_provider_shares(
    appointments_df: DataFrame, centers_df: DataFrame, provider: str = DEFAULT_PROVIDER
) -> DataFrame:
    """Compute shares, attributing a centre to the provider if any of its entries in the current directory match."""
    provider_flags_df = centers_df.groupBy(
        F.col("gid").cast("string").alias("id_centre")
    ).agg(F.max(provider_flag(F.col("rdv_site_web"), provider)).alias("flag"))
    is_listed = F.col("flag").isNotNull()
    uses_provider = F.col("flag") == 1
    return (
        appointments_df.groupBy(
            "code_region", month_start(WEEK_COLUMN).alias("month"), "id_centre"
        )
        .agg(F.sum("nb").alias("nb"))
        .join(provider_flags_df, "id_centre", "left")
        .groupBy("code_region", "month")
        .agg(
            total("nb").alias("booked"),
            total("nb", where=is_listed).alias("booked_listed"),
            total("nb", where=uses_provider).alias("booked_provider"),
            F.count_if(is_listed).alias("n_listed"),
            F.count_if(uses_provider).alias("n_provider"),
        )
        .withColumn("share", safe_divide("booked_provider", "booked_listed"))
    )


def appointments_provider_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate appointments by month, department and the centre's point-in-time booking channel."""
    return attribute_to_channels(
        *read_tables(spark, data_dir, "appointments", "center_archive")
    )


def attribute_to_channels(
    appointments_df: DataFrame, archive_df: DataFrame, provider: str = DEFAULT_PROVIDER
) -> DataFrame:
    """Attribute appointments to channels with an as-of join on the week start. Unmatched weeks are ``unlisted``."""
    center_weeks_df = appointments_df.groupBy(*CENTER_WEEK_KEY).agg(
        F.count("*").alias("n_rows"), F.sum("nb").alias("booked")
    )
    week = F.col(WEEK_COLUMN)
    is_in_period = (week >= F.col("since")) & (
        F.col("until").isNull() | (week < F.col("until"))
    )
    return (
        center_weeks_df.join(
            _build_channel_periods(archive_df, provider),
            (F.col("id_centre") == F.col("gid")) & is_in_period,
            "left",
        )
        .fillna({"channel": "unlisted"})
        .groupBy(month_start(WEEK_COLUMN).alias("month"), "departement", "channel")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("booked").alias("booked"),
            F.count_distinct("id_centre").alias("n_centers"),
        )
    )


def _build_channel_periods(archive_df: DataFrame, provider: str) -> DataFrame:
    """Return one validity period per channel change, collapsing years of daily snapshots to a few rows per centre."""
    url = F.col("rdv_site_web")
    channel = (
        F.when(url.isNull(), "none")
        .when(provider_flag(url, provider) == 1, "provider")
        .otherwise("other")
    )
    center_window = Window.partitionBy("gid").orderBy("execution_date")
    return (
        deduplicate_snapshot_entries(
            archive_df.withColumn("channel", channel), "channel"
        )
        .withColumn("before", F.lag("channel").over(center_window))
        .filter(~F.col("channel").eqNullSafe(F.col("before")))
        .withColumn("until", F.lead("execution_date").over(center_window))
        .select(
            F.col("gid").cast("string"),
            "channel",
            F.col("execution_date").alias("since"),
            "until",
        )
    )
