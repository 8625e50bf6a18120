"""Centre directory reports: daily open counts, opening hours and shared-contact networks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vialhouse.functions.aggregates import total
from vialhouse.functions.dates import CALENDAR_END, CALENDAR_START
from vialhouse.functions.directory import commune_department, minutes_open, phone_digits
from vialhouse.operators.components import connected_components
from vialhouse.operators.rows import filter_not_null
from vialhouse.plans.marts.dimensions import get_current_centers
from vialhouse.sources.inputs import read_table
from vialhouse.sources.scratch import materialize

WEEKDAY_HOURS_COLUMNS = (
    "rdv_lundi",
    "rdv_mardi",
    "rdv_mercredi",
    "rdv_jeudi",
    "rdv_vendredi",
)
WEEKEND_HOURS_COLUMNS = ("rdv_samedi", "rdv_dimanche")


def open_centers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count centres that are open, open to the public and newly opened, per department and calendar day."""
    return count_open_centers(read_table(spark, data_dir, "centers"))


def count_open_centers(
    centers_df: DataFrame, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Count each centre as open from its opening through its closing date, or indefinitely if the latter is null.

    Each centre emits a +1 and a -1 event. Only the running totals are exploded into daily rows.
    """
    opening_date = F.col("date_ouverture")
    closing_date = F.col("date_fermeture")
    delta = F.col("step")
    first_day = F.greatest(opening_date, F.lit(start))
    last_day = F.least(closing_date, F.lit(end))
    deltas_df = (
        get_current_centers(
            centers_df,
            "com_insee",
            "date_ouverture",
            "date_fermeture",
            "reserve_professionels_sante",
        )
        .filter(opening_date.isNotNull() & (first_day <= last_day))
        .select(
            "*",
            F.stack(
                F.lit(2), first_day, F.lit(1), F.date_add(last_day, 1), F.lit(-1)
            ).alias("day", "step"),
        )
        .groupBy(commune_department(F.col("com_insee")).alias("departement"), "day")
        .agg(
            total(delta).alias("n_open"),
            total(
                delta, where=~F.col("reserve_professionels_sante").eqNullSafe(True)
            ).alias("n_public"),
            F.count_if(F.col("day") == opening_date).alias("n_opening"),
        )
    )
    department_window = Window.partitionBy("departement").orderBy("day")
    running_totals_df = deltas_df.withColumns(
        {
            "n_open": F.sum("n_open").over(department_window),
            "n_public": F.sum("n_public").over(department_window),
            "until": F.date_sub(F.lead("day").over(department_window), 1),
        }
    )
    n_opening = F.when(F.col("jour") == F.col("day"), F.col("n_opening")).otherwise(0)
    return (
        running_totals_df.filter(F.col("n_open") > 0)
        .withColumn("jour", F.explode(F.sequence("day", "until")))
        .select(
            "departement", "jour", "n_open", "n_public", n_opening.alias("n_opening")
        )
    )


def center_opening_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each centre's weekly and weekend open minutes and its number of open days."""
    return parse_weekly_hours(read_table(spark, data_dir, "centers"))


def parse_weekly_hours(centers_df: DataFrame) -> DataFrame:
    """Parse the seven free-text opening hours columns of each centre's current record."""
    hours_columns = (*WEEKDAY_HOURS_COLUMNS, *WEEKEND_HOURS_COLUMNS)
    minutes = F.col("minutes")
    daily_minutes_df = get_current_centers(centers_df, *hours_columns).select(
        "gid", F.transform(F.array(*hours_columns), minutes_open).alias("minutes")
    )
    return daily_minutes_df.select(
        "gid",
        sum(minutes[index] for index in range(len(hours_columns))).alias(
            "weekly_minutes"
        ),
        sum(
            minutes[hours_columns.index(column)] for column in WEEKEND_HOURS_COLUMNS
        ).alias("weekend_minutes"),
        F.size(F.array_remove(minutes, 0)).alias("n_days"),
    )


def center_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group centres linked directly or transitively by a shared address or phone number."""
    return find_networks(read_table(spark, data_dir, "centers"))


def find_networks(centers_df: DataFrame) -> DataFrame:
    """Return each ``gid`` with the ID (minimum gid) and size of its connected component.

    Centres that share a contact are linked only to the one with the minimum gid, so the edge count
    stays linear even for a widely shared hotline.
    """
    valid_df = filter_not_null(centers_df, "gid")
    address = F.concat(F.lit("@"), F.nullif(F.col("id_adr"), F.lit("")))
    contacts = F.array(
        address, phone_digits(F.col("rdv_tel")), phone_digits(F.col("rdv_tel2"))
    )
    center_contacts_df = filter_not_null(
        valid_df.select("gid", F.explode(contacts).alias("contact")), "contact"
    )
    shared_contacts_df = (
        center_contacts_df.groupBy("contact")
        .agg(F.min("gid").alias("a"), F.max("gid").alias("last"))
        .filter("a < last")
    )
    edges_df = (
        center_contacts_df.join(materialize(shared_contacts_df), "contact")
        .filter("gid > a")
        .select("a", F.col("gid").alias("b"))
    )
    nodes_df = valid_df.select(F.col("gid").alias("node")).distinct()
    return connected_components(nodes_df, edges_df.distinct()).toDF(
        "gid", "network_id", "network_size"
    )
