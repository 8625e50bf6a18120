"""Dose shortfall analysis, with rebalancing and carryover scenarios.

A centre-week with null demand or doses is not considered overloaded and is excluded from transfers.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vialhouse.functions.aggregates import safe_divide
from vialhouse.functions.dates import month_start
from vialhouse.functions.directory import DEFAULT_PROVIDER, provider_flag
from vialhouse.operators.ordered import with_running_total
from vialhouse.plans.marts.center_weeks import (
    CENTER_KEY,
    CENTER_WEEK_KEY,
    WEEK_COLUMN,
    read_center_weeks,
)
from vialhouse.plans.marts.dimensions import get_current_centers
from vialhouse.sources.inputs import read_table

# Transfers are matched in range bins of 2**20 doses, capping each window partition at twice that many centres.
_RANGE_BIN_BITS = 20


def overloaded_center_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centre-weeks with more booked appointments than allocated doses."""
    return find_overloads(read_center_weeks(spark, data_dir)).withColumn(
        "load_ratio", safe_divide("demand", "doses")
    )


def find_overloads(center_weeks: DataFrame) -> DataFrame:
    """Keep the centre-weeks where demand exceeds doses, adding a ``shortfall`` column."""
    return center_weeks.withColumn(
        "shortfall", F.col("demand") - F.col("doses")
    ).filter(F.col("shortfall") > 0)


def overload_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each centre's streaks of two or more consecutive overloaded weeks."""
    return find_streaks(read_center_weeks(spark, data_dir))


def find_streaks(center_weeks: DataFrame) -> DataFrame:
    """Return each streak's date range, total shortfall and worst week (the earliest on a tie)."""
    # Gaps and islands: date - 7 * row_number is constant across consecutive weeks.
    row_number = F.row_number().over(
        Window.partitionBy(*CENTER_KEY, "weekday").orderBy(WEEK_COLUMN)
    )
    return (
        find_overloads(center_weeks)
        .withColumn("weekday", F.weekday(WEEK_COLUMN))
        .withColumn("chain", F.unix_date(WEEK_COLUMN) - 7 * row_number)
        .groupBy(*CENTER_KEY, "weekday", "chain")
        .agg(
            F.min(WEEK_COLUMN).alias("first_week"),
            F.max(WEEK_COLUMN).alias("last_week"),
            F.count("*").alias("n_weeks"),
            F.sum("shortfall").alias("shortfall"),
            F.min_by(WEEK_COLUMN, F.struct(-F.col("shortfall"), WEEK_COLUMN)).alias(
                "worst_week"
            ),
        )
        .filter(F.col("n_weeks") >= 2)
        .drop("weekday", "chain")
    )


def top_overloaded_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five centres with the largest shortfall per department and month."""
    return rank_shortfalls(
        read_center_weeks(spark, data_dir), read_table(spark, data_dir, "centers")
    )


def rank_shortfalls(
    center_weeks: DataFrame,
    centers: DataFrame,
    top_n: int = 5,
    provider: str = DEFAULT_PROVIDER,
) -> DataFrame:
    """Select the ``top_n`` centres by shortfall per department and month, then join their details.

    Spark applies the rank limit before the shuffle.
    """
    rank_window = Window.partitionBy("departement", "month").orderBy(
        F.desc("shortfall"), "id_centre"
    )
    top_centers = (
        find_overloads(center_weeks)
        .groupBy(*CENTER_KEY, month_start(WEEK_COLUMN).alias("month"))
        .agg(F.sum("shortfall").alias("shortfall"), F.count("*").alias("n_weeks"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
    )
    center_details = get_current_centers(centers, "nom", "rdv_site_web").select(
        F.col("gid").cast("string").alias("id_centre"),
        "nom",
        provider_flag(F.col("rdv_site_web"), provider).alias("is_with_provider"),
    )
    return top_centers.join(center_details, "id_centre", "left").select(
        "departement",
        "month",
        "place",
        "id_centre",
        "nom",
        "is_with_provider",
        "shortfall",
        "n_weeks",
    )


def dose_rebalancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan transfers of surplus doses to overloaded centres within each department and week."""
    return plan_transfers(read_center_weeks(spark, data_dir))


def plan_transfers(center_weeks: DataFrame) -> DataFrame:
    """Greedily match surpluses to shortfalls, largest first, until either side is exhausted.

    Running totals turn each side into consecutive intervals. Every overlap between a donor interval
    and a recipient interval is a transfer, which avoids a pairwise join of centres.
    """
    group_key = ["departement", WEEK_COLUMN]
    balance = F.col("doses") - F.col("demand")
    size = F.col("size")
    end = F.col("end")
    bin_id = F.col("stretch")
    imbalances = center_weeks.filter(balance != 0).select(
        *CENTER_WEEK_KEY, (balance > 0).alias("gives"), F.abs(balance).alias("size")
    )
    intervals = with_running_total(
        imbalances,
        "end",
        size,
        group=[*group_key, "gives"],
        order=[F.desc("size"), "id_centre"],
        block=F.struct("size", F.substring("id_centre", 1, 3)),
    )
    bin_ids = F.sequence(
        F.shiftright(end - size, _RANGE_BIN_BITS),
        F.shiftright(end - 1, _RANGE_BIN_BITS),
    )
    binned_intervals = intervals.withColumn("stretch", F.explode(bin_ids)).withColumns(
        {
            "start": F.greatest(end - size, F.shiftleft(bin_id, _RANGE_BIN_BITS)),
            "end": F.least(end, F.shiftleft(bin_id + 1, _RANGE_BIN_BITS)),
        }
    )
    running_window = (
        Window.partitionBy(*group_key, "stretch")
        .orderBy("start", "gives")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    interval = F.struct("id_centre", "end")
    candidate_pairs = binned_intervals.withColumns(
        {
            "giver": F.last(F.when(F.col("gives"), interval), ignorenulls=True).over(
                running_window
            ),
            "taker": F.last(F.when(~F.col("gives"), interval), ignorenulls=True).over(
                running_window
            ),
        }
    )
    start = F.col("start")
    return (
        candidate_pairs.filter(
            (F.col("giver.end") > start) & (F.col("taker.end") > start)
        )
        .groupBy(
            *group_key,
            F.col("giver.id_centre").alias("from_centre"),
            F.col("taker.id_centre").alias("to_centre"),
        )
        .agg(F.sum(F.least("giver.end", "taker.end") - start).alias("doses"))
    )


def dose_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly served and unmet demand per centre, assuming unused doses carry over for one week."""
    return compute_dose_carryover(read_center_weeks(spark, data_dir))


def compute_dose_carryover(center_weeks: DataFrame) -> DataFrame:
    """Compute weekly carryover, using carried-over doses first and expiring any that remain.

    Null and negative totals count as 0. Each week depends on the previous week's clamped result,
    which a window function cannot express. Each centre's weeks are instead collected into an array,
    bounded in size by the date range, and folded in order.
    """
    series = F.col("series")

    def append_carryover(acc: Column, week: Column) -> Column:
        previous = F.get(series, F.size(acc) - 1)
        surplus = (
            F.try_element_at(acc, F.lit(-1)) + previous["doses"] - previous["demand"]
        )
        carryover = F.least(F.greatest(surplus, F.lit(0)), previous["doses"])
        return F.concat(
            acc,
            F.array(
                F.when(
                    F.datediff(week[WEEK_COLUMN], previous[WEEK_COLUMN]) == 7, carryover
                ).otherwise(0)
            ),
        )

    week = F.struct(
        WEEK_COLUMN,
        *(F.greatest(name, F.lit(0)).alias(name) for name in ("demand", "doses")),
    )
    carryovers = F.aggregate(series, F.array().cast("array<bigint>"), append_carryover)
    weeks_with_carryover = (
        center_weeks.groupBy(*CENTER_KEY, F.weekday(WEEK_COLUMN))
        .agg(F.sort_array(F.collect_list(week)).alias("series"))
        .select(
            *CENTER_KEY,
            F.inline(
                F.zip_with(
                    series,
                    carryovers,
                    lambda week, doses: week.withField("carried_in", doses),
                )
            ),
        )
    )
    demand = F.col("demand")
    doses = F.col("doses")
    carried_in = F.col("carried_in")
    served = F.least(demand, carried_in + doses)
    expired = F.greatest(carried_in - demand, F.lit(0))
    return weeks_with_carryover.select(
        *CENTER_WEEK_KEY,
        demand,
        doses,
        carried_in,
        served.alias("served"),
        (demand - served).alias("unmet"),
        expired.alias("expired"),
        (carried_in + doses - served - expired).alias("carried_out"),
    )
