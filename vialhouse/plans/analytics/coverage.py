"""Vaccination coverage based on the latest published figures for each reporting zone."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vialhouse.functions.aggregates import safe_divide, total
from vialhouse.functions.values import parse_head_count
from vialhouse.operators.rows import get_latest_records, filter_not_null
from vialhouse.sources.inputs import read_table

# Source labels for the aggregate rows that are mixed in with the detail rows.
ALL_AGES = "TOUT_AGE"
ALL_VACCINES = "Tout vaccin"

# Count column suffixes for first dose, full course and booster.
MEASURES = ("1_inj", "termine", "rappel")

_SERIES_KEY = ("departement_residence", "classe_age", "type_vaccin")


def coverage_by_region_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first-dose and full-course coverage rates by region, age band and week."""
    return compute_regional_coverage(read_table(spark, data_dir, "coverage"))


def compute_regional_coverage(coverage_df: DataFrame) -> DataFrame:
    """Compute population-weighted rates as ratios of sums. Zones with any masked count are excluded from all sums."""
    count_columns = {
        "population": "population_insee",
        "first_dose": "effectif_cumu_1_inj",
        "completed": "effectif_cumu_termine",
    }
    zones_df = _get_latest_coverage(
        coverage_df.filter(F.col("type_vaccin") == ALL_VACCINES),
        "region_residence",
        *count_columns.values(),
    )
    has_valid_counts = F.least(*(F.col(name).isNotNull() for name in count_columns))
    return (
        zones_df.withColumns(
            {
                name: parse_head_count(F.col(source))
                for name, source in count_columns.items()
            }
        )
        .groupBy("region_residence", "classe_age", "date")
        .agg(
            F.count_if(has_valid_counts).alias("n_zones"),
            F.count_if(~has_valid_counts).alias("n_masked"),
            *(
                total(name, where=has_valid_counts).alias(name)
                for name in count_columns
            ),
        )
        .withColumns(
            {
                f"{name}_rate": safe_divide(name, "population")
                for name in ("first_dose", "completed")
            }
        )
    )


def coverage_running_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published running totals that decrease or do not reconcile with the weekly counts."""
    return audit_running_totals(read_table(spark, data_dir, "coverage"))


def audit_running_totals(coverage_df: DataFrame) -> DataFrame:
    """Compare each total with the one exactly seven days earlier. Unparseable counts are not flagged."""
    count_columns = [
        f"{prefix}_{measure}"
        for measure in MEASURES
        for prefix in ("effectif", "effectif_cumu")
    ]
    previous_week_window = (
        Window.partitionBy(*_SERIES_KEY).orderBy("day").rangeBetween(-7, -7)
    )
    measure_structs = (
        F.struct(
            F.lit(measure).alias("measure"),
            F.max(f"effectif_cumu_{measure}")
            .over(previous_week_window)
            .alias("previous_total"),
            F.col(f"effectif_{measure}").alias("weekly"),
            F.col(f"effectif_cumu_{measure}").alias("total"),
        )
        for measure in MEASURES
    )
    delta = F.col("total") - F.col("previous_total")
    return (
        _get_latest_coverage(coverage_df, *count_columns)
        .withColumns(
            {
                "day": F.unix_date("date"),
                **{name: parse_head_count(F.col(name)) for name in count_columns},
            }
        )
        .withColumn("measures", F.array(*measure_structs))
        .select(*_SERIES_KEY, "date", F.inline("measures"))
        .withColumn(
            "fault",
            F.when(delta < 0, "decrease").when(delta != F.col("weekly"), "mismatch"),
        )
        .filter(F.col("fault").isNotNull())
    )


def _get_latest_coverage(coverage_df: DataFrame, *columns: str) -> DataFrame:
    return get_latest_records(
        filter_not_null(coverage_df, *_SERIES_KEY, "date"),
        [*_SERIES_KEY, "date"],
        columns,
    )
