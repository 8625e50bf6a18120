"""Profiling of staged files: type inference, column statistics and header drift."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vialhouse.functions import delimited
from vialhouse.functions.aggregates import total
from vialhouse.functions.dates import run_date
from vialhouse.functions.values import NUMBER_PATTERN, matches_pattern, parse_integer
from vialhouse.operators.record_files import filter_csv_records, with_previous_file
from vialhouse.plans.ingest import staging
from vialhouse.schemas import FILE_KEY
from vialhouse.sources.inputs import read_records, read_table
from vialhouse.sources.scratch import materialize
from vialhouse.sources.tables import Warehouse

# Bit flag for each candidate type, ordered narrowest first.
_TYPE_BITS = {"bigint": 1, "double": 2, "boolean": 4}


def csv_scan_inferred(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Infer the column types of every staged file and report unparsable files."""
    records = read_records(spark, data_dir, "staged_records")
    blocks = materialize(staging.validate_blocks(records))
    unparsable = (
        staging.summarize_files(blocks)
        .filter(F.col("fault") != "no_rows")
        .drop("names")
    )
    Warehouse(spark, warehouse_dir).report("unparsable_files", unparsable)
    return infer_types(records, blocks)


def infer_types(records: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the narrowest type that fits all values and the non-null count, per file and column."""
    values = F.posexplode(delimited.parse_values_lenient(F.col("record"))).alias(
        "index", "value"
    )
    column_stats = (
        staging.get_valid_records(records, blocks)
        .select(*FILE_KEY, values)
        .filter(F.col("value").isNotNull())
        .groupBy(*FILE_KEY, "index")
        .agg(
            F.count("*").alias("n_values"),
            F.bit_and(_compatible_types_mask(F.col("value"))).alias("types"),
        )
    )
    parsable_files = staging.summarize_files(blocks).filter(
        F.col("fault").isNull() | (F.col("fault") == "no_rows")
    )
    columns = parsable_files.select(
        *FILE_KEY, F.posexplode("names").alias("index", "column_name")
    )
    inferred_type = F.coalesce(
        F.when(F.col("n_values").isNull(), "empty"),
        *(
            F.when(F.col("types").bitwiseAND(bit) != 0, name)
            for name, bit in _TYPE_BITS.items()
        ),
        F.lit("string"),
    )
    return columns.join(column_stats, [*FILE_KEY, "index"], "left").select(
        *FILE_KEY,
        (F.col("index") + 1).alias("column_no"),
        "column_name",
        inferred_type.alias("inferred_type"),
        F.coalesce("n_values", F.lit(0)).alias("n_values"),
    )


def _compatible_types_mask(value: Column) -> Column:
    bigint_bit = F.when(
        parse_integer(value, "bigint").isNotNull(), _TYPE_BITS["bigint"]
    ).otherwise(0)
    # The first two branches are fast paths for common values and do not change the result.
    return (
        F.when(~F.lit(" +-.0123456789tTfF").contains(F.left(value, F.lit(1))), 0)
        .when(
            value.rlike(r"\A[0-9]{1,18}\z"), _TYPE_BITS["bigint"] + _TYPE_BITS["double"]
        )
        .when(matches_pattern(value, NUMBER_PATTERN), bigint_bit + _TYPE_BITS["double"])
        .when(matches_pattern(value, "(?i)true|false"), _TYPE_BITS["boolean"])
        .otherwise(0)
    )


def staged_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return empty, null-token and distinct counts and maximum length per dataset, run date and column."""
    return profile_columns(read_records(spark, data_dir, "staged_records"))


def profile_columns(records: DataFrame) -> DataFrame:
    """Profile the columns of valid files, pre-aggregating so each distinct value is evaluated only once."""
    blocks = materialize(staging.validate_blocks(records))
    values = delimited.parse_field_values(F.col("record")).alias("value")
    fields = staging.get_valid_records(records, blocks).select(
        "file_name",
        run_date().alias("run_date"),
        F.inline(F.arrays_zip(F.col("names").alias("column_name"), values)),
    )
    value = F.coalesce("value", F.lit(""))
    is_null_token = value.isin(*delimited.NULL_TOKENS)
    has_value = (value != "") & ~is_null_token
    return (
        fields.groupBy("file_name", "run_date", "column_name", "value")
        .count()
        .groupBy("file_name", "run_date", "column_name")
        .agg(
            total("count").alias("n_fields"),
            total("count", where=value == "").alias("n_empty"),
            total("count", where=is_null_token).alias("n_tokens"),
            F.count_if(has_value).alias("n_distinct"),
            F.max(F.when(has_value, F.length(value))).alias("max_length"),
        )
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged files whose columns changed since the previous run, which a positional load would miss."""
    return compare_headers(read_table(spark, data_dir, "staged_records"))


def compare_headers(records: DataFrame) -> DataFrame:
    """List each file's added and removed columns, and count the positions whose column name changed."""
    column_names = delimited.parse_field_values(F.col("header"))
    files = (
        filter_csv_records(records)
        .filter(F.col("record") != "")
        .groupBy(*FILE_KEY)
        .agg(F.min_by("record", "record_pos").alias("header"))
        .filter(delimited.is_well_formed(F.col("header")))
        .select(*FILE_KEY, delimited.drop_index_header(column_names).alias("columns"))
    )
    current_columns = F.col("columns")
    previous_columns = F.col("previous.columns")
    shifted_columns = F.filter(
        current_columns, lambda name, index: name != F.get(previous_columns, index)
    )
    return (
        with_previous_file(files, "columns")
        .filter(current_columns != previous_columns)
        .select(
            *FILE_KEY,
            F.col("previous.run_time").alias("previous_run_time"),
            F.sort_array(F.array_except(current_columns, previous_columns)).alias(
                "added"
            ),
            F.sort_array(F.array_except(previous_columns, current_columns)).alias(
                "removed"
            ),
            F.size(shifted_columns).alias("n_shifted"),
        )
    )
