"""Validate CSV records and map their fields to dataset columns by position."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vialhouse.functions.delimited import (
    STRICT_FIELD,
    is_well_formed,
    parse_values_strict,
)
from vialhouse.functions.values import SAFE_PATTERNS, parse_as
from vialhouse.operators.rows import with_column_evaluated_once
from vialhouse.schemas import Dataset


def filter_by_datasets(records: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    """Keep records whose ``file_name`` matches one of the datasets."""
    return records.filter(
        F.col("file_name").isin([dataset.file_name for dataset in datasets])
    )


def dispatch_by_dataset(
    datasets: Sequence[Dataset], build_expr: Callable[[Dataset], Column]
) -> Column:
    """Evaluate the expression for the dataset that matches each row's ``file_name``."""
    return F.coalesce(
        *(
            F.when(F.col("file_name") == dataset.file_name, build_expr(dataset))
            for dataset in datasets
        )
    )


def to_typed_rows(
    records: DataFrame, dataset: Dataset, *passthrough_cols: str
) -> DataFrame:
    """Parse a dataset's validated data records into its typed columns, preceded by ``passthrough_cols``."""
    fields = F.col("fields")
    typed_cols = (
        parse_as(fields[index], data_type).alias(name)
        for index, (name, data_type) in enumerate(dataset.columns.items())
    )
    return (
        filter_by_datasets(records, [dataset])
        .withColumn("fields", parse_values_strict(F.col("record")))
        .select(*passthrough_cols, *typed_cols)
    )


def with_validation_errors(
    records: DataFrame, datasets: Sequence[Dataset]
) -> DataFrame:
    """Add ``faults``, an array of (``column_no``, ``reason``, ``value``) structs that is empty for valid records.

    A record that is ``malformed`` or has the wrong ``width`` gets a single error at column 0. Otherwise,
    each field is checked for a ``bad_value`` or text that is ``too_long``. Most records pass a single
    fast-path regex, and only the rest are split and cast.
    """
    record, fields = F.col("record"), F.col("_fields")
    data_types = dispatch_by_dataset(
        datasets,
        lambda dataset: F.split(F.lit(" ".join(dataset.columns.values())), " "),
    )
    max_length = dispatch_by_dataset(
        datasets, lambda dataset: F.lit(dataset.max_text_length).cast("int")
    )
    no_errors = F.array().cast(
        "array<struct<column_no: int, reason: string, value: string>>"
    )

    def validate_field(value: Column, index: Column) -> Column:
        data_type = data_types[index]
        reason = F.when(
            data_type == "string", F.when(F.length(value) > max_length, "too_long")
        )
        for type_name in sorted(
            {
                type_name
                for dataset in datasets
                for type_name in dataset.columns.values()
            }
            - {"string"}
        ):
            reason = reason.when(
                (data_type == type_name)
                & value.isNotNull()
                & parse_as(value, type_name).isNull(),
                "bad_value",
            )
        return _build_error_struct(index + 1, reason, value)

    matches_fast_path = dispatch_by_dataset(
        datasets, lambda dataset: record.rlike(_build_fast_path_regex(dataset))
    )
    parsed_records = records.withColumn(
        "_fields", F.when(~matches_fast_path, parse_values_strict(record))
    )
    errors = (
        F.when(fields.isNull(), no_errors)
        .when(~is_well_formed(record), build_record_error("malformed"))
        .when(F.size(fields) != F.size(data_types), build_record_error("width"))
        .otherwise(
            F.filter(
                F.transform(fields, validate_field),
                lambda result: result["reason"].isNotNull(),
            )
        )
    )
    return with_column_evaluated_once(parsed_records, "faults", errors).drop("_fields")


def build_record_error(reason: str) -> Column:
    """Build the ``faults`` array for a record-level error."""
    return F.array(
        _build_error_struct(F.lit(0), F.lit(reason), F.lit(None).cast("string"))
    )


def _build_error_struct(column_no: Column, reason: Column, value: Column) -> Column:
    return F.struct(
        column_no.alias("column_no"), reason.alias("reason"), value.alias("value")
    )


def _build_fast_path_regex(dataset: Dataset) -> str:
    """Build a regex for typical records. Any match is guaranteed to conform to the dataset's schema."""
    max_length = dataset.max_text_length
    patterns = {
        **SAFE_PATTERNS,
        "string": (
            STRICT_FIELD if max_length is None else rf'[^",\r\n]{{0,{max_length}}}+'
        ),
    }
    return (
        r"\A"
        + ",".join(
            f"(?>{patterns.get(data_type, '')}|)"
            for data_type in dataset.columns.values()
        )
        + r"\z"
    )
