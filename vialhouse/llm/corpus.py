"""Corpus table reader and the id, text and passthrough column helpers shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Placeholder for a null document id; sorts after all real ids.
NULL_ID_SENTINEL = 2**63 - 1


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read ``<table_name>.parquet``, which can be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def doc_order_key() -> Column:
    """Return ``doc_id`` as a non-null join and tie-break key that sorts missing ids last."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID_SENTINEL))


def clean_quality_labels(labels_df: DataFrame) -> DataFrame:
    """Deduplicate to one ``quality`` label (0 or 1) per ``doc_id``, dropping null, invalid and conflicting labels."""
    valid_df = labels_df.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    label_range_df = valid_df.groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("quality").alias("highest")
    )
    return label_range_df.filter(F.col("quality") == F.col("highest")).drop("highest")


def nest_input_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add the working ``columns``."""
    return df.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in columns.items()),
    )


def unnest_input_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Undo ``nest_input_row`` and add ``columns``, replacing any input columns with the same names."""
    input_columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    new_columns = {name: value.alias(name) for name, value in columns.items()}
    return df.select(*(input_columns | new_columns).values())
