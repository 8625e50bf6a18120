"""Test helpers for building small input tables and comparing results."""

import re
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from vialhouse.schemas import INPUTS, parse_ddl_columns

ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "decimal(38,18)": pa.decimal128(38, 18),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
SPARK_TYPES = {"integer": "int", "timestamp": "timestamp_ntz", "varchar": "string"}

# Forced broadcasts are limited to tables with one row per calendar day, postcode or Unicode character.
BOUNDED_KEYS = {"jour", "execution_date", "postcode", "character"}


def arrow_table(table_name, rows):
    """Build an Arrow table from dict rows using an input table's schema. Omitted columns are null."""
    schema = pa.schema(
        {
            column: ARROW_TYPES[dtype]
            for column, dtype in parse_ddl_columns(INPUTS[table_name]).items()
        }
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_table(data_dir, table_name, rows):
    """Append rows to an input table in `data_dir` as a new Parquet part file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def make_input_df(spark, table_name, rows):
    """Create a DataFrame with the schema of an input table."""
    return spark.createDataFrame(arrow_table(table_name, rows), INPUTS[table_name])


def connect(data_dir):
    """Return a DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for table_name in INPUTS:
        path = Path(data_dir) / f"{table_name}.parquet"
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{file_pattern}'"
            )
    return connection


def _normalize_value(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return float(f"{value:.12g}") if isinstance(value, float) else value


def assert_rows(actual_df, expected):
    """Assert that the DataFrame contains exactly the expected rows, including duplicates, in any order."""
    actual_counts = Counter(map(_normalize_value, actual_df.collect()))
    expected_counts = Counter(map(_normalize_value, expected))
    unexpected = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} unexpected, such as {unexpected[:3]}; {len(missing)} missing, such as {missing[:3]}"


def assert_matches_sql(actual_df, sql, data_dir):
    """Assert that the DataFrame's columns, types and rows match a DuckDB query over the same tables."""
    result = connect(data_dir).execute(sql)
    duckdb_dtypes = [
        (name, str(dtype).lower()) for name, dtype, *_ in result.description
    ]
    assert actual_df.dtypes == [
        (name, SPARK_TYPES.get(dtype, dtype)) for name, dtype in duckdb_dtypes
    ]
    assert_rows(actual_df, result.fetchall())


def physical_plan(df):
    """Return the physical plan as a string. This is the final plan if the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable_plan(plan):
    """Assert there are no Cartesian or nested loop joins, single-partition sorts, row-wise Python UDFs or unbounded broadcasts."""
    assert not re.search(
        r"CartesianProduct|NestedLoopJoin|BatchEvalPython|Sort .*\n.*SinglePartition",
        plan,
    ), plan
    assert (
        set(re.findall(r"BroadcastHashJoin \[.*?\], \[(\w+)", plan)) <= BOUNDED_KEYS
    ), plan
