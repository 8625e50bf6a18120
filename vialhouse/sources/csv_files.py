"""Read and write UTF-8 comma-delimited CSV folders, for tools that do not read warehouse tables."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vialhouse.functions.delimited import split_all_records
from vialhouse.schemas import FILE_KEY
from vialhouse.sources.text_folders import read_partitioned_text, write_partitioned_text

# RFC 4180 quoting. Spark's defaults escape with a backslash, trim whitespace and rewrite line endings.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

RECORDS_PER_PART = 250_000


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write minimally quoted CSV files, each with a header, to a new folder.

    Nulls are written as empty fields and empty strings as ``""``, so rows round-trip through ``read_csv``.
    """
    rows.write.options(
        **_CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    ).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read a folder written by ``write_csv``, mapping fields by position and failing on schema mismatches."""
    # With the default ``nullValue``, the reader would also parse quoted empty strings as null.
    options = {
        "multiLine": True,
        "mode": "FAILFAST",
        "nullValue": uuid4().hex,
        "charToEscapeQuoteEscaping": '"',
    }
    return spark.read.schema(schema).options(**_CSV_OPTIONS, **options).csv(folder)


def export_records(records: DataFrame, folder: str) -> None:
    """Export each stored file as a separate CSV in a new folder. Headers must be at position 0.

    Each file is written to ``file_name=<name>/run_time=<run>/part=source_<id>.<number>/``, with ``.file_<id>``
    before the number if the records have a ``file_id``. Each part covers ``RECORDS_PER_PART`` consecutive
    positions, so large files are written in parallel and concatenating the parts in name order restores the file.
    """

    # The part name is computed per record, so the slow ``format_string`` is only used for out-of-range numbers.
    def format_id(prefix: str) -> Column:
        return F.concat(
            F.lit(f"{prefix}_"),
            F.coalesce(F.col(f"{prefix}_id").cast("string"), F.lit("null")),
        )

    file_id_segment = [format_id("file")] if "file_id" in records.columns else []
    part_number = F.floor(F.col("record_pos") / RECORDS_PER_PART)
    padded = F.when(
        part_number.between(0, 10**8 - 1), F.lpad(part_number.cast("string"), 8, "0")
    )
    part_name = F.concat_ws(
        ".",
        format_id("source"),
        *file_id_segment,
        padded.otherwise(F.format_string("%08d", part_number)),
    )
    lines = records.withColumns({"part": part_name, "value": F.col("record")})
    write_partitioned_text(
        lines, folder, ["file_name", "run_time", "part"], "record_pos"
    )


def read_exported_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read records written by ``export_records``, with ``file_id`` null if absent. Positions may have gaps."""
    parts = read_partitioned_text(
        spark,
        folder,
        StructType.fromDDL("file_name string, run_time timestamp_ntz, part string"),
    )

    def extract_number(pattern: str) -> Column:
        return F.regexp_extract("part", pattern, 1).try_cast("bigint")

    records = parts.withColumns(
        {
            "source_id": extract_number(r"source_(-?\d+)"),
            "file_id": extract_number(r"file_(-?\d+)"),
            "first_pos": F.shiftleft(extract_number(r"(\d+)$"), 32),
        }
    )
    records = records.select(
        *FILE_KEY,
        "file_id",
        "first_pos",
        F.posexplode(split_all_records(F.col("value"))),
    )
    position = (F.col("first_pos") + F.col("pos")).alias("record_pos")
    return records.select(*FILE_KEY, position, F.col("col").alias("record"), "file_id")
