"""Test CSV exports with many small files, one per source and run. All feeds here are synthetic."""

from datetime import datetime
from uuid import uuid4

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests import plain_files as plain
from tests.support import assert_rows, write_table
from vialhouse.functions import delimited
from vialhouse.plans.ingest.fetch import fetch_and_stage
from vialhouse.plans.ingest.transform import transform_staged_files
from vialhouse.plans.warehouse.handover import csv_handover
from vialhouse.schemas import STOCK
from vialhouse.sources import text_folders
from vialhouse.sources.csv_files import RECORDS_PER_PART, export_records
from vialhouse.sources.text_folders import read_partitioned_text, write_partitioned_text

RUN_TIME = datetime(2022, 1, 4)
SOURCE_IDS = range(300)


def write_feed_tables(data_dir, make_content):
    sources = [
        {"source_id": n, "dataset": STOCK.name, "uri": f"feed:{n}"} for n in SOURCE_IDS
    ]
    files = [
        {"file_id": n, "source_id": n, "run_time": RUN_TIME, "content": make_content(n)}
        for n in SOURCE_IDS
    ]
    write_table(data_dir, "feed_sources", sources)
    write_table(data_dir, "feed_files", files)
    return str(data_dir)


def read_part_files(directory):
    return sorted(
        (str(path.parent.relative_to(directory)), path.read_bytes())
        for path in directory.rglob("part-*")
    )


def make_numbered_lines(spark):
    return spark.range(0, 6, numPartitions=1).selectExpr(
        "id div 3 AS key", "string(id) AS value"
    )


def test_csv_handover_uses_executor_file_io(
    spark, tmp_path, warehouse, no_hadoop_text, monkeypatch
):
    monkeypatch.setattr(text_folders, "_FILES_PER_BATCH", 7)
    data_dir = write_feed_tables(tmp_path, lambda n: f'a;b\n0{n};" x\r\ny "\n'.encode())
    expected = [
        (n, STOCK.file_name, RUN_TIME, 1, f'1,0{n}," x\r\ny ",{RUN_TIME}', "rejected")
        for n in SOURCE_IDS
    ]
    assert_rows(csv_handover(spark, data_dir, warehouse.location), expected)
    for step in ("staged", "transformed"):
        assert len(plain.read_exported_files(warehouse.path(f"exports/{step}"))) == len(
            SOURCE_IDS
        )


def test_fetch_uses_executor_file_io(spark, tmp_path, warehouse, no_hadoop_text):
    log_df = fetch_and_stage(
        spark,
        write_feed_tables(tmp_path, lambda n: f"a;b\n{n};é\n".encode()),
        warehouse.location,
    )
    assert_rows(log_df, [(n, n, STOCK.name, "staged", 2, 1, 0) for n in SOURCE_IDS])
    expected = {
        (n, STOCK.file_name, RUN_TIME, n): f",a,b\n0,{n},é\n" for n in SOURCE_IDS
    }
    assert plain.read_exported_files(warehouse.path("exports/staged")) == expected


def test_fetch_skips_field_rewrite_for_clean_records(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr(
        delimited, "rewrite_fields", lambda fields, width: F.lit("by field")
    )
    fetch_and_stage(
        spark,
        write_feed_tables(tmp_path, lambda n: f"a;b;c\n{n};é\n{n};NA\n".encode()),
        warehouse.location,
    )
    expected = {
        (n, STOCK.file_name, RUN_TIME, n): f",a,b,c\n0,{n},é,\n1,by field\n"
        for n in SOURCE_IDS
    }
    assert plain.read_exported_files(warehouse.path("exports/staged")) == expected


@pytest.mark.parametrize("large_types", ["false", "true"])
def test_part_names_handle_any_source_id_and_position(
    spark, tmp_path, configure, large_types
):
    configure({"spark.sql.execution.arrow.useLargeVarTypes": large_types})
    parts = [
        (7, 0, "7.00000000"),
        (-7, -1, "-7.-0000001"),
        (None, 12, "null.00000012"),
        (7, 10**8, "7.100000000"),
    ]
    rows = [
        (source_id, "a.csv", RUN_TIME, part_number * RECORDS_PER_PART, name)
        for source_id, part_number, name in parts
    ]
    schema = "source_id bigint, file_name string, run_time timestamp_ntz, record_pos bigint, record string"
    export_records(spark.createDataFrame(rows, schema), str(tmp_path / "out"))
    written = {
        path.rpartition("/")[2]: text
        for path, text in read_part_files(tmp_path / "out")
    }
    assert written == {
        f"part=source_{name}": f"{name}\n".encode() for *_, name in parts
    }


def test_fetch_with_charset_detection_uses_executor_file_io(
    spark, tmp_path, warehouse, no_hadoop_text
):
    name = "Hôpital général de Besançon à côté du marché"
    data_dir = write_feed_tables(
        tmp_path, lambda n: f"a;b\n{n};{name}\n".encode("IBM850" if n % 2 else "UTF-8")
    )
    fetch_and_stage(spark, data_dir, warehouse.location, guess_charsets=True)
    assert_rows(
        warehouse.table("reports/charset_guesses").read().select("file_id"),
        zip(SOURCE_IDS[1::2]),
    )
    expected = {
        (n, STOCK.file_name, RUN_TIME, n): f",a,b\n0,{n},{name}\n" for n in SOURCE_IDS
    }
    assert plain.read_exported_files(warehouse.path("exports/staged")) == expected


def test_transform_uses_executor_file_io(spark, tmp_path, warehouse, no_hadoop_text):
    records = [
        {
            "source_id": n,
            "file_name": "a.csv",
            "run_time": RUN_TIME,
            "record_pos": position,
            "record": record,
        }
        for n in SOURCE_IDS
        for position, record in enumerate([",a", f"0,0{n}", "1,NA"])
    ]
    write_table(tmp_path, "staged_records", records)
    assert transform_staged_files(
        spark, str(tmp_path), warehouse.location
    ).count() == 2 * len(SOURCE_IDS)
    expected = {
        (
            n,
            "a.csv",
            RUN_TIME,
            None,
        ): f"id,a,execution_date\n1,0{n},{RUN_TIME}\n2,,{RUN_TIME}\n"
        for n in SOURCE_IDS
    }
    assert plain.read_exported_files(warehouse.path("exports/transformed")) == expected


def test_local_and_remote_filesystems_produce_identical_files(
    spark, tmp_path, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    mount_table = f"store{uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./out", tmp_path.as_uri()
    )
    local_uri = f"file://{tmp_path}"
    remote_uri = f"viewfs://{mount_table}/out"
    partition_schema = StructType.fromDDL("name string, run timestamp_ntz")
    names = [
        None,
        "..",
        "é 😀+%41",
        "".join(map(chr, range(1, 64))),
        "".join(map(chr, range(64, 128))),
    ]
    partition_keys = [
        (name, run)
        for name in names
        for run in (None, RUN_TIME, datetime(2022, 3, 27, 2, 30, 0, 50))
    ]
    rows = [
        (*key, n, line)
        for key in partition_keys
        for n, line in enumerate(["é", None, '"a\r\nb"'])
    ]
    lines_df = spark.createDataFrame(
        rows[::-1], "name string, run timestamp_ntz, n int, value string"
    )

    write_partitioned_text(
        lines_df, f"{local_uri}/by tasks", partition_schema.names, "n"
    )
    write_partitioned_text(
        lines_df, f"{remote_uri}/by_spark", partition_schema.names, "n"
    )
    assert read_part_files(tmp_path / "by tasks") == read_part_files(
        tmp_path / "by_spark"
    )
    for path in (
        f"{local_uri}/by tasks",
        f"{local_uri}/by_spark",
        f"{remote_uri}/by tasks",
    ):
        assert_rows(
            read_partitioned_text(spark, path, partition_schema),
            [('é\n\n"a\r\nb"\n', *key) for key in partition_keys],
        )


def test_failed_write_commits_no_output(spark, tmp_path):
    key = F.when(F.col("value") == "5", "x" * 300).otherwise(F.col("value"))
    with pytest.raises(PythonException, match="File name too long"):
        write_partitioned_text(
            make_numbered_lines(spark).withColumn("key", key),
            str(tmp_path / "out"),
            ["key"],
            "value",
        )
    assert not (tmp_path / "out").exists()


def test_existing_directory_is_not_overwritten(spark, tmp_path):
    write_partitioned_text(
        make_numbered_lines(spark), str(tmp_path / "out"), ["key"], "value"
    )
    with pytest.raises(FileExistsError):
        write_partitioned_text(
            make_numbered_lines(spark).limit(1), str(tmp_path / "out"), ["key"], "value"
        )
    assert read_part_files(tmp_path / "out") == [
        ("key=0", b"0\n1\n2\n"),
        ("key=1", b"3\n4\n5\n"),
    ]


def test_task_retry_does_not_duplicate_lines(spark, tmp_path):
    for _ in range(2):
        text_folders._write_on_executors(
            make_numbered_lines(spark), str(tmp_path), ["key"]
        )
    assert read_part_files(tmp_path) == [
        ("key=0", b"0\n1\n2\n"),
        ("key=1", b"3\n4\n5\n"),
    ]
