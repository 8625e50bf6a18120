"""Tests that table writes are atomic and rewrite only the affected partitions."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import assert_rows, physical_plan
from vialhouse.session import run_concurrently
from vialhouse.sources.clustered import open_bucketed_table, write_clustered
from vialhouse.sources.folders import Folder
from vialhouse.sources.inputs import read_table, stream_table
from vialhouse.sources.scratch import frees_scratch, materialize, get_checkpoint_dir
from vialhouse.sources.tables import MissingTableError

MONDAY = date(2022, 1, 3)
TUESDAY = date(2022, 1, 4)
INITIAL_ROWS = [
    ("a", MONDAY, 1),
    ("a", MONDAY, 2),
    (None, MONDAY, 3),
    ("b", TUESDAY, 4),
    ("c", None, 5),
]


@pytest.fixture
def rows(spark):
    return lambda values: spark.createDataFrame(
        values, "key string, day date, n int"
    ).coalesce(1)


@pytest.fixture
def table(warehouse, rows):
    numbers_table = warehouse.table("numbers", "day")
    numbers_table.replace(rows(INITIAL_ROWS), tag="first")
    return numbers_table


def get_partition_files(table, day):
    return {path for path in table.read().inputFiles() if f"day={day}" in path}


@pytest.mark.parametrize("read", [read_table, stream_table])
def test_reading_missing_table_raises(spark, warehouse, read):
    with pytest.raises(MissingTableError):
        read(spark, warehouse.location, "centers")


@pytest.mark.parametrize(
    "change", ["replace", "append", "replace_partitions", "upsert"]
)
def test_failed_write_leaves_table_unchanged(table, rows, change):
    failing_df = rows(INITIAL_ROWS).withColumn(
        "n", F.when(F.col("n") < 5, 0).otherwise(F.raise_error("disk full"))
    )
    with pytest.raises(PySparkException, match="disk full"):
        getattr(table, change)(failing_df, *([["key"]] if change == "upsert" else []))
    assert_rows(table.read(), INITIAL_ROWS)
    assert table.tag() == "first"


def test_reader_keeps_snapshot_when_table_is_replaced(table, rows):
    snapshot_df = table.read()
    assert_rows(table.replace(rows([])), [])
    assert_rows(snapshot_df, INITIAL_ROWS)
    old_folders = {
        str(Path(path.removeprefix("file://")).parents[1])
        for path in snapshot_df.inputFiles()
    }
    assert old_folders <= set(table.unused_folders())


def test_create_if_absent_is_noop_for_existing_table(table, rows):
    assert_rows(table.create_if_absent(rows([])), INITIAL_ROWS)
    assert table.unused_folders() == []


def test_append_keeps_duplicates_and_existing_files(table, rows):
    files_before = set(table.read().inputFiles())
    table.append(rows(INITIAL_ROWS))
    assert_rows(table.read(), INITIAL_ROWS * 2)
    assert files_before < set(table.read().inputFiles())


def test_upsert_replaces_all_rows_per_key_in_affected_partitions_only(table, rows):
    tuesday_files = get_partition_files(table, TUESDAY)
    table.upsert(rows([("a", MONDAY, 6), ("d", MONDAY, 7)]), ["key"])
    table.upsert(rows([(None, MONDAY, 8)]), ["key"])
    assert_rows(
        table.read(),
        [("a", MONDAY, 6), ("d", MONDAY, 7), (None, MONDAY, 8), *INITIAL_ROWS[3:]],
    )
    assert get_partition_files(table, TUESDAY) == tuesday_files


def test_replace_partitions_overwrites_null_partition_and_clears_listed_partition(
    table, rows
):
    table.replace_partitions(rows([("z", None, 9)]), also=[TUESDAY])
    assert_rows(table.read(), [*INITIAL_ROWS[:3], ("z", None, 9)])


def test_write_rejects_schema_or_partitioning_mismatch(warehouse, table, rows):
    with pytest.raises(ValueError, match="split by day"):
        warehouse.table("numbers").upsert(rows(INITIAL_ROWS), ["key"])
    with pytest.raises(ValueError, match="has columns"):
        table.append(rows(INITIAL_ROWS).withColumn("n", F.lit("text")))


def test_version_file_cannot_be_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "second")
    assert folder.names() == ["1.json"] and folder.read_text("1.json") == "first"


def test_report_logs_warning_only_when_non_empty(warehouse, rows, caplog):
    warehouse.report("odd_numbers", rows([]))
    assert "odd numbers" not in caplog.text
    warehouse.report("odd_numbers", rows(INITIAL_ROWS))
    assert "5 odd numbers" in caplog.text


def test_lookup_prunes_to_one_bucket_after_catalog_entry_is_dropped(
    spark, warehouse, rows
):
    input_df = rows([(f"key {n}", MONDAY, n) for n in range(200)] + INITIAL_ROWS)
    written_table = write_clustered(
        input_df, warehouse.path("clustered"), ["key", "day"], buckets=8
    )
    spark.sql(f"DROP TABLE {written_table.name}")
    reopened_table = open_bucketed_table(spark, warehouse.path("clustered"))
    assert "Exchange" not in physical_plan(
        reopened_table.read().groupBy("key", "day").count()
    )
    assert_rows(reopened_table.lookup("a", MONDAY), INITIAL_ROWS[:2])
    assert_rows(reopened_table.lookup("c", None), INITIAL_ROWS[4:])
    scan = (
        reopened_table.lookup("a", MONDAY)
        ._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
    )
    assert scan.selectedPartitions().partitionCount() == 1


def test_materialize_writes_to_checkpoint_dir(spark, rows):
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in materialize(rows(INITIAL_ROWS)).inputFiles()
    )


def test_job_deletes_scratch_files_not_referenced_by_result(spark, rows):
    scratch_files = []

    def materialize_and_track(df):
        materialized_df = materialize(df)
        scratch_files.append(
            Path(materialized_df.inputFiles()[0].removeprefix("file://"))
        )
        return materialized_df

    inner_job = frees_scratch(
        lambda: materialize_and_track(
            *run_concurrently(spark, lambda: materialize_and_track(rows(INITIAL_ROWS)))
        )
    )
    assert_rows(
        frees_scratch(lambda: materialize_and_track(inner_job()))(), INITIAL_ROWS
    )
    assert [file.exists() for file in scratch_files] == [False, False, True]


def test_free_superseded_deletes_only_folders_written_by_same_instance(
    warehouse, table, rows
):
    second_writer = warehouse.table("numbers", "day")
    for n in (6, 7):
        second_writer.replace_partitions(rows([("a", MONDAY, n)]))
    assert len(table.unused_folders()) == 2
    second_writer.free_superseded()
    (remaining_folder,) = [
        folder
        for folder in table.unused_folders()
        if any(Path(folder).rglob("*.parquet"))
    ]
    assert remaining_folder.endswith(f"day={MONDAY}")
    assert_rows(table.read(), [("a", MONDAY, 7), *INITIAL_ROWS[3:]])


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_checkpoint_dir(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "/shared/"}, sparkContext=context
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
