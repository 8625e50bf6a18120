"""Test the daily refresh across multiple days, including recovery from interruptions and failures."""

import re
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import assert_rows, make_input_df, physical_plan, write_table
from vialhouse.plans.ingest.fetch import fetch_and_stage
from vialhouse.plans.warehouse.daily import DailyRefresh, daily_refresh
from vialhouse.schemas import ALLOCATIONS, APPOINTMENTS
from vialhouse.sources.tables import Table

SOURCES = [
    {"source_id": 1, "dataset": APPOINTMENTS.name},
    {"source_id": 2, "dataset": APPOINTMENTS.name},
    {"source_id": 3, "dataset": ALLOCATIONS.name},
]


def make_appointments_file(file_id, source_id, day, nb, charset="utf-8"):
    text = f"a;b;c;d;e;f;g;h;i;j\n11;IDF;75;{source_id};Hôpital, Nord;1;2022-01-03;{nb};NA\n"
    run_time = datetime(2022, 1, day)
    return {
        "file_id": file_id,
        "source_id": source_id,
        "run_time": run_time,
        "content": text.encode(charset),
    }


DAY_ONE = [
    make_appointments_file(1, 1, 1, 10),
    make_appointments_file(2, 2, 1, 20),
    make_appointments_file(3, 3, 1, 0)
    | {
        "content": b"a,b,c,d,e,f,g,h,i,j,k\n1,2022-01-03,11,IDF,75,Paris,75001,Nord,1,6,5\n"
    },
]


@pytest.fixture
def run(spark, warehouse):
    def refresh(files, stop_after=None):
        sources_df = make_input_df(spark, "feed_sources", SOURCES)
        DailyRefresh(warehouse).run(
            sources_df, make_input_df(spark, "feed_files", files), stop_after
        )

    return refresh


def mart(warehouse):
    return (
        warehouse.table("overload_monitoring")
        .read()
        .select("id_centre", "nb_rdv_pris", "doses_allouees")
    )


def list_table_files(warehouse, table=""):
    return set(Path(warehouse.path(table)).rglob("*"))


def test_incremental_refresh_handles_unchanged_invalid_and_late_files(run, warehouse):
    run(DAY_ONE)
    assert_rows(mart(warehouse), [("1", 10, 6), ("2", 20, None)])
    initial_files = list_table_files(warehouse)
    run(DAY_ONE)
    assert list_table_files(warehouse) == initial_files

    run(
        [
            make_appointments_file(4, 1, 3, 10, "utf-16"),
            make_appointments_file(5, 2, 3, "12.0"),
        ]
    )
    assert_rows(mart(warehouse), [("1", 10, 6), ("2", 20, None)])
    failed_df = warehouse.table("reports/failed_files").read()
    assert_rows(failed_df.select("file_id", "status", "bad_row"), [(5, "bad_value", 1)])

    run(
        [
            make_appointments_file(6, 1, 2, 99),
            make_appointments_file(7, 2, 4, 21),
            make_appointments_file(8, 2, 5, 20),
        ]
    )
    assert_rows(mart(warehouse), [("1", 10, 6), ("2", 20, None)])
    assert_rows(
        warehouse.table("file_log").read().select("file_id", "status"),
        enumerate(
            ["loaded"] * 3 + ["unchanged", "bad_value", "late", "loaded", "loaded"], 1
        ),
    )
    archive_df = (
        warehouse.table("archive").read().filter("source_id = 2 AND record_pos > 0")
    )
    assert_rows(
        archive_df.select("execution_date", "record"),
        [
            (
                date(2022, 1, day),
                f'1,11,IDF,75,2,"Hôpital, Nord",1,2022-01-03,{nb},,,2022-01-0{day} 00:00:00',
            )
            for day, nb in [(1, 20), (4, 21), (5, 20)]
        ],
    )


def test_archive_keeps_latest_valid_file_per_day_including_late_arrivals(
    run, warehouse
):
    non_numeric_file = DAY_ONE[2] | {
        "content": DAY_ONE[2]["content"].replace(b",6,", b",NC,")
    }
    run(
        [
            make_appointments_file(10, 1, 2, 10),
            make_appointments_file(20, 1, 2, 20),
            make_appointments_file(30, 1, 4, 30),
            non_numeric_file,
        ]
    )
    run(
        [
            make_appointments_file(15, 1, 2, 15),
            make_appointments_file(40, 1, 3, 30),
            make_appointments_file(50, 1, 1, "bad"),
        ]
    )
    assert_rows(
        warehouse.table("file_log")
        .read()
        .filter("source_id = 1")
        .select("file_id", "status"),
        [
            (10, "superseded"),
            (20, "loaded"),
            (30, "loaded"),
            (15, "late"),
            (40, "late"),
            (50, "bad_value"),
        ],
    )
    archive_df = (
        warehouse.table("archive").read().filter("source_id = 1 AND record_pos = 1")
    )
    assert_rows(
        archive_df.selectExpr("day(execution_date)", "split(record, ',')[9]"),
        [(2, "20"), (3, "30"), (4, "30")],
    )
    assert_rows(
        warehouse.table("reports/late_files").read().select("file_id"), [(15,), (40,)]
    )
    assert_rows(
        warehouse.table("reports/unreadable_allocations")
        .read()
        .select("source_id", "value"),
        [(3, "NC")],
    )
    assert_rows(mart(warehouse), [("1", 30, None)])


@pytest.mark.parametrize("job", [daily_refresh, fetch_and_stage])
def test_incremental_run_scans_only_new_content_without_shuffling_by_source(
    spark, tmp_path, warehouse, configure, monkeypatch, job
):
    write_table(tmp_path, "feed_sources", SOURCES)
    write_table(tmp_path, "feed_files", DAY_ONE)
    job(spark, str(tmp_path), warehouse.location)
    write_table(tmp_path, "feed_files", [make_appointments_file(4, 1, 2, 11)])

    settings = {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "maxMetadataStringLength": "999",
    }
    configure({f"spark.sql.{name}": value for name, value in settings.items()})
    plans = []
    original_init = DataFrameWriter.__init__
    monkeypatch.setattr(
        DataFrameWriter,
        "__init__",
        lambda writer, df: plans.append(physical_plan(df)) or original_init(writer, df),
    )
    job(spark, str(tmp_path), warehouse.location)

    (plan,) = [plan for plan in plans if "content:binary" in plan]
    (scan,) = re.findall(".*content:binary.*", plan)
    assert "GreaterThanOrEqual(file_id,4)" in scan and "2022-01-02" in scan
    assert set(re.findall(r"hashpartitioning\((\w+)", plan)) == {"file_id"}


def test_run_resumes_after_each_stage_without_repeating_steps(run, warehouse):
    run(DAY_ONE, stop_after="appointments")
    initial_files = list_table_files(warehouse, "appointments")
    assert not any(
        warehouse.table(name).exists()
        for name in ("allocations", "dim_center", "published_sources")
    )
    for step in ("dim_date", "overload_monitoring", "archive"):
        run(DAY_ONE, stop_after=step)
        assert (
            warehouse.table(step).exists()
            and not warehouse.table("published_sources").exists()
        )
    run(DAY_ONE, stop_after="published_sources")
    run(DAY_ONE)
    assert list_table_files(warehouse, "appointments") == initial_files
    assert_rows(mart(warehouse), [("1", 10, 6), ("2", 20, None)])
    assert_rows(warehouse.table("file_log").read().select("status"), [("loaded",)] * 3)


def test_failed_load_blocks_marts_and_resumes_before_newer_files(
    run, warehouse, monkeypatch
):
    original_upsert = Table.upsert

    def failing_upsert(table, *args):
        if table.path.endswith("allocations"):
            raise OSError("storage is down")
        return original_upsert(table, *args)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage is down"
    ):
        patch.setattr(Table, "upsert", failing_upsert)
        run(DAY_ONE)
    assert not warehouse.table("overload_monitoring").exists()

    run([make_appointments_file(4, 2, 2, 25)])
    assert_rows(mart(warehouse), [("1", 10, 6), ("2", 25, None)])


def test_rejects_unknown_stop_after_step(run):
    with pytest.raises(ValueError, match="no table named"):
        run(DAY_ONE, stop_after="lunch")
