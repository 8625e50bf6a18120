"""Tests for idempotent reruns and incremental loads against an existing warehouse."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.plain_files import md5
from tests.support import assert_matches_sql, assert_rows, make_input_df, write_table
from vialhouse.plans.ingest import deliveries, fetch, transform
from vialhouse.plans.marts import build, measures, overload
from vialhouse.plans.marts import sql as marts_sql
from vialhouse.plans.marts.dimensions import build_calendar
from vialhouse.plans.warehouse import archive, backfill, load, merges
from vialhouse.plans.warehouse import sql as warehouse_sql
from vialhouse.schemas import STOCK
from vialhouse.sources.inputs import read_table
from vialhouse.sources.tables import BUCKETS_SETTING, MissingTableError


def make_file_records(source_id, run_time, *records):
    file_key = {
        "source_id": source_id,
        "file_name": STOCK.file_name,
        "run_time": run_time,
    }
    return [
        file_key | {"record_pos": 10 * n, "record": record}
        for n, record in enumerate(records)
    ]


def make_stock_file(source_id, day, doses, hour=0):
    return make_file_records(
        source_id, datetime(2022, 1, day, hour), "header", f"1,,,,,007,,,{doses},,"
    )


def get_partition_files(df, partition_value):
    return {path for path in df.inputFiles() if f"={partition_value}/" in path}


def test_load_replaces_only_sources_with_newer_valid_file(spark, warehouse):
    def load_and_read(records):
        load.load_files(
            make_input_df(spark, "transformed_records", records), [STOCK], warehouse
        )
        return warehouse.table(STOCK.table).read().select("source_id", "nb_doses")

    load_and_read(
        [row for source_id in (1, 2, 3, 4) for row in make_stock_file(source_id, 2, 10)]
    )
    updates = (
        make_stock_file(1, 3, 11)
        + make_stock_file(2, 3, "12.0")
        + make_stock_file(3, 1, 13)
        + make_stock_file(5, 1, 15)
    )
    loaded_df = load_and_read(updates)
    assert_rows(loaded_df, [(1, 11), (2, 10), (3, 10), (4, 10), (5, 15)])
    assert_rows(
        warehouse.table("reports/rejected_files").read().select("source_id", "fault"),
        [(2, "bad_value")],
    )
    rerun_df = load_and_read(updates)
    assert set(rerun_df.inputFiles()) >= set(loaded_df.inputFiles())
    assert_rows(rerun_df, loaded_df.collect())


def test_single_source_update_rewrites_only_one_bucket(spark, warehouse, configure):
    def load_and_list_files(records):
        load.load_files(
            make_input_df(spark, "transformed_records", records), [STOCK], warehouse
        )
        return set(warehouse.table(STOCK.table).read().inputFiles())

    files_before = load_and_list_files(
        [row for source_id in range(100) for row in make_stock_file(source_id, 1, 10)]
    )
    configure({BUCKETS_SETTING: "3"})
    files_after = load_and_list_files(make_stock_file(7, 2, 11))
    assert len(files_before) == 16 and len(files_before - files_after) == 1
    assert_rows(
        warehouse.table(STOCK.table).read().groupBy("nb_doses").count(),
        [(10, 99), (11, 1)],
    )


def test_same_day_rerun_replaces_only_updated_source_snapshot(spark, warehouse):
    table = archive.get_archive_table(warehouse)
    initial_records = (
        make_stock_file(1, 1, 10)
        + make_stock_file(1, 2, 11)
        + make_stock_file(2, 2, 20)
    )
    archive.archive_files(
        make_input_df(spark, "transformed_records", initial_records), table
    )
    day_one_files = get_partition_files(table.read(), "2022-01-01")
    for records in (make_stock_file(1, 2, 12, hour=9), initial_records):
        archive.archive_files(
            make_input_df(spark, "transformed_records", records), table
        )
    expected = (
        make_stock_file(1, 1, 10)
        + make_stock_file(1, 2, 12, hour=9)
        + make_stock_file(2, 2, 20)
    )
    assert_rows(
        table.read().drop("execution_date"), [tuple(row.values()) for row in expected]
    )
    assert get_partition_files(table.read(), "2022-01-01") == day_one_files


def test_backfill_replaces_only_requested_date_snapshot(spark, warehouse):
    records = (
        make_stock_file(1, 1, 10)
        + make_stock_file(1, 2, "bad")
        + make_stock_file(1, 3, 30)
    )
    backfill.replay_loads(
        make_input_df(spark, "transformed_records", records), STOCK, warehouse
    )
    corrected_df = make_input_df(
        spark,
        "transformed_records",
        make_stock_file(1, 1, 11) + make_stock_file(1, 2, 20),
    )
    snapshots_df = backfill.replay_loads(
        corrected_df, STOCK, warehouse, [date(2022, 1, 2)]
    )
    assert_rows(
        snapshots_df.select(F.day("run_date"), "nb_doses"), [(1, 10), (2, 20), (3, 30)]
    )


def test_change_detection_rerun_uses_stored_hashes_and_finds_no_changes(
    spark, odd_dir, warehouse
):
    first_run_df = deliveries.changed_sources(spark, odd_dir, warehouse.location)
    assert not first_run_df.filter("status = 'changed'").isEmpty()
    rerun_df = deliveries.changed_sources(spark, odd_dir, warehouse.location)
    assert_rows(
        rerun_df, first_run_df.replace("changed", "unchanged", "status").collect()
    )
    stored_hashes_df = (
        warehouse.table("checked_sources").read().select("source_id", "previous_hash")
    )
    assert_rows(
        stored_hashes_df, first_run_df.select("source_id", "stored_hash").collect()
    )


def test_incremental_fetch_resumes_from_staged_hashes(spark, warehouse):
    source = {
        "source_id": 1,
        "dataset": "one",
        "uri": "feed:1",
        "previous_hash": "True",
    }
    sources_df = make_input_df(spark, "feed_sources", [source])
    files = [
        {
            "file_id": n,
            "source_id": 1,
            "run_time": datetime(2022, 1, n),
            "content": content,
        }
        for n, content in enumerate(
            [b"a;b\n1;2\n", None, b"a;b\n1;2\n", b"a;b\n3,5;NA\n"], 1
        )
    ]
    fetch.stage_files(
        sources_df, make_input_df(spark, "feed_files", files[:1]), warehouse
    )
    log_df = fetch.stage_files(
        sources_df, make_input_df(spark, "feed_files", files), warehouse
    )
    assert_rows(
        log_df.select("file_id", "status"),
        enumerate(["staged", "transport_error", "unchanged", "staged"], 1),
    )
    assert_rows(
        warehouse.table("staged_records").read().select("record"),
        zip([",a,b", "0,1,2", ",a,b", '0,"3,5",']),
    )
    assert_rows(
        warehouse.table("reports/failed_fetches").read(),
        [(2, 1, "feed:1", "transport_error")],
    )
    assert_rows(
        warehouse.table("staged_sources").read(),
        [(1, "one", "feed:1", md5("a;b\n3,5;NA\n"))],
    )


def test_empty_retry_preserves_staged_file(spark, warehouse):
    sources_df = make_input_df(
        spark, "feed_sources", [{"source_id": 1, "dataset": "one"}]
    )
    attempts = enumerate([b"a\nold\n", b"a\ngood\n", b"", b"a\n"])
    files = [
        {
            "file_id": n,
            "source_id": 1,
            "run_time": datetime(2022, 1, 1),
            "content": text,
        }
        for n, text in attempts
    ]
    for batch in (files[:3], files):
        fetch.stage_files(
            sources_df, make_input_df(spark, "feed_files", batch), warehouse
        )
        assert_rows(
            warehouse.table("staged_records").read().select("record"),
            [(",a",), ("0,good",)],
        )


def test_staged_file_is_marked_consumed_only_after_successful_write(
    spark, warehouse, monkeypatch
):
    def raise_storage_error(*_):
        raise OSError("storage is down")

    run_time = datetime(2022, 1, 1)
    staged_df = make_input_df(
        spark,
        "staged_records",
        make_file_records(1, run_time, ",a", "0,x")
        + make_file_records(2, run_time, ",a"),
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(transform, "export_records", raise_storage_error)
        transform.consume_staged(staged_df, warehouse)
    assert not warehouse.table("consumed_files").exists()

    for _ in range(2):
        output_df = transform.consume_staged(staged_df, warehouse)
        assert_rows(
            output_df.select("record"),
            [("id,a,execution_date",), ("1,x,2022-01-01 00:00:00",)],
        )
        assert_rows(
            warehouse.table("consumed_files").read(), [(1, STOCK.file_name, run_time)]
        )
        assert_rows(
            warehouse.table("reports/failed_transforms")
            .read()
            .select("source_id", "fault"),
            [(2, "no_rows")],
        )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (merges.appointments_upsert, warehouse_sql.MERGED_APPOINTMENTS),
        (merges.center_directory_merge, warehouse_sql.MERGED_DIRECTORY),
        (overload.overload_incremental_refresh, marts_sql.OVERLOAD_INCREMENTAL_REFRESH),
        (build.build_datamart, marts_sql.DATAMART_SUMMARY),
    ],
    ids=["appointments", "directory", "incremental mart", "datamart"],
)
def test_job_is_idempotent(spark, odd_dir, warehouse, job, sql):
    job(spark, odd_dir, warehouse.location)
    assert_matches_sql(job(spark, odd_dir, warehouse.location), sql, odd_dir)


def test_appointment_merge_is_independent_of_batch_order(spark, odd_dir, warehouse):
    appointments_df = read_table(spark, odd_dir, "appointments")
    table = warehouse.table("merged", "quarter")
    for batch_filter in (
        "execution_date >= '2022-03-22'",
        "execution_date < '2022-03-22'",
    ):
        merges.merge_appointments(appointments_df.filter(batch_filter), table)
    expected_df = merges.appointments_upsert(spark, odd_dir).drop("action")
    assert_rows(table.read().select(*expected_df.columns), expected_df.collect())


def test_soft_deleted_center_keeps_attributes_and_can_be_reinserted(
    spark, tmp_path, warehouse
):
    def merge_snapshot(folder, names):
        rows = [
            {"id": gid, "gid": gid, "nom": name, "execution_date": date(2022, 1, 1)}
            for gid, name in names.items()
        ]
        write_table(tmp_path / folder, "centers", rows)
        write_table(tmp_path / folder, "center_archive", [])
        return merges.center_directory_merge(
            spark, str(tmp_path / folder), warehouse.location
        ).select("action", "nom")

    merge_snapshot("monday", {1: "Nord", 2: "Sud"})
    assert_rows(
        merge_snapshot("tuesday", {1: None}), [("updated", None), ("deleted", "Sud")]
    )
    assert_rows(
        merge_snapshot("wednesday", {1: None, 2: "Sud"}),
        [("unchanged", None), ("inserted", "Sud")],
    )


def test_refresh_rewrites_only_partitions_with_late_arriving_rows(spark, warehouse):
    affected_week = date(21, 3, 1)
    unaffected_week = date(2021, 3, 8)
    today = date(2022, 7, 1)
    center = {"id_centre": "1", "execution_date": unaffected_week}
    appointments = [
        center | {"departement": "75", "date_debut_semaine": week, "nb": 5}
        for week in (affected_week, unaffected_week)
    ]
    appointments_df = make_input_df(spark, "appointments", appointments)
    late_allocation = appointments[0] | {
        "code_departement": "75",
        "doses_allouees": "9",
        "execution_date": today,
    }
    mart = warehouse.table("mart", "date_debut_semaine")
    overload.refresh_weeks(
        mart, appointments_df, make_input_df(spark, "allocations", []), date.min
    )
    files_before = get_partition_files(mart.read(), unaffected_week)
    assert overload.refresh_weeks(
        mart,
        appointments_df,
        make_input_df(spark, "allocations", [late_allocation]),
        today,
    ) == [affected_week]
    assert_rows(
        mart.read(),
        [
            ("1", "75", affected_week, 5, 9, None),
            ("1", "75", unaffected_week, 5, None, None),
        ],
    )
    assert (
        files_before
        and get_partition_files(mart.read(), unaffected_week) == files_before
    )


def test_build_datamart_reuses_existing_date_dimension(spark, odd_dir, warehouse):
    warehouse.table("dim_date").replace(
        build_calendar(spark, date(2026, 1, 1), date(2026, 1, 31))
    )
    build.build_datamart(spark, odd_dir, warehouse.location)
    assert_rows(
        warehouse.table("overload_monitoring").read().select("mois_anee").distinct(),
        [("01 2026",), (" ",)],
    )


def test_strict_build_reports_unparseable_measures_and_preserves_existing_marts(
    spark, odd_dir, warehouse
):
    existing_rows = (
        warehouse.table("overload_monitoring").replace(spark.range(3)).collect()
    )
    with pytest.raises(measures.UnreadableMeasureError):
        build.build_datamart(spark, odd_dir, warehouse.location, strict=True)
    assert_rows(warehouse.table("overload_monitoring").read(), existing_rows)
    assert_matches_sql(
        warehouse.table("reports/unreadable_allocations").read(),
        marts_sql.UNREADABLE_MEASURES,
        odd_dir,
    )


def test_build_datamart_writes_nothing_when_base_table_is_missing(
    spark, tmp_path, warehouse
):
    write_table(tmp_path, "centers", [])
    with pytest.raises(MissingTableError):
        build.build_datamart(spark, str(tmp_path), warehouse.location)
    assert not (tmp_path / "warehouse").exists()
