"""Compare the file-processing jobs against a pure Python reference that reads files sequentially."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from unittest.mock import ANY

import duckdb
import pytest

from tests import plain_files as plain
from tests.support import arrow_table, assert_rows
from vialhouse import schemas
from vialhouse.plans.ingest import decoding, deliveries, fetch, profiling, transform
from vialhouse.plans.marts import sql as marts_sql
from vialhouse.plans.warehouse import (
    backfill,
    daily,
    handover,
    intake,
    load,
    retention,
    validation,
)
from vialhouse.sources import csv_files
from vialhouse.streaming import files as streams

LOADS = {
    load.load_appointments: schemas.APPOINTMENTS,
    load.load_centers: schemas.CENTERS,
    load.load_allocations: schemas.ALLOCATIONS,
    load.load_stock: schemas.STOCK,
    load.load_geo: schemas.GAZETTEER,
    load.load_coverage: schemas.COVERAGE,
}


def read_decodable_files(data_dir):
    return [
        file for file in plain.read_landed_files(data_dir) if file["text"] is not None
    ]


def build_expected_database(data_dir):
    database = duckdb.connect()
    for dataset, rows in plain.build_expected_tables(data_dir).items():
        row_dicts = (dict(zip(dataset.columns, row, strict=True)) for row in rows)
        database.register(dataset.table, arrow_table(dataset.table, row_dicts))
    return database


def read_warehouse_table(warehouse, table, *columns):
    return warehouse.table(table).read().select(*columns)


def get_expected_fetch_results(data_dir):
    """Yield (file, source, status, parsed) per registered file; parsed is (header, rows, n_skipped) if staged."""
    sources = plain.sources(data_dir)
    for file in plain.read_landed_files(data_dir):
        if source := sources.get(file["source_id"]):
            if file["text"] is None:
                yield file, source, (
                    "transport_error" if file["content"] is None else "decode_error"
                ), None
            elif plain.md5(file["text"]) == source["previous_hash"]:
                yield file, source, "unchanged", None
            else:
                source["previous_hash"] = plain.md5(file["text"])
                yield file, source, "staged", plain.parse_delimited_text(file["text"])


def get_expected_load_results(data_dir):
    """Yield each file of the six datasets with its dataset, plus its failure reason and first invalid row, if any."""
    registry = plain.sources(data_dir)
    for file in plain.read_landed_files(data_dir):
        if not (
            dataset := plain.DATASETS_BY_FILE_NAME.get(
                registry.get(file["source_id"], {}).get("dataset", "") + ".csv"
            )
        ):
            continue
        if file["text"] is None:
            yield file, dataset, (
                "transport_error" if file["content"] is None else "decode_error"
            ), None
        elif not (rows := plain.parse_delimited_text(file["text"])[1]):
            yield file, dataset, "no_rows", None
        elif len(rows[0]) + 2 != len(dataset.columns):
            yield file, dataset, "width", None
        else:
            bad_row = next(
                (
                    n
                    for n, row in enumerate(rows, 1)
                    if plain.convert_record([None, *row, None], dataset)[1]
                ),
                None,
            )
            yield file, dataset, bad_row and "bad_value", bad_row


@pytest.fixture
def small_parts(monkeypatch):
    monkeypatch.setattr(csv_files, "RECORDS_PER_PART", 30)


def test_charset_transcode(spark, data_dir, warehouse):
    expected = [
        (
            (file["file_id"], file["charset"], False, None, None)
            if file["text"] is None
            else (
                file["file_id"],
                file["charset"],
                True,
                len(file["text"]),
                plain.md5(file["text"]),
            )
        )
        for file in plain.read_landed_files(data_dir)
        if file["content"] is not None
    ]
    assert_rows(
        decoding.charset_transcode(spark, data_dir, warehouse.location), expected
    )
    transcoded_df = read_warehouse_table(
        warehouse, "utf8_files", "file_id", "content"
    ).dropna()
    assert_rows(
        transcoded_df,
        [
            (file["file_id"], file["text"].encode())
            for file in read_decodable_files(data_dir)
        ],
    )
    undecodable_df = read_warehouse_table(
        warehouse, "reports/undecodable_files", "file_id", "charset"
    )
    assert_rows(undecodable_df, [row[:2] for row in expected if not row[2]])


def test_delimiter_detect(spark, data_dir):
    expected = [
        (file["file_id"], *plain.delimiters(file["text"]))
        for file in read_decodable_files(data_dir)
    ]
    assert_rows(decoding.delimiter_detect(spark, data_dir), expected)


def test_csv_scan_tolerant(spark, data_dir):
    expected = [
        (file["file_id"], row_number, row)
        for file in read_decodable_files(data_dir)
        for row_number, row in enumerate(plain.parse_delimited_text(file["text"])[1], 1)
    ]
    assert_rows(decoding.csv_scan_tolerant(spark, data_dir), expected)


def test_changed_sources(spark, data_dir):
    latest_files = {file["source_id"]: file for file in read_decodable_files(data_dir)}
    expected = []
    for source_id, source in plain.sources(data_dir).items():
        if source_id in latest_files:
            digest = plain.md5(latest_files[source_id]["text"])
            status = "unchanged" if digest == source["previous_hash"] else "changed"
            expected.append(
                (source_id, latest_files[source_id]["file_id"], status, digest)
            )
        else:
            expected.append((source_id, None, "no_file", source["previous_hash"]))
    assert_rows(deliveries.changed_sources(spark, data_dir), expected)


def test_fetch_and_stage(spark, data_dir, warehouse, small_parts):
    expected_log, expected_files, staged_records = [], {}, {}
    for file, source, status, parsed in get_expected_fetch_results(data_dir):
        counts = (None, None, None)
        if parsed:
            header, rows, n_skipped = parsed
            counts = (len(header), len(rows), n_skipped)
            key = (file["source_id"], source["dataset"] + ".csv", file["run_time"])
            records = [
                [None, *header],
                *([str(index), *row] for index, row in enumerate(rows)),
            ]
            expected_files[(*key, file["file_id"])] = plain.format_csv(records)
            staged_records |= {key: records} if rows else {}
        expected_log.append(
            (file["file_id"], file["source_id"], source["dataset"], status, *counts)
        )

    assert_rows(
        fetch.fetch_and_stage(spark, data_dir, warehouse.location), expected_log
    )
    assert plain.read_exported_files(warehouse.path("exports/staged")) == expected_files
    assert_rows(
        read_warehouse_table(
            warehouse, "staged_records", *schemas.FILE_KEY, "record_pos", "record"
        ),
        [
            (*key, n, plain.format_csv_record(row))
            for key, records in staged_records.items()
            for n, row in enumerate(records)
        ],
    )


def test_csv_handover(spark, data_dir, small_parts):
    files, expected = {}, []
    failures = {
        file["file_id"]: failure
        for file, _, failure, _ in get_expected_load_results(data_dir)
    }
    for file, source, _, parsed in get_expected_fetch_results(data_dir):
        if parsed and parsed[1] and file["file_id"] in failures:
            key = (file["source_id"], source["dataset"] + ".csv", file["run_time"])
            files[key] = parsed[1], failures[file["file_id"]]
    latest_valid_keys = {
        key[0]: key for key, (_, failure) in files.items() if not failure
    }
    for key, (rows, failure) in files.items():
        status = (
            "rejected"
            if failure
            else "current" if latest_valid_keys[key[0]] == key else "superseded"
        )
        for row_number, row in enumerate(rows, 1):
            expected.append(
                (
                    *key,
                    row_number,
                    plain.format_csv_record(
                        [str(row_number), *row, f"{key[2]:%Y-%m-%d %H:%M:%S}"]
                    ),
                    status,
                )
            )
    assert_rows(handover.csv_handover(spark, data_dir), expected)


def test_stream_file_arrival(spark, data_dir):
    published = defaultdict(lambda: (None, None, 0, 0))
    for file in read_decodable_files(data_dir):
        if rows := plain.parse_delimited_text(file["text"])[1]:
            n_values = sum(value is not None for row in rows for value in row)
            published[file["source_id"]] = (
                file["file_id"],
                file["run_time"],
                len(rows),
                n_values,
            )
    expected = [
        (key, source["dataset"], *published[key])
        for key, source in plain.sources(data_dir).items()
    ]
    assert_rows(streams.stream_file_arrival(spark, data_dir), expected)


def test_stream_new_payloads(spark, data_dir):
    payloads = {
        file["file_id"]: (file["source_id"], plain.md5(file["text"]), len(file["text"]))
        for file in read_decodable_files(data_dir)
    }
    emitted_df = streams.stream_new_payloads(spark, data_dir)
    assert_rows(emitted_df.drop("file_id"), set(payloads.values()))
    assert all(payloads[row.file_id] == row[:3] for row in emitted_df.collect())


def test_transform_staged_files(spark, data_dir, warehouse, small_parts):
    expected, expected_files = [], {}
    for key, header, rows in plain.read_valid_staged_files(data_dir):
        start_col = 1 if header[0] in ("", "Unnamed: 0") else 0
        records = [["id", *header[start_col:], "execution_date"]]
        for row_number, row in enumerate(rows, 1):
            records.append(
                [
                    str(row_number),
                    *plain.normalize_fields(row, len(header))[start_col:],
                    f"{key[2]:%Y-%m-%d %H:%M:%S}",
                ]
            )
            expected.append((*key, row_number, plain.format_csv_record(records[-1])))
        expected_files |= {(*key, None): plain.format_csv(records)} if rows else {}
    assert_rows(
        transform.transform_staged_files(spark, data_dir, warehouse.location), expected
    )
    assert (
        plain.read_exported_files(warehouse.path("exports/transformed"))
        == expected_files
    )


def test_staged_file_status(spark, data_dir):
    expected = {}
    for key, records in plain.read_file_records(data_dir, "staged_records").items():
        header, *rows = [
            plain.parse_record(record) for _, record in records if record
        ] or [[]]
        if header is None or None in rows:
            status = "malformed"
        else:
            status = (
                "no_rows"
                if not rows
                else "too_wide" if max(map(len, rows)) > len(header) else "ok"
            )
        expected[key] = (status, ANY if header is None else len(header), len(rows))
    assert {
        row[:3]: row[3:]
        for row in transform.staged_file_status(spark, data_dir).collect()
    } == expected


def test_csv_scan_inferred(spark, data_dir, warehouse):
    expected = []
    for key, header, rows in plain.read_valid_staged_files(data_dir):
        for index, name in enumerate(header):
            values = [
                row[index]
                for row in rows
                if row[index] and row[index] not in plain.NULL_TOKENS
            ]
            expected.append(
                (*key, index + 1, name, plain.infer_type(values), len(values))
            )
    assert_rows(
        profiling.csv_scan_inferred(spark, data_dir, warehouse.location), expected
    )
    files = plain.read_file_records(data_dir, "staged_records")
    unparsable = {key for key in files if any(record for _, record in files[key])} - {
        row[:3] for row in expected
    }
    assert_rows(
        read_warehouse_table(warehouse, "reports/unparsable_files", *schemas.FILE_KEY),
        unparsable,
    )


def test_staged_column_profile(spark, data_dir):
    columns = defaultdict(list)
    for (_, file_name, run_time), header, rows in plain.read_valid_staged_files(
        data_dir
    ):
        for row in rows:
            for name, field in zip(header, row, strict=True):
                columns[file_name, run_time.date(), name].append(field)
    expected = []
    for key, fields in columns.items():
        distinct_values = set(fields) - plain.NULL_TOKENS - {""}
        n_null_tokens = sum(field in plain.NULL_TOKENS for field in fields)
        max_length = max(map(len, distinct_values), default=None)
        expected.append(
            (
                *key,
                len(fields),
                fields.count(""),
                n_null_tokens,
                len(distinct_values),
                max_length,
            )
        )
    assert_rows(profiling.staged_column_profile(spark, data_dir), expected)


def test_header_drift(spark, data_dir):
    last_seen, expected = {}, []
    for key, records in plain.read_file_records(data_dir, "staged_records").items():
        header = next(
            (plain.parse_record(record) for _, record in records if record), None
        )
        if header is None:
            continue
        names = [name or "" for name in header]
        names = names[1:] if names[0] in ("", "Unnamed: 0") else names
        prev_run_time, prev_names = last_seen.get(key[:2], (None, names))
        if names != prev_names:
            n_shifted = sum(
                new != old for new, old in zip(names, prev_names, strict=False)
            )
            expected.append(
                (
                    *key,
                    prev_run_time,
                    sorted({*names} - {*prev_names}),
                    sorted({*prev_names} - {*names}),
                    n_shifted,
                )
            )
        last_seen[key[:2]] = key[2], names
    assert_rows(profiling.header_drift(spark, data_dir), expected)


@pytest.mark.parametrize("job", LOADS, ids=lambda job: job.__name__)
def test_load_single_dataset(spark, data_dir, job):
    latest_loads = plain.get_latest_loads(
        plain.validate_transformed_files(data_dir), LOADS[job]
    )
    loaded_df = job(spark, data_dir)
    assert loaded_df.dtypes == [("source_id", "bigint"), *LOADS[job].columns.items()]
    assert_rows(
        loaded_df,
        [
            (source_id, *row)
            for source_id, (_, rows) in latest_loads.items()
            for row in rows
        ],
    )


def test_load_warehouse(spark, data_dir):
    loads = plain.validate_transformed_files(data_dir)
    expected = []
    latest_loads = {
        dataset.file_name: plain.get_latest_loads(loads, dataset)
        for dataset in schemas.DATASETS
    }
    for (source_id, name, run_time), (rows, errors) in loads.items():
        status = (
            "rejected"
            if errors
            else (
                "current"
                if latest_loads[name][source_id][0] == run_time
                else "superseded"
            )
        )
        n_stored = len(rows) if status == "current" else 0
        expected.append(
            (
                source_id,
                name,
                run_time,
                name.removesuffix("_ds.csv"),
                status,
                len(rows),
                n_stored,
            )
        )
    assert_rows(load.load_warehouse(spark, data_dir), expected)


def test_load_reject_report(spark, data_dir, warehouse):
    expected = [
        (*key, *error)
        for key, (_, errors) in plain.validate_transformed_files(data_dir).items()
        for error in errors
    ]
    assert_rows(
        validation.build_reject_report(spark, data_dir, warehouse.location), expected
    )
    records_by_file = {
        key: dict(records[1:])
        for key, records in plain.read_file_records(
            data_dir, "transformed_records"
        ).items()
    }
    quarantined = {
        (*error[:4], records_by_file[error[:3]].get(error[3])) for error in expected
    }
    assert_rows(
        read_warehouse_table(
            warehouse, "quarantine", *schemas.FILE_KEY, "record_pos", "record"
        ),
        quarantined,
    )


def test_archive_retention(spark, data_dir, warehouse):
    files = plain.read_file_records(data_dir, "transformed_records")
    loads = plain.validate_transformed_files(data_dir)
    archived = {(*key[:2], key[2].date()): key for key in sorted(files)}
    latest_valid_keys = {
        key[:2]: key for key in archived.values() if key in loads and not loads[key][1]
    }
    expected, retained_records = [], []
    for (source_id, name, day), key in archived.items():
        is_recent = day + timedelta(days=1) >= max(snapshot[2] for snapshot in archived)
        action = (
            "recent"
            if is_recent
            else "needed" if latest_valid_keys.get(key[:2]) == key else "expired"
        )
        records = (
            [] if action == "expired" else [(*key, *record) for record in files[key]]
        )
        expected.append(
            (
                source_id,
                f"{name[:-4]}_{day}.csv",
                day,
                action,
                len(files[key]),
                len(records),
            )
        )
        retained_records += records
    assert_rows(
        retention.archive_and_expire_snapshots(spark, data_dir, warehouse.location),
        expected,
    )
    archive_df = spark.read.schema(schemas.RECORDS).parquet(
        warehouse.path("archive"), recursiveFileLookup=True
    )
    assert_rows(archive_df, retained_records)
    rerun_df = retention.expire_snapshots(
        retention.get_archive_table(warehouse), keep_days=2
    )
    assert_rows(rerun_df, [row for row in expected if row[3] != "expired"])


def test_table_append(spark, data_dir):
    existing_rows = [
        (row["code_postal"], row["code_commune_insee"])
        for row in plain.table(data_dir, "gazetteer")
    ]
    latest_loads = plain.get_latest_loads(
        plain.validate_transformed_files(data_dir), schemas.GAZETTEER
    )
    appended_rows = [
        (row[3], row[1]) for _, rows in latest_loads.values() for row in rows
    ]
    postcodes = defaultdict(lambda: ([], []))
    for version, rows in enumerate((existing_rows, existing_rows + appended_rows)):
        for postcode, commune in rows:
            postcodes[postcode][version].append(commune)
    expected = [
        (key, len(old), len(new), len(set(new) - {None}))
        for key, (old, new) in postcodes.items()
    ]
    assert_rows(load.table_append(spark, data_dir), expected)


def test_backfill_daily_loads(spark, data_dir):
    loads = plain.validate_transformed_files(data_dir)
    weekly_rows = defaultdict(list)
    for day in {
        run_time.date()
        for _, name, run_time in loads
        if name == schemas.APPOINTMENTS.file_name
    }:
        for source_id, (run_time, rows) in plain.get_latest_loads(
            loads, schemas.APPOINTMENTS, day
        ).items():
            for row in rows:
                weekly_rows[day, row[7]].append(
                    (source_id, run_time.date() < day, row[8])
                )
    expected = []
    for key, rows in weekly_rows.items():
        counts = [nb for _, _, nb in rows if nb is not None]
        stale_flags = {source_id: is_stale for source_id, is_stale, _ in rows}
        expected.append(
            (
                *key,
                len(rows),
                sum(counts) if counts else None,
                len(stale_flags),
                sum(stale_flags.values()),
            )
        )
    assert_rows(backfill.backfill_daily_loads(spark, data_dir), expected)


def test_daily_file_verdicts(spark, data_dir):
    published, latest_per_day, expected = {}, {}, []
    for file, dataset, failure, bad_row in get_expected_load_results(data_dir):
        source_id = file["source_id"]
        status = failure or (
            "unchanged" if published.get(source_id) == file["text"] else "superseded"
        )
        expected.append(
            [
                file["file_id"],
                source_id,
                dataset.file_name,
                file["run_time"],
                status,
                bad_row,
            ]
        )
        if status == "superseded":
            published[source_id], latest_per_day[source_id, file["run_time"].date()] = (
                file["text"],
                expected[-1],
            )
    for row in latest_per_day.values():
        row[4] = "loaded"
    assert_rows(intake.daily_file_verdicts(spark, data_dir), expected)


def test_daily_refresh_next_day(spark, sample_dir):
    def get_run_index(file):
        return sum(file["received_at"] >= datetime(2022, 1, day) for day in (1, 4))

    valid_files = [
        (file, dataset)
        for file, dataset, failure, _ in get_expected_load_results(sample_dir)
        if not failure
    ]
    watermarks = {}
    published = {}
    counts = defaultdict(Counter)
    for file, dataset in sorted(valid_files, key=lambda pair: get_run_index(pair[0])):
        source_id, sort_key = file["source_id"], (file["run_time"], file["file_id"])
        watermarks[source_id] = max(sort_key, watermarks.get(source_id, sort_key))
        is_duplicate = (
            source_id in published and published[source_id][0]["text"] == file["text"]
        )
        status = (
            "late"
            if sort_key < watermarks[source_id]
            else "skipped" if is_duplicate else "published"
        )
        counts[source_id][status] += 1
        published |= {source_id: (file, dataset)} if status == "published" else {}

    mart_summary = (
        build_expected_database(sample_dir)
        .execute(marts_sql.DATAMART_SUMMARY)
        .fetchall()
    )
    expected = [
        (name, None, n, None if name == "dim_date" else total, *[None] * 5)
        for name, n, _, total in mart_summary
    ]
    for source_id, (file, dataset) in published.items():
        rows = [
            dict(zip(dataset.columns, [None, *row]))
            for row in plain.parse_delimited_text(file["text"])[1]
        ]
        measures = [
            int(row[name])
            for row in rows
            for name in ("nb", "nb_doses")
            if row.get(name)
        ]
        file_summary = (
            len(rows),
            sum(measures) if measures else None,
            file["run_time"].date(),
            plain.md5(file["text"]),
        )
        expected.append(
            (
                dataset.table,
                source_id,
                *file_summary,
                *(
                    counts[source_id][status]
                    for status in ("published", "skipped", "late")
                ),
            )
        )
    assert_rows(daily.daily_refresh_next_day(spark, sample_dir), expected)


def test_daily_refresh(spark, data_dir):
    database = build_expected_database(data_dir)
    mart_summary = database.execute(marts_sql.DATAMART_SUMMARY).fetchall()
    expected = [
        (name, n_rows, None if name == "dim_date" else total)
        for name, n_rows, _, total in mart_summary
    ]
    for dataset in schemas.DATASETS:
        total = {"appointments": "sum(nb)", "stock_levels": "sum(nb_doses)"}.get(
            dataset.table, "NULL"
        )
        expected += database.execute(
            f"SELECT '{dataset.table}', count(*), {total} FROM {dataset.table}"
        ).fetchall()
    assert_rows(daily.daily_refresh(spark, data_dir), expected)


def test_daily_refresh_restart(spark, data_dir):
    expected = (
        build_expected_database(data_dir)
        .execute(marts_sql.OVERLOAD_MONITORING)
        .fetchall()
    )
    assert_rows(daily.daily_refresh_restart(spark, data_dir), expected)
