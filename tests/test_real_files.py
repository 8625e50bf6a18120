"""Tests for CSV export, file import and end-to-end CLI runs using files on disk."""

import csv
from datetime import datetime
from itertools import product

from tests import plain_files as plain
from tests.support import assert_rows, make_input_df
from vialhouse import cli
from vialhouse.plans.warehouse.exports import export_csv
from vialhouse.schemas import RECORDS, parse_ddl_columns
from vialhouse.sources import csv_files
from vialhouse.sources.landing import read_record_folder


def read_csv_rows(path):
    with open(path, encoding="utf-8", newline="") as file:
        return list(csv.reader(file))


def test_export_csv_round_trips_text_with_minimal_quoting(spark, tmp_path):
    texts = [
        None,
        "NA",
        "😀",
        *(
            "".join(chars)
            for n in range(4)
            for chars in product('a ",\r\n\\#\t\0', repeat=n)
        ),
    ]
    rows = [(n, text, text) for n, text in enumerate(texts)]
    exported_df = export_csv(
        spark.createDataFrame(rows, "id int, a string, b string").coalesce(1),
        str(tmp_path / "out"),
    )
    assert_rows(exported_df, rows)

    fields = ('""' if text == "" else plain.format_csv_record([text]) for text in texts)
    (csv_path,) = (tmp_path / "out").glob("*.csv")
    expected_lines = (f"{n},{field},{field}\n" for n, field in enumerate(fields))
    assert csv_path.read_bytes().decode() == "id,a,b\n" + "".join(expected_lines)


def test_export_csv_can_prepend_unnamed_index_column(spark, tmp_path):
    assert_rows(
        export_csv(spark.range(50), str(tmp_path / "out"), index=True), zip(range(50))
    )
    parts = [read_csv_rows(path) for path in (tmp_path / "out").glob("*.csv")]
    assert all(part[0] == ["", "id"] for part in parts)
    assert sorted(int(row[0]) for part in parts for row in part[1:]) == list(range(50))


def test_multipart_export_preserves_record_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "RECORDS_PER_PART", 7)
    file_key = (-3, "odd name: 100%/é.csv", datetime(2022, 3, 27, 2, 30, 0, 5))
    lines = ["id,note", *(f'{n}," two\r\nlines, ""quoted"" "' for n in range(1, 100))]
    rows = [
        dict(zip(parse_ddl_columns(RECORDS), (*file_key, n, line), strict=True))
        for n, line in enumerate(lines)
    ]
    csv_files.export_records(
        make_input_df(spark, "staged_records", rows[::-1]), str(tmp_path / "out")
    )

    assert len(list((tmp_path / "out").rglob("part-*"))) == 15
    assert plain.read_exported_files(tmp_path / "out") == {
        (*file_key, None): "".join(line + "\n" for line in lines)
    }
    actual_rows = (
        csv_files.read_exported_records(spark, str(tmp_path / "out"))
        .orderBy("record_pos")
        .collect()
    )
    assert [(row[:3], row.record) for row in actual_rows] == [
        (file_key, line) for line in lines
    ]


def test_read_record_folder_preserves_order_across_input_splits(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4096",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = [""] * 9000 + [f"{n},é" for n in range(9000)]
    (tmp_path / "big.csv").write_text("\n".join(lines), encoding="utf-8")
    records = (
        read_record_folder(spark, str(tmp_path), 7, datetime(2022, 3, 27, 2, 30))
        .orderBy("record_pos")
        .collect()
    )
    assert [row.record for row in records] == lines
    assert len({row.record_pos for row in records}) == len(lines)
    assert records[0][:3] == (7, "big.csv", datetime(2022, 3, 27, 2, 30))


def test_multiline_read_preserves_quoted_line_breaks(spark, tmp_path):
    (tmp_path / "notes.csv").write_bytes(b'a,b\r\n1,"two\r\nlines"\r\n2,x')
    records_df = read_record_folder(
        spark, str(tmp_path), 7, datetime(2022, 1, 1), multi_line=True
    )
    assert_rows(
        records_df.select("record_pos", "record"),
        enumerate(["a,b", '1,"two\r\nlines"', "2,x"]),
    )


def test_cli_jobs_run_end_to_end_from_downloads_to_report(spark, tmp_path, warehouse):
    landing_dir = tmp_path / "landing zone"
    (landing_dir / "files" / "day 1").mkdir(parents=True)
    downloads = [
        ("a.csv", ""),
        ("b.csv", ""),
        ("c.csv", 0),
        ("gone.csv", 9),
        ("a.csv", 999),
    ]
    contents = {
        "sources.csv": "source_id,dataset,uri,previous_hash\n"
        "1,appointments_by_center_ds,feed:1,True\n2,vaccination_vs_appointment_ds,feed:2,\n"
        "3,geo_etendue_ds,feed:3,\n4,vaccination_stock_ds,feed:4,\n5,vaccination_stock_ds,feed:5,\n",
        "downloads.csv": "file_id,source_id,run_time,received_at,path,n_bytes\n"
        + "".join(
            f"{n},{n},2022-01-04 00:00:00,2022-01-04 00:05:00,day 1/{name},{size}\n"
            for n, (name, size) in enumerate(downloads, 1)
        ),
        "files/day 1/a.csv": "a;b;c;d;e;f;g;h;i;j\r\n11;IDF;01;7;Sœurs;1;2022-01-03;10;0;0\r\n",
        "files/day 1/b.csv": "a,b,c,d,e,f,g,h,i,j,k\n7,2022-01-03,11,IDF,01,Ain,01001,Nord,1,8,5\n",
        "files/day 1/c.csv": "",
    }
    for name, text in contents.items():
        (landing_dir / name).write_bytes(text.encode("cp1252"))

    cli.main(
        ["import_downloads", str(landing_dir), "--warehouse-dir", warehouse.location]
    )
    for job in (
        "manifest_ingest",
        "fetch_and_stage",
        "transform_staged_files",
        "load_warehouse",
        "build_datamart",
    ):
        cli.main([job, warehouse.location, "--warehouse-dir", warehouse.location])
    cli.main(
        [
            "overloaded_center_weeks",
            warehouse.location,
            "--output",
            str(tmp_path / "report"),
        ]
    )

    assert_rows(
        spark.read.parquet(str(tmp_path / "report")).drop("date_debut_semaine"),
        [("7", "01", 10, 8, 2, 1.25)],
    )
    assert_rows(
        warehouse.table("appointments").read().select("nom_centre"), [("Sœurs",)]
    )
    assert_rows(
        warehouse.table("reports/failed_deliveries").read().select("uri", "status"),
        [
            ("feed:3", "empty"),
            ("feed:4", "transport_error"),
            ("feed:5", "transport_error"),
        ],
    )


def test_cli_parses_job_parameters_as_typed_options():
    options = cli.build_parser().parse_args(
        ["appointments_upsert", "in", "--since", "2022-02-01"]
    )
    assert (
        options.since == datetime(2022, 2, 1).date() and options.warehouse_dir is None
    )
