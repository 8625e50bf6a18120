"""Generators for small input tables in which nearly every row is an edge case.

All data is synthetic, including the phone numbers, URLs and corrupted files.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.plain_files import md5
from tests.support import write_table
from vialhouse.schemas import DATASETS

MONDAYS = [date(2022, 3, 7) + timedelta(weeks=n) for n in range(8)]
WEEKS = MONDAYS * 4 + [
    None,
    date(2022, 3, 9),
    date(2022, 3, 16),
    date(21, 3, 1),
    date(2017, 12, 31),
    date(2018, 12, 31),
    date(2021, 1, 3),
    date(2026, 1, 5),
]
RUN_DATES = [
    date(2021, 12, 31),
    date(2022, 1, 1),
    date(2022, 3, 21),
    date(2022, 3, 22),
    date(2022, 4, 4),
]
CENTER_IDS = ["1"] * 12 + ["2", "3", "7", "10"] * 4
CENTER_IDS += [
    None,
    "",
    "007",
    "7.0",
    " 7",
    "7.0.0",
    "00",
    "-4",
    "C7",
    "40",
    "040.0",
    "é",
    "😀",
    "\uffff",
]
DEPARTMENTS = ["75"] * 6 + ["01"] * 3 + ["1", "2A", "", None]
NAMES = ["Gymnase Nord", "GYMNASE NORD ", "Gymnase Sud", "Gymnse Nrd"]
NAMES += ["Hôpital", "Ho\u0302pital", "HÔPITAL", "Ab", "", None]
COMMUNES = ["75001", "75001", "97401", "97", "2A004", "1", "", None]
POSTCODES = [
    "75020",
    "75020.0",
    "1020",
    "01020",
    "1020.0",
    "75 020 CEDEX 2",
    "99999",
    "9",
    "123456",
    "",
    ".",
    None,
]
COUNTS = [10, 10, 5, 0, 1, 40, 120, -30, None]
MEASURES = [
    "100",
    "100",
    "50",
    "7",
    "0",
    " 12 ",
    "012",
    "+12",
    "-12",
    "12.0",
    "1 200",
    "NC",
    "",
    "12\n",
    "١٢",
    None,
]
HEAD_COUNTS = [
    "0",
    "10",
    "20",
    "30",
    "10.0",
    "010",
    "999999999",
    "1000000000",
    "NS",
    " 10",
    "10.00",
    "-1",
    "",
    None,
]
URLS = [
    "https://piquagenda.example/a",
    "HTTP://PIQUAGENDA.example:80",
    "https://other.example?via=piquagenda",
    "http://ÉCOLE.example#top",
    "https:///nothing",
    "ftp://piquagenda.example",
    "",
    None,
]
HOURS = [
    "9h-12h, 11h-13h30",
    "08:30-12:30 / 14:00 - 18:00",
    "0:00-24:00 et 9H-10H",
    "9h-24h01, 9h60-11h, 20:00-02:00, 8h-8h",
    "8h-10h-12h-13h",
    "123h-23h305",
    "9h5-10h, 9:-10:5",
    "fermé",
    "",
    None,
]
PHONES = ["00 00 00 00 01", "00.00.00.00.01", "000000002", "00000003", "", *[None] * 40]
COORDINATES = [
    (48.85, 2.35),
    (48.86, 2.36),
    (48.85, 2.62),
    (-21.0, 55.5),
    (0, 0),
    (0, 3),
    (90, 10),
    (89.95, -170),
]
COORDINATES += [
    (10, 180),
    (10, -179.95),
    (6_500_000, 650_000),
    (91, 0),
    (None, 2),
    (None, None),
]
FREE_TEXT = [
    ' a "b", c ',
    "line\r\nbreak\rand\nmore",
    "back\\slash\\",
    "NA",
    "#",
    "😀",
    "",
    " ",
    '"',
    "007",
    None,
]

VALID_FIELDS = {
    "int": ["1", "7", " 12 ", "+3", "-2147483648", "0000000000007", None],
    "bigint": ["1", "7", " 12 ", "9223372036854775807", None],
    "double": ["48.5", " -1e3 ", "5.", ".5", "1e-999", None],
    "decimal(38,18)": [
        "48.5",
        "-0.0000000000000000005",
        "1.5E1",
        "0e99",
        "1e-99999999",
        "99999999999999999999",
        None,
    ],
    "date": [
        "2021-03-01",
        "2021-03-01",
        " 2020-02-29 ",
        "2021-03-08 23:59:59",
        "0001-01-01",
        None,
    ],
    "timestamp_ntz": [
        "2021-03-28 02:30:00",
        "2021-03-01",
        " 2021-03-01 10:11:12.000345 ",
        None,
    ],
    "boolean": ["t", "YES", " oFF ", "0", None],
    "string": [
        "1",
        "7",
        "7",
        "75",
        "75",
        "Sœur à 5€",
        'say "hi"',
        "a,b;c|d\te",
        "two\r\nlines",
        " x ",
        "NA",
        "",
        None,
    ],
}
INVALID_FIELDS = {
    "int": ["12.0", "2147483648", "", " ", "1\n", "\t1", "1e3", "٣"],
    "bigint": ["12.0", "9223372036854775808", "+", "1L"],
    "double": ["1,5", "Infinity", "1e999", "1d", "0x1p3", "."],
    "decimal(38,18)": [
        "1,5",
        "1e20",
        "99999999999999999999.9999999999999999995",
        "1e99999999",
    ],
    "date": [
        "2021-02-30",
        "2021",
        "2021-3-1",
        "2021-03-01 24:00:00",
        "2021-03-01T00:00:00",
        "0000-01-01",
    ],
    "timestamp_ntz": [
        "2021-03-01 10:11",
        "2021-03-01 10:11:12.1234567",
        "2021-03-01 10:11:60",
        "2021-03-01 10:11:12Z",
    ],
    "boolean": ["oui", "2", "tr"],
    "string": ["é" * 255, "é" * 256],
}
RUN_TIMES = [
    datetime(2022, 3, 26),
    datetime(2022, 3, 27),
    datetime(2022, 3, 27, 2, 30, 0, 500),
    datetime(2022, 3, 27, 2, 30, 20),
    datetime(2022, 3, 29),
]
MALFORMED_FILES = [
    None,
    b"",
    b"\xef\xbb\xbf",
    b"\n\r\n",
    b"a,b\n\x81",
    b"\xef\xbb\xbfa,\xe9",
    b"\xff\xfea\x00b",
    b"\xfe\xff\xd8\x00\x00a",
    b"<html>\n<p>Sorry, come back later</p>\n \n",
    b"\xef\xbb\xbf" * 2 + b"a\nNA\n",
    "\ufeffa;b\n😀;\ufeff".encode("utf-16-be"),
]
ENCODINGS = [
    ("", "utf-8"),
    ("\ufeff", "utf-8"),
    ("\ufeff", "utf-16-le"),
    ("\ufeff", "utf-16-be"),
    ("", "cp1252"),
]
HEADERS = [["a", "b", "c"]] * 5 + [
    ["b", "a", "c"],
    ["a", "a", None],
    ["É", "z,", "😀", "\uffff"],
    [],
]
MALFORMED_RECORDS = (
    [[]] * 8
    + [["", ""]] * 4
    + [['a"b'], ['"a"b'], ['"open'], ["bare\nbreak"], [",,,,,,"]]
)
OPENING_DATES = [
    date(2017, 5, 1),
    date(2021, 7, 1),
    date(2021, 7, 2),
    date(2025, 12, 30),
    date(2026, 2, 1),
    None,
]


def write_edge_case_tables(data_dir, seed=0):
    """Generate all input tables and write them to `data_dir`."""
    rng = random.Random(seed)
    tables = {
        **_generate_base_tables(rng),
        **_generate_feed_tables(rng),
        "staged_records": _generate_staged_records(rng),
    }
    for name, rows in {
        **tables,
        "transformed_records": _generate_transformed_records(rng),
    }.items():
        rng.shuffle(rows)
        write_table(data_dir, name, rows)


def _generate_loaded_rows(rng, n_rows, values_by_column, run_dates=RUN_DATES):
    return [
        {"id": row_id, "execution_date": rng.choice(run_dates)}
        | {column: rng.choice(values) for column, values in values_by_column.items()}
        for row_id in range(n_rows)
    ]


def _generate_base_tables(rng):
    common_values = {
        "id_centre": CENTER_IDS,
        "date_debut_semaine": WEEKS,
        "nom_centre": NAMES,
    }
    run_dates = RUN_DATES * 40 + [date(2022, 7, 1)]
    center_values = {
        "gid": [1, 1, 2, 3, 7, 0, -4, None, *range(11, 40)],
        "nom": NAMES,
        "com_cp": POSTCODES,
        "com_insee": COMMUNES,
        "com_nom": ["Ville", "ville", None],
        "id_adr": ["", None, "000000002", *map(str, range(150))],
        "rdv_site_web": URLS,
        "rdv_tel": PHONES,
        "rdv_tel2": PHONES,
        "rdv_modalites": FREE_TEXT,
        "_edit_datemaj": [*RUN_TIMES, None],
        "date_ouverture": OPENING_DATES,
        "date_fermeture": [
            date(2017, 6, 1),
            date(2021, 6, 30),
            date(2021, 7, 1),
            date(9999, 12, 31),
            None,
            None,
        ],
        "reserve_professionels_sante": [True, False, None],
        **{
            f"rdv_{day}": HOURS
            for day in "lundi mardi mercredi jeudi vendredi samedi dimanche".split()
        },
    }
    tables = {
        "appointments": _generate_loaded_rows(
            rng,
            900,
            common_values
            | {"departement": DEPARTMENTS, "code_region": ["11", "11", "84", None]}
            | {"rang_vaccinal": [1, 2, 3, 4, 0, None]}
            | {
                "nb": COUNTS * 9 + [2**31 - 1],
                "nb_rdv_cnam": COUNTS,
                "nb_rdv_rappel": COUNTS,
            },
            run_dates,
        ),
        "allocations": _generate_loaded_rows(
            rng,
            1100,
            common_values
            | {
                "code_departement": DEPARTMENTS,
                "commune_insee": COMMUNES,
                "nombre_ucd": MEASURES,
            }
            | {
                "doses_allouees": MEASURES * 5 + ["2147483647", "2147483648"],
                "rdv_pris": MEASURES[:3] * 5 + MEASURES,
            },
            run_dates,
        ),
        "centers": _generate_loaded_rows(rng, 90, center_values),
        "center_archive": _generate_loaded_rows(
            rng,
            70,
            {
                "gid": [1, 2, 3, 7, 10, 11, 12, 13, 40, None],
                "nom": [NAMES[0]] * 8 + [None],
            }
            | {"rdv_site_web": [None] * 10 + URLS},
        )
        + [{"id": 0, "execution_date": date(2022, 2, 1)}],
        "gazetteer": _generate_loaded_rows(
            rng,
            80,
            {"code_commune_insee": [*map(str, range(40)), None]}
            | {"code_postal": POSTCODES, "code_departement": DEPARTMENTS}
            | {"nom_departement": ["Nord", "Sud", None], "nom_region": ["Est", None]},
        ),
        "stock_levels": _generate_loaded_rows(
            rng,
            300,
            {
                "finess": ["001", "001", "1", None],
                "type_de_vaccin": ["Alpha", "ALPHA", None],
                "nb_ucd": COUNTS,
            }
            | {
                "code_departement": DEPARTMENTS,
                "nb_doses": COUNTS + [2**31 - 1, -(2**31)],
            }
            | {
                "date": [date(2021, 12, 1) + timedelta(days=n) for n in range(130)]
                + [None] * 5
            },
        ),
        "coverage": _generate_loaded_rows(
            rng,
            700,
            {"departement_residence": ["75-1", "75-2-b", "01", "-3", None]}
            | {"region_residence": ["11", None], "date": WEEKS}
            | {
                "classe_age": ["TOUT_AGE", "18-24", None],
                "type_vaccin": ["Tout vaccin", "Tout vaccin", "Alpha", None],
            }
            | {
                f"effectif_{dose}": HEAD_COUNTS
                for dose in ("1_inj", "termine", "rappel")
            }
            | {
                f"effectif_cumu_{dose}": HEAD_COUNTS
                for dose in ("1_inj", "termine", "rappel")
            }
            | {"population_insee": HEAD_COUNTS},
        ),
    }
    for row in tables["centers"]:
        row["lat_coor1"], row["long_coor1"] = (
            None if n is None else Decimal(str(n)) for n in rng.choice(COORDINATES)
        )
    for row in tables["gazetteer"]:
        row["latitude"], row["longitude"] = rng.choice(
            [*COORDINATES, (float("nan"), 2), (48.9, 2.5), (-48.85, -177.65)]
        )
    return {
        name: rows + rng.sample(rows, len(rows) // 10) for name, rows in tables.items()
    }


def _format_line(rng, values, delimiter=","):
    def format_field(value):
        if value is None:
            return ""
        needs_quotes = (
            value == "" or set(value) & set(f'{delimiter}"\r\n') or rng.random() < 0.05
        )
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    return delimiter.join(map(format_field, values))


def _rows(rng, dtypes, spoil):
    rows = [
        [rng.choice(VALID_FIELDS[dtype]) for dtype in dtypes]
        for _ in range(rng.choice([0, 1, 3, 6, 9]))
    ]
    for row in rng.sample(rows, min(len(rows), 3)) if spoil else []:
        dtype = rng.choice(sorted(set(dtypes)))
        row[dtypes.index(dtype)] = rng.choice(INVALID_FIELDS[dtype])
    return rows


def _generate_feed_text(rng, dataset):
    column_names, dtypes = (
        list(part)[1:-1] for part in (dataset.columns, dataset.columns.values())
    )
    rows = _rows(rng, dtypes, spoil=rng.random() < 0.2)
    rows = [
        row[: rng.choice([99, 99, 99, 3])] + rng.choice([[]] * 6 + [[None]])
        for row in rows
    ]
    delimiter = rng.choice(",,;;\t|")
    line_end = rng.choice(["\n", "\r\n", "\r"])
    lines = [
        _format_line(rng, row, delimiter)
        for row in [column_names + rng.choice([[]] * 9 + [["extra"]]), *rows]
    ]
    if rng.random() < 0.3:
        lines.insert(rng.randrange(len(lines) + 1), "")
    return line_end.join(lines) + rng.choice(["", line_end])


def _generate_feed_tables(rng):
    sources, files = [], []
    for source_id in range(32):
        dataset = DATASETS[source_id % len(DATASETS)]
        texts = [_generate_feed_text(rng, dataset) for _ in range(3)]
        if source_id != 30:
            dataset_name = "unknown_ds" if source_id == 31 else dataset.name
            previous_hash = rng.choice(
                [None, "True", md5(texts[0]), md5(texts[1]), md5(texts[2]).upper()]
            )
            source = {
                "source_id": source_id,
                "dataset": dataset_name,
                "uri": f"feed:{source_id}",
            }
            sources.append(source | {"previous_hash": previous_hash})
        for _ in range({0: 40, 29: 0}.get(source_id, 6)):
            (bom, charset), run_time = rng.choice(ENCODINGS), rng.choice(RUN_TIMES)
            content = (
                rng.choice(MALFORMED_FILES)
                if rng.random() < 0.25
                else (bom + rng.choice(texts)).encode(charset)
            )
            delay = timedelta(seconds=rng.choice([-5, 3600, 3600.000001, 90000]))
            timestamps = {"run_time": run_time, "received_at": run_time + delay}
            files.append({"source_id": source_id, "content": content} | timestamps)
    file_ids = rng.sample(range(-100_000, 200_000), len(files))
    files_with_ids = [
        file | {"file_id": file_id}
        for file_id, file in zip(file_ids, files, strict=True)
    ]
    return {"feed_sources": sources, "feed_files": files_with_ids}


def _generate_file_records(rng, source_id, file_name, run_time, lines):
    position_bound = rng.choice([50, 10**6, 2**61])
    positions = sorted(rng.sample(range(-position_bound, position_bound), len(lines)))
    file_key = {"source_id": source_id, "file_name": file_name, "run_time": run_time}
    return [
        file_key | {"record_pos": position, "record": line}
        for position, line in zip(positions, lines, strict=True)
    ]


def _generate_staged_records(rng):
    value_pools = [
        ["1", " -07 ", "NA"],
        ["1", "9223372036854775808"],
        ["1.5", "2", ".5e+3"],
        ["TRUE", " false"],
        ["<NA>"],
    ]
    value_pools += [["1", "true"], [" ", "1"], VALID_FIELDS["string"]]
    records = []
    for source_id in range(25):
        for run_time in rng.sample(RUN_TIMES, 4):
            header = rng.choice([[], [None], [None], [""], ["Unnamed: 0"]])
            header += rng.choice(HEADERS)
            column_pools = [rng.choice(value_pools) + [None] for _ in header]
            n_rows = rng.choice([0, 2, 12])
            rows = [
                [rng.choice(pool) for pool in column_pools][: rng.choice([9, 9, 1])]
                for _ in range(n_rows)
            ]
            lines = [_format_line(rng, row) for row in [header, *rows]]
            for malformed_record in rng.choice(MALFORMED_RECORDS):
                lines.insert(rng.randrange(len(lines) + 1), malformed_record)
            file_name = rng.choice(
                ["one.csv"] * 8 + ["two.csv", "one.csv.tmp", "one.CSV"]
            )
            records += _generate_file_records(
                rng, source_id, file_name, run_time, lines
            )
    return records


def _generate_transformed_records(rng):
    records = []
    for source_id in range(9):
        for dataset in DATASETS:
            dtypes = list(dataset.columns.values())
            recurring_lines = [
                _format_line(rng, row) for row in _rows(rng, dtypes, spoil=False)
            ]
            for run_time in rng.sample(RUN_TIMES, 4):
                lines = recurring_lines * rng.choice([0, 1, 1, 2])
                lines += [
                    _format_line(rng, row)
                    for row in _rows(rng, dtypes, rng.random() < 0.4)
                ]
                lines += rng.choice(
                    [[]] * 25
                    + [
                        [""],
                        ["1,2"],
                        ["1,,2"],
                        ['1,"open'],
                        ['1,a"b'],
                        ["1,bare\nbreak,"],
                    ]
                )
                header = rng.choice([",".join(dataset.columns)] * 4 + ["", '"open'])
                file_name = rng.choice(
                    [dataset.file_name] * 12
                    + [f"{dataset.file_name}.tmp", f"{dataset.table}.csv.csv"]
                )
                records += _generate_file_records(
                    rng, source_id, file_name, run_time, [header, *lines]
                )
    return records
