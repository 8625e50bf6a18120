"""Naive reference implementations of the file jobs, processing one file and one character at a time.

This module shares no logic with the library, so it serves as an independent test oracle.
"""

import hashlib
import math
import re
from collections import Counter, defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from pathlib import Path
from urllib.parse import unquote

import pyarrow.parquet as pq

from vialhouse.schemas import DATASETS

NULL_TOKENS = {"NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "#N/A", "<NA>"}
NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
DATASETS_BY_FILE_NAME = {dataset.file_name: dataset for dataset in DATASETS}


def table(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_exported_files(export_dir):
    """Return each exported file's text, keyed by the source, name, run time and attempt parsed from its path."""
    texts = {}
    for path in sorted(Path(export_dir).rglob("part-*")):
        file_name, run_time, part = (
            unquote(segment.partition("=")[2]) for segment in path.parts[-4:-1]
        )
        source_id, attempt = re.fullmatch(
            r"source_(-?\d+)(?:\.file_(-?\d+))?\.\d+", part
        ).groups()
        key = (
            int(source_id),
            file_name,
            datetime.fromisoformat(run_time),
            attempt and int(attempt),
        )
        texts[key] = texts.get(key, "") + path.read_bytes().decode()
    return texts


def format_csv(rows):
    return "".join(format_csv_record(row) + "\n" for row in rows)


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def decode(content):
    """Return the detected charset and decoded text. The text is None if decoding fails."""
    if content is None:
        return None, None
    candidates = [("UTF-8", content), ("windows-1252", content)]
    for bom, charset in [
        (b"\xef\xbb\xbf", "UTF-8"),
        (b"\xff\xfe", "UTF-16LE"),
        (b"\xfe\xff", "UTF-16BE"),
    ]:
        if content.startswith(bom):
            candidates = [(charset, content[len(bom) :])]
    for charset, body in candidates:
        try:
            return charset, body.decode(charset)
        except UnicodeDecodeError:
            continue
    return candidates[-1][0], None


def delimiters(text):
    """Return the line count, the delimiters inferred from all lines and from the first five, and the one selected."""
    lines = re.split(r"\r\n|\r|\n", text)
    if lines[-1] == "":
        lines.pop()

    def find_common_delimiter(sample):
        return next(
            (
                delimiter
                for delimiter in ",;"
                if all(delimiter in line for line in sample)
            ),
            None,
        )

    header = next((line for line in lines if line), "")
    selected = find_common_delimiter(lines) or next(
        (delimiter for delimiter in ",;\t|" if delimiter in header), None
    )
    return (
        len(lines),
        find_common_delimiter(lines),
        find_common_delimiter(lines[:5]) if len(lines) >= 5 else None,
        selected,
    )


def read_field(text, offset, delimiter):
    """Return the field starting at `offset` (None if empty and unquoted) and the offset after it."""
    value = ""
    if text[offset : offset + 1] != '"':
        while offset < len(text) and text[offset] not in (delimiter, "\r", "\n", '"'):
            value, offset = value + text[offset], offset + 1
        return value or None, offset
    offset += 1
    while text[offset : offset + 1] != '"' or text[offset : offset + 2] == '""':
        if offset >= len(text):
            raise ValueError("unclosed quote")
        value = value + text[offset]
        offset = offset + (2 if text[offset] == '"' else 1)
    return value, offset + 1


def read_record(text, offset, delimiter):
    fields = []
    while True:
        value, offset = read_field(text, offset, delimiter)
        fields.append(value)
        if offset == len(text) or text[offset] in "\r\n":
            return fields, offset
        if text[offset] != delimiter:
            raise ValueError("stray quote")
        offset += 1


def parse_record(record):
    """Return the fields of a comma-delimited record, or None if it is malformed."""
    try:
        fields, end = read_record(record, 0, ",")
    except ValueError:
        return None
    return fields if end == len(record) else None


def normalize_fields(fields, n_columns):
    normalized = [
        None if not field or field in NULL_TOKENS else field for field in fields
    ]
    return normalized + [None] * (n_columns - len(fields))


def parse_delimited_text(text):
    """Return the header, the normalized rows and the number of rows dropped for having too many fields."""
    delimiter = delimiters(text)[3]
    records = []
    offset = 0
    while offset < len(text):
        if text[offset] in "\r\n":
            offset += 1
        else:
            fields, offset = read_record(text, offset, delimiter)
            records.append(fields)
    header, *data_records = records or [[]]
    rows = [
        normalize_fields(fields, len(header))
        for fields in data_records
        if len(fields) <= len(header)
    ]
    return header, rows, len(data_records) - len(rows)


def format_csv_record(values):
    def format_field(value):
        return (
            '"' + value.replace('"', '""') + '"'
            if set(value) & set(',"\r\n')
            else value
        )

    return ",".join(format_field(value or "") for value in values)


def convert_field(text, dtype, max_length=None):
    """Cast a field to `dtype`, raising ValueError if it is invalid."""
    if text is None:
        return None
    if dtype == "string":
        if max_length and len(text) > max_length:
            raise ValueError(text)
        return text
    text = text.strip(" ")
    if dtype in ("int", "bigint"):
        limit = 2**31 if dtype == "int" else 2**63
        if re.fullmatch("[+-]?[0-9]+", text) and -limit <= int(text) < limit:
            return int(text)
    elif dtype == "double":
        if re.fullmatch(NUMBER_PATTERN, text) and math.isfinite(float(text)):
            return float(text)
    elif dtype == "boolean":
        if text.lower() in (
            "true",
            "t",
            "yes",
            "y",
            "on",
            "1",
            "false",
            "f",
            "no",
            "n",
            "off",
            "0",
        ):
            return text.lower() in ("true", "t", "yes", "y", "on", "1")
    elif dtype == "date":
        if re.fullmatch(r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?", text, re.ASCII):
            return datetime.strptime(
                (text + " 00:00:00")[:19], "%Y-%m-%d %H:%M:%S"
            ).date()
    elif dtype == "timestamp_ntz":
        if re.fullmatch(
            r"\d{4}-\d\d-\d\d( (?!24)\d\d:\d\d:\d\d(\.\d{1,6})?)?", text, re.ASCII
        ):
            return datetime.fromisoformat(text)
    elif re.fullmatch(NUMBER_PATTERN, text) and Decimal(text).copy_abs() < 10**21:
        value = Decimal(text).quantize(
            Decimal("1e-18"), ROUND_HALF_UP, Context(prec=60)
        )
        if value.copy_abs() < 10**20:
            return value
    raise ValueError(text)


def convert_record(fields, dataset):
    """Return a record's typed values and its validation errors as (column number, reason, value) tuples."""
    if fields is None or len(fields) != len(dataset.columns):
        return None, [(0, "malformed" if fields is None else "width", None)]
    values, errors = [], []
    for column_number, (field, dtype) in enumerate(
        zip(fields, dataset.columns.values(), strict=True), 1
    ):
        try:
            values.append(convert_field(field, dtype, dataset.max_text_length))
        except ValueError:
            errors.append(
                (column_number, "too_long" if dtype == "string" else "bad_value", field)
            )
    return tuple(values), errors


def read_landed_files(data_dir):
    """Return the landed files ordered by run time and file ID, each with its charset and decoded text."""
    files = sorted(
        table(data_dir, "feed_files"),
        key=lambda file: (file["run_time"], file["file_id"]),
    )
    return [
        file | dict(zip(("charset", "text"), decode(file["content"]), strict=True))
        for file in files
    ]


def sources(data_dir):
    return {source["source_id"]: source for source in table(data_dir, "feed_sources")}


def build_expected_tables(data_dir):
    """Build the base tables that the daily job is expected to produce."""
    latest_by_source = {}
    sources_by_id = sources(data_dir)
    for file in read_landed_files(data_dir):
        dataset = DATASETS_BY_FILE_NAME.get(
            sources_by_id.get(file["source_id"], {}).get("dataset", "") + ".csv"
        )
        if dataset and file["text"] is not None:
            execution_date = f"{file['run_time']:%Y-%m-%d}"
            rows = [
                convert_record([str(n), *row, execution_date], dataset)
                for n, row in enumerate(parse_delimited_text(file["text"])[1], 1)
            ]
            if rows and not any(errors for _, errors in rows):
                latest_by_source[file["source_id"]] = dataset, [
                    values for values, _ in rows
                ]
    return {
        dataset: [
            row
            for source_dataset, rows in latest_by_source.values()
            if source_dataset == dataset
            for row in rows
        ]
        for dataset in DATASETS
    }


def read_file_records(data_dir, table_name):
    """Return the sorted (position, record) pairs of each CSV file, with files ordered by key."""
    records_by_file = defaultdict(list)
    for row in table(data_dir, table_name):
        if row["file_name"].endswith(".csv"):
            records_by_file[row["source_id"], row["file_name"], row["run_time"]].append(
                (row["record_pos"], row["record"])
            )
    return {key: sorted(records_by_file[key]) for key in sorted(records_by_file)}


def read_valid_staged_files(data_dir):
    """Yield the key, header and padded rows of each valid staged file, with nulls replaced by empty strings."""
    for key, records in read_file_records(data_dir, "staged_records").items():
        parsed = [parse_record(record) for _, record in records if record]
        if (
            parsed
            and None not in parsed
            and all(len(fields) <= len(parsed[0]) for fields in parsed)
        ):
            header, *rows = [
                [field or "" for field in row] + [""] * (len(parsed[0]) - len(row))
                for row in parsed
            ]
            yield key, header, rows


def validate_transformed_files(data_dir):
    """Return the typed rows and validation errors for each transformed file of a known dataset."""
    loads = {}
    for key, ((header_pos, _), *data_records) in read_file_records(
        data_dir, "transformed_records"
    ).items():
        if key[1] in DATASETS_BY_FILE_NAME:
            converted = [
                (
                    position,
                    *convert_record(
                        parse_record(record), DATASETS_BY_FILE_NAME[key[1]]
                    ),
                )
                for position, record in data_records
            ]
            errors = [
                (position, *error)
                for position, _, record_errors in converted
                for error in record_errors
            ]
            loads[key] = [values for _, values, _ in converted], (
                errors if data_records else [(header_pos, 0, "no_rows", None)]
            )
    return loads


def get_latest_loads(loads, dataset, as_of_date=None):
    """Return the run time and rows of each source's latest valid file, on or before `as_of_date` if given."""
    return {
        source_id: (run_time, rows)
        for (source_id, file_name, run_time), (rows, errors) in loads.items()
        if file_name == dataset.file_name
        and not errors
        and (as_of_date is None or run_time.date() <= as_of_date)
    }


def infer_type(values):
    trimmed_values = Counter(value.strip(" ") for value in values)
    type_checks = {
        "empty": lambda value: False,
        "bigint": lambda value: re.fullmatch("[+-]?[0-9]+", value)
        and -(2**63) <= int(value) < 2**63,
        "double": lambda value: re.fullmatch(NUMBER_PATTERN, value),
        "boolean": lambda value: value.lower() in ("true", "false"),
    }
    return next(
        (
            dtype
            for dtype, check in type_checks.items()
            if all(map(check, trimmed_values))
        ),
        "string",
    )
