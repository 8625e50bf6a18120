"""Tests for charset decoding, delimited text parsing and type conversion on generated input."""

import random
from datetime import date, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests import plain_files as plain
from tests.odd_tables import INVALID_FIELDS, VALID_FIELDS
from tests.support import assert_rows
from vialhouse.functions import charsets, delimited
from vialhouse.functions.values import SAFE_PATTERNS, parse_as
from vialhouse.plans.ingest.decoding import detect_delimiters, scan_files


def generate_all_strings(alphabet, max_length):
    return [
        "".join(tokens)
        for length in range(max_length + 1)
        for tokens in product(alphabet, repeat=length)
    ]


def files(spark, texts):
    return spark.createDataFrame(
        [(n, text.encode()) for n, text in enumerate(texts)],
        "file_id bigint, content binary",
    )


def test_decoding_matches_python_on_random_bytes(spark):
    rng = random.Random(1)
    edge_case_bytes = bytes.fromhex(
        "00 41 80 81 8d 8f 90 9c 9d 9f a0 bb bf c0 c2 d7 d8 db dc df e0 ed ef f0 f4 f5 fe ff"
    )
    boms = [b"", b"", b"\xef\xbb\xbf", b"\xff\xfe", b"\xfe\xff"]
    contents = [
        rng.choice(boms) + bytes(rng.choices(edge_case_bytes, k=rng.randrange(7)))
        for _ in range(20_000)
    ]
    contents += [bytes([byte]) for byte in range(256)]
    content_col = F.col("content")
    decoded_df = spark.createDataFrame(
        enumerate(contents), "n int, content binary"
    ).select(
        "n", charsets.detect_charset(content_col), charsets.decode_text(content_col)
    )
    assert_rows(
        decoded_df, [(n, *plain.decode(content)) for n, content in enumerate(contents)]
    )


def test_validation_and_parsing_match_reference_on_short_records(spark):
    records = generate_all_strings('a,"\n\r', 6)
    record_col = F.col("record")
    values_col = F.when(
        delimited.is_well_formed(record_col), delimited.parse_values_strict(record_col)
    )
    parsed_df = spark.createDataFrame(
        [(text,) for text in records], "record string"
    ).select(record_col, values_col)
    assert_rows(parsed_df, [(text, plain.parse_record(text)) for text in records])


@pytest.mark.parametrize("mark", delimited.DELIMITERS)
def test_clean_record_fast_path_matches_per_field_rewrite(spark, mark):
    texts = generate_all_strings(sorted({"é", "NA", ",", mark, '"', "\n"}), 6)
    texts += [
        template.format(token, mark)
        for token in delimited.NULL_TOKENS
        for template in ("{0}", "a{1}{0}", '"{0}"{1}\r')
    ]
    record_col, num_fields = F.col("record"), F.lit(4)
    rewritten_df = spark.createDataFrame(zip(texts), "record string").select(
        record_col,
        delimited.rewrite_clean_record(record_col, num_fields, mark).alias("tidy"),
        delimited.rewrite_fields(
            delimited.split_fields(record_col, mark), num_fields
        ).alias("by_field"),
    )
    fast_path_rows = rewritten_df.filter("tidy IS NOT NULL").collect()
    assert [row for row in fast_path_rows if row.tidy != row.by_field] == []
    quoted_records = {'"é,",é', '""""', 'é,"\n"'} if mark == "," else set()
    assert {"", f"é{mark}{mark}NAé", *quoted_records} <= {
        row.record for row in fast_path_rows
    }


def test_count_fields_matches_reference_on_short_well_formed_records(spark):
    expected_counts = {
        text: len(fields)
        for text in generate_all_strings('é,"\n', 7)
        if (fields := plain.parse_record(text))
    }
    records_df = spark.createDataFrame(zip(expected_counts), "record string")
    assert_rows(
        records_df.select("record", delimited.count_fields(F.col("record"))),
        expected_counts.items(),
    )


def test_detect_delimiters_matches_reference_on_short_texts(spark):
    texts = (
        generate_all_strings("a,;|\n\r", 5)
        + ["\n".join([","] * n + ["a \x85"]) for n in range(3, 7)]
        + [";\r\n" * 5]
    )
    assert_rows(
        detect_delimiters(files(spark, texts)),
        [(n, *plain.delimiters(text)) for n, text in enumerate(texts)],
    )


def test_scan_files_matches_reference_on_short_texts_with_valid_quoting(spark):
    rows_by_text = {}
    for text in generate_all_strings(["NA", ",", ";", '"', "\n", "\r"], 6):
        try:
            rows_by_text[text] = plain.parse_delimited_text(text)[1]
        except ValueError:
            continue
    expected = [
        (file_id, row_number, row)
        for file_id, rows in enumerate(rows_by_text.values())
        for row_number, row in enumerate(rows, 1)
    ]
    assert_rows(scan_files(files(spark, rows_by_text)), expected)


def test_malformed_quoting_does_not_affect_subsequent_rows(spark):
    parsed_df = scan_files(files(spark, ['a,b\n5" nail,1\n"x"y,2\n3,"open\n4,5\n']))
    assert_rows(
        parsed_df.select("fields"),
        [(['5" nail', "1"],), (['"x"y', "2"],), (["3", '"open'],), (["4", "5"],)],
    )


def test_explicit_delimiter_overrides_detected_delimiter(spark):
    ambiguous_df = files(spark, ["a,x;b\n1,5;2\n"])
    assert_rows(scan_files(ambiguous_df), [(0, 1, ["1", "5;2"])])
    assert_rows(
        scan_files(ambiguous_df.withColumn("delimiter", F.lit(";"))),
        [(0, 1, ["1,5", "2"])],
    )


def test_large_files_and_long_fields_are_not_truncated(spark):
    long_field = 'é"\n😀' * 200_000
    lines = "".join(f"{n},x\n{n},too,long\n" for n in range(1, 50_000))
    text = "\ufeffn,text\n" + lines + plain.format_csv_record(["50000", long_field])
    parsed_df = scan_files(
        spark.createDataFrame(
            [(0, text.encode("utf-16-le"))], "file_id bigint, content binary"
        )
    )
    assert_rows(
        parsed_df.drop("file_id"),
        [(n, [str(n), "x" if n < 50_000 else long_field]) for n in range(1, 50_001)],
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", SAFE_PATTERNS)
def test_parse_as_is_strict_and_safe_patterns_match_only_valid_values(
    spark, configure, kind, ansi
):
    configure({"spark.sql.ansi.enabled": ansi})
    texts = [
        text
        for samples in (*VALID_FIELDS.values(), *INVALID_FIELDS.values())
        for text in samples
    ] + generate_all_strings("10-.e ", 4)
    texts += [
        f"{year}-{month:02}-{day:02}"
        for year in (1900, 2020, 2021)
        for month in range(14)
        for day in range(33)
    ]
    texts += [
        f"{date(1582, 10, 1) + timedelta(days=n)} 23:59:59" for n in range(20)
    ] + ["9" * n for n in range(25)]

    def get_expected_value(text):
        try:
            return plain.convert_field(text, kind)
        except ValueError:
            return None

    parsed_df = spark.createDataFrame(zip(texts), "text string").withColumn(
        "value", parse_as(F.col("text"), kind)
    )
    assert_rows(parsed_df, [(text, get_expected_value(text)) for text in texts])
    matched_rows = parsed_df.filter(
        F.col("text").rlike(rf"\A(?:{SAFE_PATTERNS[kind]})\z")
    ).collect()
    assert matched_rows and all(row.value is not None for row in matched_rows)
