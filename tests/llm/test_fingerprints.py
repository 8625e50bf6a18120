"""Test that decoding fingerprints recovers exactly the paragraphs that differ between two versions."""

import random
import re

import xxhash
from pyspark.sql import functions as F

from tests.llm.corpora import (
    preserves_conflicting_columns,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows, physical_plan
from vialhouse.llm.fingerprints import WIDTH, compare_versions, reconcile_fingerprints

VERSIONS_SCHEMA = "doc_id bigint, text string, new string"


def digests(text):
    hashes = (
        xxhash.xxh64(line.encode(), seed=42).digest()
        for line in (text or "").split("\n")
        if line.strip()
    )
    return {int.from_bytes(digest, signed=True) for digest in hashes}


def change(old, new):
    a, b = digests(old), digests(new)
    return sorted(a - b), sorted(b - a), len(a & b) / len(a | b) if a | b else 1.0


def make_paragraphs(numbers):
    return "\n".join(f"paragraph {number} é" for number in numbers)


def test_recovers_diffs_of_any_size(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(300):
        size = rng.choice([1, 3, 10, 30, 100, 400])
        rows.append(
            (
                doc_id,
                *(
                    make_paragraphs(
                        doc_id * 1000 + rng.randrange(size) for _ in range(size)
                    )
                    for _ in "ab"
                ),
            )
        )
    compared = compare_versions(table(spark, rows, VERSIONS_SCHEMA), ["new"])
    actual = {row.doc_id: row for row in compared.collect()}
    assert [actual[doc_id].new_change[:3] for doc_id, *_ in rows] == [
        change(old, new) for _, old, new in rows
    ]
    assert {row.new_change.attempts for row in actual.values()} >= {1, 2, 3}
    assert max(row.fingerprint.count("|") for row in actual.values()) == 3 * WIDTH
    assert not re.search("Python|Pandas|Arrow|Exchange", physical_plan(compared))


def test_recovers_small_edit_to_long_text_from_stored_fingerprints(spark):
    long_text = make_paragraphs(range(20_000))
    rows = [
        (1, long_text, make_paragraphs(range(3, 20_002))),
        (2, long_text, make_paragraphs(range(500))),
        (3, None, "one"),
    ]
    compared = compare_versions(table(spark, rows, VERSIONS_SCHEMA), ["new"])
    stored = compared.select("doc_id", "fingerprint", "new_fingerprint").collect()
    fingerprints = table(
        spark, [*stored, (4, "16", "64"), (5, None, "16")], VERSIONS_SCHEMA
    )
    diffs = dict(
        fingerprints.select(
            "doc_id", reconcile_fingerprints(F.col("text"), F.col("new"))
        ).collect()
    )
    for doc_id, old, new in (rows[0], rows[2]):
        assert diffs[doc_id].decoded
        assert (sorted(diffs[doc_id].removed), sorted(diffs[doc_id].added)) == change(
            old, new
        )[:2]
    assert not diffs[2].decoded and diffs[4] is None and diffs[5] is None


def test_edge_case_rows(spark):
    rows = [
        (None, None, ""),
        (1, " \n\n", None),
        (2, "a\na\nb", "b\na"),
        (2, "a\na\nb", "b\na"),
        (3, "x" * 2_000_000, None),
    ]
    docs = with_conflicting_columns(table(spark, rows, VERSIONS_SCHEMA)).withColumn(
        "FINGERPRINT", F.lit(0)
    )
    actual = compare_versions(docs, ["new"]).collect()
    assert [(row.doc_id, row.new_change.likeness) for row in actual] == [
        (None, 1),
        (1, 1),
        (2, 1),
        (2, 1),
        (3, 0),
    ]
    assert [row.fingerprint == row.new_fingerprint for row in actual] == [True] * 4 + [
        False
    ]
    assert preserves_conflicting_columns(actual)
    assert_rows(compare_versions(docs.limit(0)), [])
