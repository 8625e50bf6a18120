"""Test the suffix array, LCP array and line deduplication against brute-force results."""

import random
from os.path import commonprefix

import pytest

from tests.llm.corpora import (
    preserves_conflicting_columns,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows
from vialhouse.llm import suffix_array
from vialhouse.llm.line_dedup import delete_repeated_runs

LONG = generate_prose(1, 30)
OTHER = generate_prose(2, 30)


def longest_previous_factors(sequences):
    suffixes = {
        (doc, pos): items[pos:]
        for doc, items in enumerate(sequences)
        for pos in range(len(items))
    }
    return {
        key: max(
            (
                len(commonprefix([suffix, other]))
                for other_key, other in suffixes.items()
                if other_key < key
            ),
            default=0,
        )
        for key, suffix in suffixes.items()
    }


def random_sequences(seed, alphabet):
    rng = random.Random(seed)
    sequences = [rng.choices(alphabet, k=rng.randint(1, 25)) for _ in range(25)]
    sequences += [
        items[rng.randrange(3) :] + rng.choices(alphabet, k=rng.randrange(3))
        for items in sequences[:15]
    ]
    rng.shuffle(sequences)
    return [items for items in sequences if items] + [[alphabet[0]] * 20]


@pytest.mark.parametrize("doublings", [1, 2])
def test_suffix_order_lcp_and_previous_factors_match_brute_force(
    spark, monkeypatch, doublings
):
    monkeypatch.setattr(suffix_array, "_BLOCK_SHIFTS", (3, 6, 63))
    sequences = random_sequences(doublings, [0, 1, 2])
    rows = [
        (doc, 0, pos, symbol)
        for doc, items in enumerate(sequences)
        for pos, symbol in enumerate(items)
    ]
    suffixes = suffix_array.build_suffix_array(
        table(spark, rows, "doc bigint, variant bigint, pos int, symbol bigint"),
        doublings,
    )

    entries = suffix_array.build_lcp_array(suffixes).orderBy("rank").collect()
    expected = sorted(
        {tuple(items[pos:]) for items in sequences for pos in range(len(items))}
    )
    assert [tuple(sequences[entry.doc][entry.pos :]) for entry in entries] == expected
    assert [entry.lcp for entry in entries] == [
        len(commonprefix([list(a), list(b)])) for a, b in zip([(), *expected], expected)
    ]
    factors = suffix_array.find_longest_previous_factors(suffixes).drop("variant")
    assert_rows(
        factors,
        [(*key, length) for key, length in longest_previous_factors(sequences).items()],
    )


@pytest.mark.parametrize(("min_chars", "min_lines"), [(50, 1), (0, 3)])
def test_deletions_match_brute_force(spark, large, configure, min_chars, min_lines):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    documents = random_sequences(
        5,
        [
            "",
            "}",
            "short line",
            "a line of middle length",
            LONG,
            *(f"rare {n}" for n in range(9)),
        ],
    )
    documents = [
        [f"unique {n}" if (n + i) % 17 == 0 else line for i, line in enumerate(d)]
        for n, d in enumerate(documents)
    ]
    deleted = set()
    for (doc, pos), length in longest_previous_factors(documents).items():
        if (
            length >= min_lines
            and len("".join(documents[doc][pos : pos + length])) >= min_chars
        ):
            deleted |= {(doc, i) for i in range(pos, pos + length)}
    expected = [
        [line for i, line in enumerate(lines) if (doc, i) not in deleted]
        for doc, lines in enumerate(documents)
    ]
    cleaned = delete_repeated_runs(
        table(spark, enumerate(map("\n".join, documents))), min_chars, min_lines
    )
    assert_rows(
        cleaned.select("doc_id", "text", "n_deleted_lines"),
        [
            (doc, "\n".join(lines), len(documents[doc]) - len(lines))
            for doc, lines in enumerate(expected)
        ],
    )
    assert deleted and {line for lines in expected for line in lines} == {
        line for lines in documents for line in lines
    }


def test_removes_short_duplicate_lines_and_keeps_blank_lines(spark):
    cases = [
        (
            "one\nShare this\ntwo\n\nthree\n \t\nfour\n}",
            "one\nShare this\ntwo\n\nthree\n \t\nfour\n}",
        ),
        (
            "five\nShare this\nsix\n\nseven\n \t\neight\n}",
            "five\nsix\n\nseven\n \t\neight",
        ),
        ("x\nnine\nx", "x\nnine"),
        ("two\n\nthree\nten", "ten"),
    ]
    cleaned = delete_repeated_runs(table(spark, enumerate(text for text, _ in cases)))
    assert_rows(
        cleaned.select("doc_id", "text"),
        list(enumerate(expected for _, expected in cases)),
    )


def test_sorted_input_propagates_few_entries_across_blocks(spark, monkeypatch):
    exposed_counts = []
    original_materialize = suffix_array.materialize

    def materialize_and_count(df):
        materialized = original_materialize(df)
        if "exposed" in materialized.columns:
            exposed_counts.append(materialized.filter("exposed").count())
        return materialized

    monkeypatch.setattr(suffix_array, "materialize", materialize_and_count)
    docs = spark.range(20_000, numPartitions=1).selectExpr(
        "id AS doc_id", "concat('line ', id div 2) AS text"
    )
    cleaned = delete_repeated_runs(docs)
    assert 0 < exposed_counts[0] < 200
    assert_rows(
        cleaned.filter("n_deleted_lines = 1").select("doc_id"),
        [(n,) for n in range(1, 20_000, 2)],
    )


def test_edge_case_rows(spark):
    many_lines = "\n".join(f"line {n}" for n in range(20_000))
    cases = [
        (None, f"{LONG}\nno id", "no id", [(0, 1)]),
        (1, None, "", []),
        (2, "", "", []),
        *[(3, f"{LONG}\n}}\n{OTHER}\n{OTHER}", f"{LONG}\n}}\n{OTHER}", [(3, 1)])] * 2,
        (4, f"}}\nown\n{LONG}\n}}", "own", [(0, 1), (2, 2)]),
        (5, many_lines, many_lines, []),
        (6, many_lines, "", [(0, 20_000)]),
    ]
    cleaned = delete_repeated_runs(
        with_conflicting_columns(table(spark, [case[:2] for case in cases]))
    )
    expected = [(doc_id, text, len(text), runs) for doc_id, _, text, runs in cases]
    assert_rows(cleaned.select("doc_id", "text", "n_chars", "deleted_runs"), expected)
    assert preserves_conflicting_columns(cleaned.collect())


@pytest.mark.parametrize(
    "rows", [[], [(1, LONG), (2, OTHER)]], ids=["no rows", "no repeats"]
)
def test_input_without_duplicates_is_unchanged(spark, rows):
    assert_rows(delete_repeated_runs(table(spark, rows)).select("doc_id", "text"), rows)
