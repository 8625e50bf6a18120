"""Test that the PII patterns match exactly and the tagger detects unseen formats. All PII here is synthetic."""

import hashlib
import random
import re
import time
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    generate_junk_text,
    preserves_conflicting_columns,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows
from vialhouse.llm import personal_data, span_tagger
from vialhouse.llm.corpus import read_corpus
from vialhouse.llm.personal_data import (
    KINDS,
    find_personal_data,
    fit_tagger,
    pattern_labelled_excerpts,
    redact,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes_luhn(digits):
    return (
        sum(
            int(c)
            for i, digit in enumerate(reversed(digits))
            for c in str(int(digit) * (1 + i % 2))
        )
        % 10
        == 0
    )


def find_reference_spans(text):
    def is_valid(kind, candidate):
        digits = re.sub("[^0-9]", "", candidate)
        if kind == "ip":
            return all(int(octet) <= 255 for octet in candidate.split("."))
        if kind == "card":
            return 14 <= len(digits) <= 19 and passes_luhn(digits)
        return kind == "email" or 10 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda span: span[1],
    )


def generate_fake_pii(kind, rng):
    if kind == "email":
        name = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 9)))
        return f"{name}.{rng.randrange(99)}@mail.example.org"
    if kind == "ip":
        return ".".join(str(rng.randrange(256)) for _ in range(4))
    if kind == "phone":
        return f"+1 ({rng.randint(200, 999)}) 555-{rng.randrange(10_000):04}"
    prefix = str(rng.randrange(4 * 10**14, 5 * 10**14))
    return next(
        prefix + check_digit
        for check_digit in "0123456789"
        if passes_luhn(prefix + check_digit)
    )


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(0)
    snippets = [generate_fake_pii(kind, rng) for kind in PATTERNS for _ in range(150)]
    snippets += [
        rng.choice(["version 2.1", "in 1998,", f"{rng.getrandbits(96):x}", "12 kg"])
        for _ in range(200)
    ]
    texts = [
        f"{generate_prose(n, 30)} {snippet} {generate_prose(-n, 30)}"
        for n, snippet in enumerate(snippets)
    ]
    return fit_tagger(
        pattern_labelled_excerpts(
            table(
                spark, enumerate(texts + [generate_junk_text(n, 40) for n in range(80)])
            )
        )
    )


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a_@.+-() é1",
                "255.",
                "256",
                "007.",
                "1.2.3",
                "@b.c",
                "4111 1111 ",
                "11111111",
                "+33 1",
            ]
        )
    )
)
def test_pattern_spans_match_reference_regexes(fragments):
    text = "".join(fragments)
    assert [
        (KINDS[tag], start, end)
        for start, end, tag in personal_data.find_pattern_spans(text)
    ] == find_reference_spans(text)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = span_tagger.Tagger(
        *(weights.astype(float) for weights in span_tagger.init_tagger(3, 4, rng))
    )
    symbols = rng.integers(97, 101, (7, 3))
    tags = rng.integers(3, size=(7, 3))
    _, gradients = span_tagger.compute_loss_and_gradients(model, symbols, tags)
    for name, weights in model._asdict().items():
        delta = 1e-6 * rng.normal(size=weights.shape)
        loss_plus, loss_minus = (
            span_tagger.compute_loss_and_gradients(
                model._replace(**{name: weights + d}), symbols, tags
            )[0]
            for d in (delta, -delta)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (getattr(gradients, name) * delta).sum(), rel=1e-4
        )


@pytest.mark.parametrize("seed", range(30))
def test_decoding_finds_highest_scoring_path(seed):
    def decode_path(scores):
        path = np.zeros(scores.shape[1], int)
        for start, end, tag in span_tagger.decode_spans(scores, transitions):
            path[start:end] = tag
        return path.tolist()

    def score_path(path):
        return scores[path, range(7)].sum() + transitions[[0, *path], [*path, 0]].sum()

    rng = np.random.default_rng(seed)
    scores = rng.normal(0, 2, (3, 400))
    transitions = rng.normal(size=(3, 3))
    scores[0] += seed % 6
    assert decode_path(scores[:, :7]) == list(
        max(product(range(3), repeat=7), key=score_path)
    )
    assert decode_path(scores) == span_tagger.viterbi(scores, transitions)


def test_detects_unseen_formats_at_any_window_offset(spark, tagger):
    rng, rows, expected = random.Random(1), [], {}
    obfuscators = {
        "email": lambda s: s.replace("@", " [at] "),
        "ip": lambda s: s.replace(".", "[.]"),
        "phone": lambda s: s[3:],
    }
    for n in range(300):
        kind = list(obfuscators)[n % 3]
        prefix = generate_prose(f"lead {n}", 200)[: 225 + n] + " "
        pii = obfuscators[kind](generate_fake_pii(kind, rng))
        rows.append((n, f"{prefix}{pii} {generate_prose(f'tail {n}', 40)}"))
        expected[n] = [(kind, len(prefix), len(prefix) + len(pii), False)]
    actual = dict(
        find_personal_data(table(spark, rows), tagger)
        .select("doc_id", "spans")
        .collect()
    )
    assert (
        np.mean([list(map(tuple, actual[n])) == spans for n, spans in expected.items()])
        >= 0.9
    )


@pytest.mark.parametrize(
    ("kind", "number", "expected"),
    [
        ("card", "4111.1111.1111.1111", [("card", 0, 19, False)]),
        ("phone", "06.12.34.56.78", [("ip", 0, 11, True), ("phone", 0, 14, False)]),
        ("ip", "06.12.34.56.78", [("ip", 0, 11, True), ("phone", 0, 14, False)]),
        ("ip", "10.0.0.1.80", [("ip", 0, 8, True)]),
        ("phone", "1.212.555.0100", [("phone", 0, 14, False)]),
        ("card", "4111.1111.1111.1112", []),
        ("phone", "300.120.256.111", []),
        ("phone", "300.120.256.111.", []),
    ],
)
def test_only_ip_formatted_numbers_count_as_ip_lookalikes(kind, number, expected):
    assert (
        personal_data._combine_spans(
            number, [span_tagger.Span(0, len(number), KINDS.index(kind))]
        )
        == expected
    )


@pytest.mark.parametrize(("kind", "group"), [("card", "...."), ("phone", "..")])
def test_detects_and_fully_redacts_dotted_numbers(spark, tagger, kind, group):
    rng, rows, expected = random.Random(2), [], {}
    for n in range(100):
        digits = (
            generate_fake_pii(kind, rng)
            if kind == "card"
            else f"06{rng.randrange(10**8):08}"
        )
        prefix = generate_prose(f"lead {n}", 200)[: 225 + n] + " "
        pii = ".".join(re.findall(group, digits))
        rows.append((n, f"{prefix}{pii} {generate_prose(f'tail {n}', 40)}"))
        expected[n] = (kind, len(prefix), len(prefix) + len(pii), False)
    redacted = redact(find_personal_data(table(spark, rows), tagger)).collect()
    assert (
        np.mean(
            [
                expected[row.doc_id] in row.spans and not re.search("[0-9]", row.text)
                for row in redacted
            ]
        )
        >= 0.9
    )


def test_no_false_positives_on_clean_text_or_lookalikes(spark, tagger):
    lookalikes = [
        "4111111111111112",
        "300.12.256.1",
        "version 3.14",
        "in 2021",
        "a at b",
        "5f2b6cdb08be96a4a469e2a9",
    ]
    texts = [
        f"{generate_prose(f'clean {n}', 300)} {lookalikes[n % 6]} {generate_junk_text(n, 40)}"
        for n in range(120)
    ]
    assert_rows(
        find_personal_data(table(spark, enumerate(texts)), tagger).filter(
            "size(spans) > 0"
        ),
        [],
    )


def test_edge_case_rows(spark, tagger):
    long_text = "x" * 300_000 + " @ " + generate_prose(1, 100_000)
    cases = [
        (None, None, ""),
        (1, "", ""),
        *[(2, "😀 ann@example.org, 10.0.0.1", "😀 <email>, <ip>")] * 2,
        (3, "to 1.2.3.4@example.org.", "to <email>."),
        (4, f"{long_text} +1 (212) 555-0100", f"{long_text} <phone>"),
    ]
    docs = with_conflicting_columns(
        table(spark, [case[:2] for case in cases])
    ).selectExpr("*", "0 AS spans")
    redacted = redact(find_personal_data(docs, tagger)).collect()
    assert [(row.doc_id, row.text) for row in redacted] == [
        (doc_id, text) for doc_id, _, text in cases
    ]
    assert preserves_conflicting_columns(redacted)
    assert_rows(find_personal_data(docs.limit(0), tagger), [])


def test_redacts_long_email_list_in_single_pass(spark):
    # The email addresses are synthetic.
    emails = "".join(f"é user{n}@example.org\n" for n in range(200_000))
    start_time = time.monotonic()
    (row,) = (
        redact(find_personal_data(table(spark, [(1, emails)]), None))
        .select("text")
        .collect()
    )
    assert row.text.splitlines() == ["é <email>"] * 200_000
    assert time.monotonic() - start_time < 120


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, generate_prose(2, 50))]], ids=["no rows", "no spans"]
)
def test_fit_tagger_returns_none_without_labelled_spans(spark, rows):
    assert fit_tagger(pattern_labelled_excerpts(table(spark, rows))) is None
    assert_rows(
        find_personal_data(table(spark, rows), None), [(*row, []) for row in rows]
    )


def test_map_side_pruning_does_not_change_excerpt_sample(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})
    rng = random.Random(5)
    snippets = [*(generate_fake_pii("email", rng) for _ in range(60)), *["12 kg"] * 60]
    texts = [
        f"{generate_prose(n, 20)} {snippet} {generate_prose(-n, 20)}"
        for n, snippet in enumerate(snippets)
    ]
    docs = table(spark, enumerate(texts * 3)).repartition(3)
    excerpts = (
        pattern_labelled_excerpts(docs, per_sort=len(texts))
        .selectExpr("xxhash64(text)", "*")
        .collect()
    )
    strata = [
        sorted(row for row in excerpts if row["sort"] == stratum)
        for stratum in {row["sort"] for row in excerpts}
    ]
    assert sorted(map(len, strata)) == [60, 60, 60, 120]
    assert_rows(
        pattern_labelled_excerpts(docs, per_sort=5),
        [row[1:] for rows in strata for row in rows[:5]],
    )


def test_sample_corpus_summary_matches_reference(spark, sample_dir):
    texts = dict(read_corpus(spark, sample_dir).select("doc_id", "text").collect())
    for row in personal_data.personal_data_spans(spark, sample_dir).collect():
        spans = find_reference_spans(texts.pop(row.doc_id))
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert not texts
