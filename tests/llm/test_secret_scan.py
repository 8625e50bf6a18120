"""Tests for secret candidate offsets and random forest classification.

All credentials in this module are synthetic.
"""

import random
import re
import string

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import generate_prose, table
from tests.support import assert_rows, physical_plan
from vialhouse.llm.secret_scan import (
    SecretForest,
    find_candidates,
    fit_forest,
    scan_secrets,
)

FILES_SCHEMA = "doc_id bigint, path string, text string"


def generate_corpus(seed, count):
    """Generate documents with one candidate each. Even IDs are secrets; each even/odd pair differs in one signal."""
    rng = random.Random(seed)

    def random_token(alphabet=string.ascii_letters + string.digits, length=None):
        return "7" + "".join(rng.choices(alphabet, k=length or rng.randint(20, 40)))

    def generate_case(doc_id):
        return [
            ("app.py", f"token = '{random_token('0123456789abcdef')}'"),
            ("app.py", f"commit = '{random_token('0123456789abcdef')}'"),
            ("app.py", f"password={random_token()}"),
            (
                "app.py",
                f"password={'_'.join(rng.sample(['your', 'password', 'here', 'example', 'value'], 4))}",
            ),
            ("config/prod.env", f"api_key: {random_token()}"),
            ("tests/fixtures.py", f"api_key: {random_token()}"),
            ("notes", "AKIA" + random_token(string.ascii_uppercase, 15)),
            ("notes", random_token(string.digits, 19)),
        ][doc_id % 8]

    return [
        (n, path, f"{generate_prose(seed + n, 20)} {line} {generate_prose(-n, 9)}")
        for n in range(count)
        for path, line in [generate_case(n)]
    ]


def test_held_out_accuracy(spark):
    candidates_df = find_candidates(table(spark, generate_corpus(1, 800), FILES_SCHEMA))
    forest = fit_forest(
        candidates_df.withColumn(
            "is_secret", F.when(F.col("doc_id") > 7, F.col("doc_id") % 2 == 0)
        )
    )
    scan_df = scan_secrets(table(spark, generate_corpus(2, 400), FILES_SCHEMA), forest)
    rows = scan_df.collect()
    assert len(rows) == 400 and sum(
        row.is_secret == (row.doc_id % 2 == 0) for row in rows
    ) >= 0.97 * len(rows)
    assert len(forest.trees) == 25 and not re.search(
        "Python|Pandas|Arrow|UDF", physical_plan(scan_df)
    )


def test_offsets_are_code_points_and_secrets_are_masked(spark):
    aws_key = "AKIA" + "Q" * 16
    token = "a1" * 10
    private_key = "-----BEGIN RSA PRIVATE KEY-----\nbm90IGEga2V5\n"
    text = f'😀é {aws_key} see https://example.org pwd = "hunter2!!" {token} {token}\nkey: {private_key}-----END'
    rows = (
        scan_secrets(table(spark, [(1, "a", text)], FILES_SCHEMA), SecretForest())
        .orderBy("start")
        .collect()
    )
    assert [(row.kind, text[row.start : row.end]) for row in rows] == [
        ("aws_access_key", aws_key),
        ("assigned_value", "hunter2!!"),
        *[("bare_token", token)] * 2,
        ("private_key", private_key),
    ]
    assert len({row.start for row in rows}) == 5 and all(
        len(row.masked) <= 5 for row in rows
    )


def assert_candidates(spark, cases):
    docs_df = table(
        spark, [(n, "a", text) for n, text in enumerate(cases)], FILES_SCHEMA
    )
    expected = [
        (n, text.index(value), value)
        for n, (text, values) in enumerate(cases.items())
        for value in values
    ]
    assert_rows(
        find_candidates(docs_df).select("doc_id", "start", "candidate"), expected
    )


def test_known_format_nested_in_longer_value_is_separate_candidate(spark):
    google_key = "AIza" + "q7" * 17 + "Q"
    github_token = "ghp_" + "z3" * 18
    jwt = "eyJ" + ".".join(["a1b2c3d4e5"] * 3)
    secrets_by_url = {
        f"https://host/api?key={google_key}": google_key,
        f"https://host/{google_key}/x": google_key,
        f"https://host/?a=1&token={github_token}&b=2": github_token,
        f"https://host/?to=t%3D{jwt}": jwt,
    }
    cases = {f"😀 url={url}": [url, secret] for url, secret in secrets_by_url.items()}
    assert_candidates(spark, cases | {f"token = '{github_token}'": [github_token]})


def test_short_and_quoted_values_after_secret_keyword_are_candidates(spark):
    long_phrase = 'a \\" b ' * 50_000
    long_token = "z" * 300_000
    cases = {
        "😀 password=hunter2 size=12 title='my old red cat' author: Ann": ["hunter2"],
        'passphrase = "my old, red cat; it\'s 9"': ["my old, red cat; it's 9"],
        "DB_PASSWORD='wonderful old cat' dbPwd: 7": ["wonderful old cat", "7"],
        '{"password": "x \\" y", "secret": ""}': ['x \\" y'],
        "auth: password: q1\n'token' => 'z 2'": ["password:", "q1", "z 2"],
        "?u=ann&pwd=q1&v=2": ["ann&pwd=q1&v=2", "q1"],
        f'secret="{long_phrase}" token={long_token}': [long_phrase, long_token],
    }
    assert_candidates(spark, cases)


def test_handles_edge_case_rows(spark):
    line = "secret=0a1b2c3d4e"
    long_prefix = "x" * 500_000 + " " + generate_prose(1, 50_000) + " "
    rows = [
        (None, None, line),
        (1, "a", None),
        (2, "a", ""),
        (3, "a", line),
        (3, "a", line),
        (4, "a", long_prefix + line),
    ]
    docs_df = table(spark, rows, FILES_SCHEMA).selectExpr(
        "*", "1 AS candidate", "2 AS variant", "3 AS features", "4 AS score"
    )
    scan_df = scan_secrets(docs_df, SecretForest(), threshold=1.0).select(
        "doc_id", "path", "start", "is_secret"
    )
    assert_rows(
        scan_df,
        [
            (None, None, 7, True),
            (3, "a", 7, True),
            (4, "a", len(long_prefix) + 7, True),
        ],
    )
    assert_rows(scan_secrets(docs_df.limit(0), SecretForest()), [])


@pytest.mark.parametrize("count", [0, 8])
def test_fit_returns_default_forest_without_both_classes(spark, count):
    candidates_df = find_candidates(
        table(spark, generate_corpus(1, count), FILES_SCHEMA)
    ).withColumn("is_secret", F.lit(False))
    assert fit_forest(candidates_df) == SecretForest()
