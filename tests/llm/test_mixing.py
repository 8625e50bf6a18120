"""Test that budgets follow the weight hierarchy and each leaf samples an exact prefix of its seeded epochs."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    preserves_conflicting_columns,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows
from vialhouse.llm.mixing import (
    DEFAULT_WEIGHTS,
    MixtureConfig,
    mix_documents,
    mixed_documents,
    plan_mixture,
)

SIZED_DOCS_SCHEMA = (
    "doc_id bigint, domain string, lang string, source string, size bigint"
)
WEIGHTS = {"domain": {"web": 3, "books": 1, "spam": 0}, "lang": {"en": 2}, "source": {}}
AVAILABLE_BY_LEAF = {
    ("web", "en", "big"): 5000,
    ("web", "en", "small"): 50,
    ("web", "fr", "big"): 5000,
    ("books", "en", "old"): 5000,
    ("spam", "en", "any"): 5000,
}


@pytest.mark.parametrize(
    ("scarce", "quotas"),
    [
        ({}, [500, 100, 300, 300]),
        ({("web", "en", "big"): 100}, [200, 100, 600, 300]),
        ({("web", "en", "big"): 100, ("web", "fr", "big"): 10}, [200, 100, 20, 880]),
        (dict.fromkeys(AVAILABLE_BY_LEAF, 10), [20, 20, 20, 20]),
    ],
    ids=["to a source", "to a language", "to a domain", "nowhere"],
)
def test_redistributes_shortfall_to_nearest_nodes_with_capacity(spark, scarce, quotas):
    docs = table(
        spark,
        [
            (n, *path, size)
            for n, (path, size) in enumerate((AVAILABLE_BY_LEAF | scarce).items())
        ],
        SIZED_DOCS_SCHEMA,
    )
    plan = plan_mixture(
        docs, F.col("size"), MixtureConfig(WEIGHTS, budget=1200, max_epochs=2)
    )
    assert_rows(plan.select("path", "quota"), zip(AVAILABLE_BY_LEAF, quotas))


def test_sample_matches_reading_each_leaf_in_epoch_order(spark, large):
    rng = random.Random(3)
    config = MixtureConfig(WEIGHTS, max_epochs=2.5, seed=11)
    choices = (["web", "books"], ["en", "fr", None], ["hot"] * 8 + ["a", "b", None])
    docs = table(
        spark,
        [(n, *map(rng.choice, choices), rng.randint(1, 400)) for n in range(3000)],
        SIZED_DOCS_SCHEMA,
    )
    quotas = {
        tuple(row.path): row.quota
        for row in plan_mixture(docs, F.col("size"), config).collect()
    }
    assert sum(quotas.values()) == pytest.approx(
        docs.agg(F.sum("size")).first()[0], abs=len(quotas)
    )

    candidates = docs.selectExpr("*", "explode(sequence(0L, 2L)) AS epoch").selectExpr(
        "*", "xxhash64(11, epoch, doc_id)"
    )
    used_quota, expected = Counter(), []
    for row in sorted(candidates.collect(), key=lambda row: row[-2:]):
        if used_quota[row[1:4]] < quotas[row[1:4]]:
            used_quota[row[1:4]] += row.size
            expected.append(row)
    assert_rows(mix_documents(docs.repartition(5), F.col("size"), config), expected)
    assert {row.epoch for row in expected} == {0, 1, 2}


def test_default_mixture_matches_domain_weights(spark, sample_dir):
    tokens_by_domain = defaultdict(int)
    for row in mixed_documents(spark, sample_dir).collect():
        tokens_by_domain[row.domain] += row.n_tokens
    shares = {
        domain: 100 * size / sum(tokens_by_domain.values())
        for domain, size in tokens_by_domain.items()
    }
    assert shares == pytest.approx(DEFAULT_WEIGHTS["domain"], abs=3)


def test_edge_case_rows(spark):
    duplicates = [(None, None, None, None, 10)] * 2 + [(1, "web", "en", "a", 10)] * 2
    rows = [
        *duplicates,
        (2, "web", "en", "weightless", None),
        (3, "books", "en", "a", 10**12),
    ]
    docs = with_conflicting_columns(table(spark, rows, SIZED_DOCS_SCHEMA)).withColumn(
        "EPOCH", F.lit("old")
    )
    sampled = mix_documents(docs, F.col("size"), MixtureConfig(WEIGHTS, budget=25))
    assert_rows(
        sampled.select("doc_id", "epoch"),
        [(None, 0), (None, 0), (1, 0), (1, 0), (3, 0)],
    )
    assert preserves_conflicting_columns(sampled.collect())
    assert_rows(mix_documents(docs.limit(0), F.col("size")), [])


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="not negative"):
        MixtureConfig({"lang": {"en": -1}})
