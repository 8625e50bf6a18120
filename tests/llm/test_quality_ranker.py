"""Test that the classifier is accurate on held-out documents and their labels do not leak into training."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    generate_junk_text,
    preserves_conflicting_columns,
    labels,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows
from vialhouse.llm import quality_ranker as ranker
from vialhouse.llm.corpus import read_corpus

ROWS = [
    (n, generate_junk_text(n // 5, 40 + n) if n % 5 == 0 else generate_prose(n, 40 + n))
    for n in range(200)
]
LABELS = [(n, int(n % 5 > 0)) for n in range(120)]


def test_held_out_accuracy_and_no_label_leakage(spark, sample_dir, tmp_path):
    true_labels = read_corpus(spark, sample_dir, "labels")
    scores = ranker.quality_scores(spark, sample_dir)
    rows = scores.join(true_labels, "doc_id", "left").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == quality
                    for row in rows
                    if row.held_out and row.quality == quality
                ]
            )
            >= 0.9
        )

    read_corpus(spark, sample_dir).write.parquet(str(tmp_path / "documents.parquet"))
    flipped = F.when(ranker.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    true_labels.withColumn("quality", flipped).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert_rows(ranker.quality_scores(spark, str(tmp_path)), scores.collect())


def test_learns_ranking_from_pairwise_preferences(spark):
    def generate_noisy_text(n):
        return " ".join(
            word + "#" * (i < n)
            for i, word in enumerate(generate_prose(n, 200).split())
        )

    features = ranker.compute_document_features(
        table(spark, [(n, generate_noisy_text(n)) for n in range(200)])
    )
    preferences = table(
        spark,
        [(n, n + gap) for n in range(0, 200, 2) for gap in (10, 40)],
        "winner bigint, loser bigint",
    )
    model = ranker.fit_ranker(features, preferences)
    held_out_scores = (
        features.where("doc_id % 2 = 1")
        .select("doc_id", model.strength(F.col("features")))
        .toPandas()
    )
    assert held_out_scores.rank().corr().iloc[0, 1] < -0.95


@pytest.mark.parametrize("share", [0, 0.1, 0.5, 1])
def test_threshold_is_quantile_of_all_scores(spark, share):
    filtered = ranker.drop_low_quality(table(spark, ROWS), labels(spark, LABELS), share)
    assert 0 <= filtered.count() - (1 - share) * len(ROWS) <= 3


def test_edge_case_rows(spark):
    edge_cases = [
        (None, generate_prose("a", 50)),
        (None, generate_junk_text(0, 50)),
        (300, generate_prose("b", 200_000)),
        ROWS[1],
        ROWS[5],
    ]
    docs = with_conflicting_columns(
        table(spark, [*ROWS, *edge_cases, (301, None), (302, "")])
    )
    noisy_labels = labels(
        spark,
        [*LABELS, *LABELS[:9], (None, 1), (150, None), (151, 0), (151, 1), (999, 0)],
    )
    filtered = ranker.drop_low_quality(docs, noisy_labels).collect()
    ids = [row.doc_id for row in filtered]
    assert (301 in ids) == (302 in ids) and preserves_conflicting_columns(filtered)
    assert [n for n in ids if n not in (301, 302)] == [
        *(n for n in range(200) if n % 5),
        None,
        300,
        1,
    ]


@pytest.mark.parametrize(
    ("rows", "known"), [(ROWS[:9], []), (ROWS[:9], [(0, 0)]), ([], LABELS)]
)
def test_keeps_all_rows_without_usable_training_data(spark, rows, known):
    assert_rows(ranker.drop_low_quality(table(spark, rows), labels(spark, known)), rows)
