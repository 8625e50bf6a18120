"""Test hash-based sampling against a full sort."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import table
from vialhouse.llm.sampling import hash_sample, prefilter_top_k


@pytest.mark.parametrize(
    ("n_rows", "size"), [(0, 5), (3, 5), (500, 0), (500, 1), (500, 60), (500, 500)]
)
def test_sample_returns_first_rows_in_hash_order(spark, n_rows, size):
    df = spark.range(n_rows, numPartitions=7).withColumn("lot", F.xxhash64("id"))
    assert (
        hash_sample(df, F.col("lot"), size).collect()
        == sorted(df.collect(), key=lambda row: row.lot)[:size]
    )


def test_sorts_tied_and_extreme_hash_values(spark):
    rows = [
        (2**63 - 1, 0),
        (0, 2),
        (-(2**63), 0),
        (0, 1),
        (0, 1),
        (1 - 2**63, 0),
        (0, 3),
    ]
    sample = hash_sample(
        table(spark, rows, "lot bigint, tie int"), F.col("lot"), 5, "tie"
    )
    assert list(map(tuple, sample.collect())) == sorted(rows)[:5]


@pytest.mark.parametrize("n_rows", [10_000, 3_000_000])
def test_prefilter_output_does_not_grow_with_input_size(spark, n_rows):
    assert (
        500
        <= prefilter_top_k(
            spark.range(n_rows, numPartitions=16), F.xxhash64("id"), 500
        ).count()
        < 1_200
    )
