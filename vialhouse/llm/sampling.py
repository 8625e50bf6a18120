"""Deterministic fixed-size training samples, independent of row order and partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_sample(
    df: DataFrame, hash_col: Column, size: int, *tiebreakers: str
) -> DataFrame:
    """Return the ``size`` rows with the smallest 64-bit ``hash_col``, ordered by hash and then by ``tiebreakers``.

    Returns all rows if there are fewer than ``size``. Duplicate rows are counted separately.
    """
    return (
        prefilter_top_k(df, hash_col, size).orderBy(hash_col, *tiebreakers).limit(size)
    )


def prefilter_top_k(df: DataFrame, hash_col: Column, size: int) -> DataFrame:
    """Keep the ``size`` rows with the smallest ``hash_col``, any ties, and up to roughly as many extra rows.

    A plain top-k sends ``size`` rows from every partition to a single task, whose input grows with the table.
    To avoid this, count the hashes in 65 bins of doubling width and keep only the bins needed.
    """
    histogram_df = df.groupBy(
        F.floor(F.log2(hash_col.cast("double") + 2.0**63 + 1))
    ).agg(F.max(hash_col), F.count("*"))
    for _, max_hash, count in sorted(histogram_df.collect()):
        size -= count
        if size <= 0:
            return df.filter(hash_col <= max_hash)
    return df
