"""Skew-resistant window operations for groups that may be too large for one task.

A standard window sends an entire group to one task. These operators split each group into blocks,
process the blocks in parallel, and combine only the rows at block boundaries.
The caller supplies ``block``, an expression that maps each contiguous range of the sort order to one
value, such as the sort key without its low bits. It affects performance but not the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from vialhouse.sources.scratch import materialize

_RANK_BLOCK_BITS = 16
_INDEX_BLOCK_BITS = 20


def with_previous(
    df: DataFrame,
    output_col: str,
    value: Column,
    *,
    group: Sequence[str],
    order: Sequence[str],
    block: Column,
) -> DataFrame:
    """Add the ``value`` of the previous row in the group, like ``lag``. The ordering must have no ties."""
    block_window = _block_window(group).orderBy(*order)
    df = _repartition_by_block(df, group, block).withColumns(
        {
            output_col: F.lag(value).over(block_window),
            "_first": F.lag("_block").over(block_window).isNull(),
            "_last": F.lead("_block").over(block_window).isNull(),
        }
    )
    boundary_window = _cross_block_window(
        group, F.col("_first") | F.col("_last")
    ).orderBy(*order)
    previous_value = F.when(
        F.col("_first"), F.lag(value).over(boundary_window)
    ).otherwise(F.col(output_col))
    return df.withColumn(output_col, previous_value).drop("_block", "_first", "_last")


def with_running_total(
    df: DataFrame,
    output_col: str,
    value: Column,
    *,
    group: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
) -> DataFrame:
    """Add the cumulative sum of a non-null ``value``, including the current row. The ordering must have no ties."""
    block_window = _block_window(group).orderBy(*order)
    df = _repartition_by_block(df, group, block).withColumns(
        {
            output_col: F.sum(value).over(
                block_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "_last": F.lead("_block").over(block_window).isNull(),
        }
    )
    prior_blocks_window = (
        _cross_block_window(group, F.col("_last"))
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    df = df.withColumn(
        "_carry", F.when(F.col("_last"), F.sum(output_col).over(prior_blocks_window))
    )
    block_offset = F.coalesce(F.max("_carry").over(_block_window(group)), F.lit(0))
    return df.withColumn(output_col, F.col(output_col) + block_offset).drop(
        "_block", "_last", "_carry"
    )


def with_row_index(df: DataFrame, output_col: str) -> DataFrame:
    """Add a consecutive zero-based index. Rows are materialized first to keep it stable across task retries."""
    materialized_df = materialize(
        df.withColumn("_position", F.monotonically_increasing_id())
    )
    block = F.shiftright("_position", _INDEX_BLOCK_BITS)
    indexed_df = with_running_total(
        materialized_df,
        output_col,
        F.lit(1),
        group=[],
        order=["_position"],
        block=block,
    )
    return indexed_df.withColumn(output_col, F.col(output_col) - 1).drop("_position")


def sort_with_rank(df: DataFrame, sort_col: str) -> DataFrame:
    """Sort by an integer column, descending with nulls first, and prepend a ``sort_rank`` column.

    Ties share a rank and leave a gap after it. Ranks are computed from the row count per distinct
    key. Tied rows are spread across tasks by their stored position to avoid skew.
    """
    df = materialize(df)
    key_counts = with_running_total(
        df.groupBy(F.col(sort_col).alias("_key")).count(),
        "_through",
        F.col("count"),
        group=[],
        order=[F.desc_nulls_first("_key")],
        block=F.shiftright("_key", _RANK_BLOCK_BITS),
    )
    ranks = materialize(
        key_counts.select(
            "_key", (F.col("_through") - F.col("count") + 1).alias("sort_rank")
        )
    )
    return (
        df.withColumn("_position", F.monotonically_increasing_id())
        .join(ranks, F.col(sort_col).eqNullSafe(F.col("_key")), "left")
        .orderBy("sort_rank", "_position")
        .select("sort_rank", *df.columns)
    )


def _repartition_by_block(
    df: DataFrame, group: Sequence[str], block: Column
) -> DataFrame:
    """Force a shuffle by group and block, since a window would reuse an existing partitioning by group alone."""
    return df.withColumn("_block", F.struct(block)).repartition(*group, "_block")


def _block_window(group: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*group, "_block")


def _cross_block_window(group: Sequence[str], is_boundary: Column) -> WindowSpec:
    """Build a window that puts a group's boundary rows in one partition and partitions the rest by block."""
    return Window.partitionBy(*group, F.when(~is_boundary, F.col("_block")))
