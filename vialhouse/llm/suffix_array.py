"""Distributed construction of a suffix array (by prefix doubling), its LCP array and longest previous factors.

The input is a table of ``doc``, ``variant``, ``pos`` and a non-negative integer ``symbol``. The first
two columns identify a sequence, and the first three define the corpus order. A suffix ends at the end
of its sequence or at a gap in positions. Identical suffixes share one array entry, so even a heavily
duplicated passage is deduplicated before the global sort.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vialhouse.operators.ordered import with_previous
from vialhouse.sources.scratch import materialize

SEQUENCE_KEY = ("doc", "variant")
POSITION_KEY = (*SEQUENCE_KEY, "pos")

# Rank assigned to positions past the end of a suffix.
_END_SENTINEL = -1
# The array is searched in blocks of 2**16 entries, then in groups of 2**7 partitions, then globally.
_BLOCK_SHIFTS = (16, 40, 63)


@dataclass(frozen=True)
class SuffixArray:
    """``suffixes`` holds the ``length`` and ``rank`` of the suffix at each position; ranks follow lexicographic order.

    ``levels`` maps each pass's part length to its table of ``rank`` and the ranks of the constituent ``parts``.
    """

    suffixes: DataFrame
    levels: dict[int, DataFrame]


def build_suffix_array(symbols: DataFrame, doublings_per_pass: int = 2) -> SuffixArray:
    """Build a suffix array by ranking progressively longer prefixes by their parts' ranks until convergence.

    A pass needs the same number of shuffles whether it doubles the prefix length once or several times
    (Dementiev et al., "Better external memory suffix array construction", 2008).
    """
    n_parts = 2**doublings_per_pass
    sequence_window = Window.partitionBy(*SEQUENCE_KEY).orderBy("pos")
    segments_df = symbols.withColumn(
        "stretch", F.col("pos") - F.row_number().over(sequence_window)
    )
    length = (
        F.max("pos").over(Window.partitionBy(*SEQUENCE_KEY, "stretch"))
        - F.col("pos")
        + 1
    )
    suffixes_df = segments_df.select(
        *POSITION_KEY,
        length.alias("length"),
        F.col("symbol").cast("bigint").alias("rank"),
    )

    levels, part_length, prev_n_distinct = {}, 1, None
    part_cols = [f"part_{i}" for i in range(n_parts)]
    while True:
        part_ranks = (
            F.when(
                F.col("length") > offset, F.lead("rank", offset).over(sequence_window)
            )
            .otherwise(_END_SENTINEL)
            .alias(name)
            for name, offset in zip(
                part_cols, range(0, n_parts * part_length, part_length)
            )
        )
        keyed_df = materialize(suffixes_df.select(*POSITION_KEY, "length", *part_ranks))
        # Ranks only need to increase in sort order, so gaps are fine. Materialize to keep ids stable across retries.
        sorted_df = keyed_df.select(part_cols).distinct().orderBy(part_cols)
        ranks_df = materialize(
            sorted_df.withColumn("rank", F.monotonically_increasing_id())
        )
        suffixes_df = keyed_df.join(ranks_df, part_cols).drop(*part_cols)
        levels[part_length] = ranks_df.select(
            "rank", F.array(*part_cols).alias("parts")
        )
        n_distinct, n_unfinished = ranks_df.agg(
            F.count("*"), F.count_if(F.col(part_cols[-1]) != _END_SENTINEL)
        ).first()
        if n_distinct == prev_n_distinct or not n_unfinished:
            return SuffixArray(materialize(suffixes_df), levels)
        part_length, prev_n_distinct = part_length * n_parts, n_distinct


def build_lcp_array(suffix_array: SuffixArray) -> DataFrame:
    """Return each entry's ``rank``, first occurrence, and longest common prefix length (``lcp``) with its predecessor.

    Two ranks are compared by descending into their first mismatching parts, level by level.
    """
    entries = (
        suffix_array.suffixes.groupBy("rank")
        .agg(F.min(F.struct(*POSITION_KEY)).alias("first"))
        .select("rank", "first.*")
    )
    block_id = F.shiftright("rank", _BLOCK_SHIFTS[0])
    pairs_df = with_previous(
        entries, "left", F.col("rank"), group=[], order=["rank"], block=block_id
    )
    pairs_df = pairs_df.withColumns(
        {"right": F.col("rank"), "lcp": F.lit(0).cast("bigint")}
    )
    for part_length, level_df in sorted(suffix_array.levels.items(), reverse=True):
        for side in ("left", "right"):
            pairs_df = pairs_df.join(level_df.toDF(side, f"{side}_parts"), side, "left")
        n_equal_parts = (
            F.array_position(
                F.zip_with("left_parts", "right_parts", lambda a, b: a == b), False
            )
            - 1
        )
        pairs_df = pairs_df.withColumn("equal", n_equal_parts.cast("int"))
        left, right = (F.get(f"{side}_parts", "equal") for side in ("left", "right"))
        # Give each finished pair a unique, non-matching join key to avoid skewing them into one task.
        is_active = F.least(left, right) > _END_SENTINEL
        dummy_key = _END_SENTINEL - 1 - F.col("rank")
        pairs_df = pairs_df.select(
            "rank",
            *POSITION_KEY,
            (F.col("lcp") + F.coalesce("equal", F.lit(0)) * part_length).alias("lcp"),
            F.when(is_active, left).otherwise(dummy_key).alias("left"),
            F.when(is_active, right).otherwise(dummy_key).alias("right"),
        )
    return pairs_df.select("rank", *POSITION_KEY, "lcp")


def find_longest_previous_factors(suffix_array: SuffixArray) -> DataFrame:
    """Return each position with ``matched``, the length of the longest substring starting there that also starts earlier.

    This equals the depth of the deepest LCP interval that contains both the suffix and an earlier one.
    Most entries are resolved within their block. Only entries that occur earlier than every entry on one
    side of them are carried into the cross-block search. Their count is logarithmic when suffix order is
    independent of corpus order, so symbol ids should be assigned in hash order.
    """
    entries = build_lcp_array(suffix_array).withColumns(
        {"matched": F.lit(0).cast("bigint"), "exposed": F.lit(True)}
    )
    resolved_df = None
    for shift in _BLOCK_SHIFTS:
        blocks = entries.withColumn("block", F.shiftright("rank", shift)).groupBy(
            "block"
        )
        searched_df = materialize(
            blocks.applyInArrow(_search_block, entries.schema.toNullable())
        )
        entries = searched_df.filter("exposed")
        newly_resolved_df = searched_df.filter(~F.col("exposed"))
        resolved_df = (
            newly_resolved_df
            if resolved_df is None
            else resolved_df.unionByName(newly_resolved_df)
        )
    first_occurrences_df = resolved_df.unionByName(entries).select(
        "rank", F.struct(*POSITION_KEY).alias("first"), "matched"
    )
    match_length = F.when(
        F.struct(*POSITION_KEY) == F.col("first"), F.col("matched")
    ).otherwise(F.col("length"))
    return suffix_array.suffixes.join(first_occurrences_df, "rank").select(
        *POSITION_KEY, match_length.cast("int").alias("matched")
    )


def _search_block(entries: pa.Table) -> pa.Table:
    """Update ``matched`` with any longer match found within the block.

    Unresolved entries are flagged ``exposed``, and their ``lcp`` is recomputed against the previous unresolved entry.
    """
    entries = entries.sort_by("rank")
    corpus_order = np.argsort(
        np.lexsort([entries[name].to_numpy() for name in reversed(POSITION_KEY)])
    )
    lcp = entries["lcp"].to_numpy().copy()
    left_lcp = _lcp_with_nearest_earlier(corpus_order, lcp)
    right_lcp = _lcp_with_nearest_earlier(corpus_order[::-1], np.roll(lcp, -1)[::-1])[
        ::-1
    ]
    match_lengths = np.maximum.reduce(
        [entries["matched"].to_numpy(), left_lcp, right_lcp]
    )
    is_unresolved = (left_lcp < 0) | (right_lcp < 0)
    lcp[is_unresolved] = np.minimum.reduceat(
        lcp, np.concatenate([[0], np.flatnonzero(is_unresolved)[:-1] + 1])
    )
    key_columns = {name: entries[name] for name in ("rank", *POSITION_KEY)}
    return pa.table(
        key_columns | {"lcp": lcp, "matched": match_lengths, "exposed": is_unresolved}
    )


def _lcp_with_nearest_earlier(corpus_order: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each entry's LCP with the nearest preceding entry that occurs earlier in the corpus, or -1 if none."""
    result, stack = [], []
    for position, prefix_length in zip(corpus_order.tolist(), lcp.tolist()):
        while stack and stack[-1][0] > position:
            prefix_length = min(prefix_length, stack.pop()[1])
        result.append(prefix_length if stack else -1)
        stack.append((position, prefix_length))
    return np.array(result, np.int64)
