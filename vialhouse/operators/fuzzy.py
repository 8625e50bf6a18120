"""Fuzzy name matching by edit distance, using lossless blocking to avoid all-pairs comparison in a group.

Each query name is split into non-overlapping q-grams. If a candidate is within ``k`` edits, at
least one of any ``k + 1`` grams appears in it unchanged, at most ``k`` positions away. Distances
are therefore computed only for candidates that share one of ``k + 1`` rare grams (Qin et al.,
"Efficient exact edit similarity query processing with the asymmetric signature scheme", 2011).

A name that is mostly boilerplate has too few rare grams, and a common gram would pair it with its
entire group. Such names are blocked on their most selective segment instead: after ``k`` deletions
on each side, it must equal a nearby segment of the candidate, and the name lengths can differ by
at most ``k``. Each pass raises the edit threshold for these names by one, until they match.
"""

import json
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vialhouse.operators.rows import repartition_across_cores
from vialhouse.sources.scratch import frees_scratch, materialize

_GRAM_SIZE = 3

# A gram is considered common if more than this many candidates share it.
_COMMON_GRAM_THRESHOLD = 64

_NAME_KEY = ["group", "name"]
_GRAM_KEY = ["group", "gram", "at"]
_PAIR_COLUMNS = [*_NAME_KEY, "sketch", "reach", "id", "other", "other_sketch"]


@frees_scratch
def closest_names(
    wanted: DataFrame, candidates: DataFrame, max_distance: int
) -> DataFrame:
    """Return the closest candidate's ``id`` and ``distance`` for each ``group`` and ``name`` in ``wanted``.

    Candidates have ``group``, ``name`` and ``id`` columns, and ties are broken by the smallest ID. Names
    with no candidate within ``max_distance`` in their group are omitted. Inputs must not contain nulls.
    """
    candidates = candidates.groupBy(*_NAME_KEY).agg(F.min("id").alias("id"))
    exact_results = materialize(
        wanted.select(*_NAME_KEY).distinct().join(candidates, _NAME_KEY, "left")
    )
    is_matched = F.col("id").isNotNull()
    matches = exact_results.filter(is_matched).withColumn("distance", F.lit(0))
    unmatched = exact_results.filter(~is_matched).select(
        *_NAME_KEY, F.lit(0).alias("reach")
    )

    relevant_candidates = candidates.join(
        materialize(unmatched.select("group").distinct()), "group", "left_semi"
    )
    prepared_candidates = repartition_across_cores(
        relevant_candidates, F.xxhash64(*_NAME_KEY)
    ).select(
        "group",
        "id",
        F.col("name").alias("other"),
        _bigram_sketch().alias("other_sketch"),
        _pad_name(max_distance).alias("padded"),
    )
    grams = prepared_candidates.withColumn(
        "at", F.explode(F.sequence(F.lit(1), F.length("padded") - _GRAM_SIZE + 1))
    )
    grams = grams.withColumn("gram", F.substring("padded", F.col("at"), _GRAM_SIZE))
    common_grams = materialize(
        grams.groupBy(*_GRAM_KEY)
        .count()
        .filter(F.col("count") > _COMMON_GRAM_THRESHOLD)
    )

    for n_edits in range(1, max_distance + 1):
        names_to_search = unmatched.filter(F.col("reach") < n_edits).drop("reach")
        if names_to_search.isEmpty():
            continue
        queries = materialize(
            _build_blocking_keys(
                repartition_across_cores(names_to_search, *_NAME_KEY),
                common_grams,
                n_edits,
                max_distance,
            )
        )
        has_enough_rare_grams = F.size("rare") > n_edits
        pairs = _block_by_rare_grams(
            queries.filter(has_enough_rare_grams), grams, max_distance
        ).unionByName(
            _block_by_segment(
                queries.filter(~has_enough_rare_grams),
                prepared_candidates,
                n_edits,
                max_distance,
            )
        )
        fuzzy_results = materialize(
            queries.select(*_NAME_KEY, "reach").join(
                _select_best_matches(pairs, max_distance), _NAME_KEY, "left"
            )
        )
        matches = matches.unionByName(fuzzy_results.filter(is_matched).drop("reach"))
        unmatched = unmatched.filter(F.col("reach") >= n_edits).union(
            fuzzy_results.filter(~is_matched).select(*unmatched.columns)
        )
    return matches


def _grams_per_segment(max_distance: int) -> int:
    return max(max_distance, 3)


def _pad_name(max_distance: int) -> Column:
    """Pad ``name`` so that short names have enough grams. A shared suffix does not change the edit distance."""
    return F.concat(
        "name", F.lit(" " * _GRAM_SIZE * (_grams_per_segment(max_distance) + 1))
    )


def _bigram_sketch() -> Column:
    """Build a 64-bit sketch of ``name``. Each bigram flips one bit, so an edit changes at most four bits."""
    flip_bit_sql = "bits ^ shiftleft(1L, hash(substring(name, at, 2)))"
    return F.expr(
        f"aggregate(sequence(1, length(name) + 1), 0L, (bits, at) -> {flip_bit_sql})"
    )


def _build_blocking_keys(
    queries: DataFrame, common_grams: DataFrame, n_edits: int, max_distance: int
) -> DataFrame:
    """Find the start positions of each name's ``rare`` grams and most selective segment (``stretch``).

    ``reach`` is the name's edit threshold: ``n_edits``, or higher if it has enough rare grams.
    """
    padded_name = _pad_name(max_distance)
    start = F.col("start")
    segment_window = (
        Window.partitionBy(*_NAME_KEY)
        .orderBy("start")
        .rowsBetween(0, _grams_per_segment(max_distance) - 1)
    )
    rare_gram_starts = F.sort_array(
        F.collect_list(F.when(F.col("cost").isNull(), start))
    )
    best_segment_start = F.min(
        F.when(start <= F.length("name") + 1, F.struct("stretch_cost", start))
    )["start"]
    return (
        queries.withColumn(
            "start",
            F.explode(
                F.sequence(
                    F.lit(1), F.length(padded_name) - _GRAM_SIZE + 1, F.lit(_GRAM_SIZE)
                )
            ),
        )
        .withColumn("gram", F.substring(padded_name, start, _GRAM_SIZE))
        .withColumn(
            "at", F.explode(F.sequence(start - max_distance, start + max_distance))
        )
        .join(common_grams, _GRAM_KEY, "left")
        .groupBy(*_NAME_KEY, "start")
        .agg(F.log(F.sum("count")).alias("cost"))
        .withColumn("stretch_cost", F.sum("cost").over(segment_window))
        .groupBy(*_NAME_KEY)
        .agg(
            F.slice(rare_gram_starts, 1, max_distance + 1).alias("rare"),
            best_segment_start.alias("stretch"),
        )
        .withColumns(
            {
                "reach": F.greatest(F.size("rare") - 1, F.lit(n_edits)),
                "sketch": _bigram_sketch(),
            }
        )
    )


def _block_by_rare_grams(
    queries: DataFrame, grams: DataFrame, max_distance: int
) -> DataFrame:
    """Pair each name with the candidates that contain one of its rare grams within ``reach`` positions."""
    start, max_offset = F.col("start"), F.col("reach")
    probes = (
        queries.withColumn("start", F.explode("rare"))
        .withColumn("gram", F.substring(_pad_name(max_distance), start, _GRAM_SIZE))
        .withColumn("at", F.explode(F.sequence(start - max_offset, start + max_offset)))
    )
    # Force a sort-merge join: Spark underestimates the size of the exploded grams and would broadcast them.
    return probes.join(grams.hint("merge"), _GRAM_KEY).select(_PAIR_COLUMNS)


def _block_by_segment(
    queries: DataFrame, candidates: DataFrame, n_edits: int, max_distance: int
) -> DataFrame:
    """Pair each name with the candidates of similar length that share a deletion variant of its segment.

    Only the positions that the queries need are indexed.
    """
    width = _GRAM_SIZE * _grams_per_segment(max_distance)
    segment_start = F.col("stretch")
    name_length = F.length("name")
    position_sets = list(combinations(range(1, width + 1), width - n_edits))

    def explode_variants(retained_positions: list[tuple[int, ...]]) -> Column:
        def build_variant(positions: Column) -> Column:
            return F.concat(
                *(F.substring("text", positions[i], 1) for i in range(width - n_edits))
            )

        position_arrays = F.from_json(
            F.lit(json.dumps(retained_positions)), "array<array<int>>"
        )
        return F.explode(F.array_distinct(F.transform(position_arrays, build_variant)))

    queries = queries.withColumn(
        "length", F.explode(F.sequence(name_length - n_edits, name_length + n_edits))
    )
    probe_positions = queries.select(
        "group",
        "length",
        F.explode(F.sequence(segment_start - n_edits, segment_start + n_edits)).alias(
            "at"
        ),
    )
    probes = queries.withColumn(
        "text", F.substring(_pad_name(max_distance), segment_start, width)
    )
    index = (
        candidates.withColumn("length", F.length("other"))
        .join(probe_positions.filter(F.col("at") > 0).distinct(), ["group", "length"])
        .withColumn(
            "text", F.rpad(F.substring("padded", F.col("at"), width), width, " ")
        )
    )
    probes = repartition_across_cores(probes, *_NAME_KEY).withColumn(
        "remnant", explode_variants(position_sets)
    )
    index = repartition_across_cores(index, "group", "other").withColumn(
        "remnant",
        explode_variants(
            [positions for positions in position_sets if positions[0] == 1]
        ),
    )
    return probes.join(index.hint("merge"), ["group", "length", "remnant"]).select(
        _PAIR_COLUMNS
    )


def _select_best_matches(pairs: DataFrame, max_distance: int) -> DataFrame:
    """Return the ``id`` and ``distance`` of each name's closest candidate within ``reach`` edits."""
    passes_sketch_filter = F.bit_count(
        F.col("sketch").bitwiseXOR(F.col("other_sketch"))
    ) <= 4 * F.col("reach")
    scored_pairs = pairs.withColumn(
        "distance",
        F.when(passes_sketch_filter, F.levenshtein("name", "other", max_distance)),
    )
    matches = scored_pairs.filter(F.col("distance").between(0, F.col("reach")))
    best_matches = matches.groupBy(*_NAME_KEY).agg(
        F.min(F.struct("distance", "id")).alias("best")
    )
    return best_matches.select(*_NAME_KEY, "best.*")
