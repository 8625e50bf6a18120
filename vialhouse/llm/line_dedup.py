"""Deduplicate runs of lines across and within documents, keeping the first occurrence.

Lines are encoded as integer ids, and a suffix array over those sequences gives the longest previously
seen run starting at each line. Lines that occur only once cannot be part of a duplicate and are
excluded from the array. Document text is shuffled only once, when the deletions are joined back.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vialhouse.llm.corpus import (
    unnest_input_row,
    doc_order_key,
    nest_input_row,
    read_corpus,
    text_or_empty,
)
from vialhouse.llm.expressions import bind
from vialhouse.llm.suffix_array import (
    POSITION_KEY,
    SEQUENCE_KEY,
    build_suffix_array,
    find_longest_previous_factors,
)
from vialhouse.operators.rows import with_column_evaluated_once
from vialhouse.sources.scratch import frees_scratch, materialize


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with duplicate runs of lines removed."""
    deduplicated_df = delete_repeated_runs(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated_df.select(
        "doc_id", "text", "n_chars", "n_deleted_lines", "deleted_runs"
    )


@frees_scratch
def delete_repeated_runs(
    docs: DataFrame, min_chars: int = 1, min_lines: int = 1
) -> DataFrame:
    """Delete each run of at least ``min_lines`` lines and ``min_chars`` characters that has an earlier occurrence.

    Blank lines count as zero characters, so the defaults remove every duplicate run, however short,
    unless it is entirely blank, such as the break between two unique paragraphs.

    An earlier occurrence starts in a document with a lower ``doc_id`` or on an earlier line of the same
    one, so the first occurrence of every line is kept. Lines are split on LF and must match exactly.
    Every row is returned with its updated ``text`` and ``n_chars``, ``n_deleted_lines``, and the maximal
    ``deleted_runs``, each a zero-based ``first_line`` and ``n_lines``. Other columns are preserved;
    existing columns with the output names are overwritten.

    Null and fully duplicated texts become empty. Texts and runs may have any length. Null ids sort
    last, and ties on id are broken by a hash of the text. Rows with the same id and text are treated
    as one document and get the same result. Empty input returns no rows.
    """
    df = nest_input_row(docs, doc=doc_order_key(), variant=F.xxhash64(text_or_empty()))
    text = text_or_empty("row.text")
    runs_df = _find_maximal_runs(
        _encode_repeated_lines(df.select(*SEQUENCE_KEY, text.alias("text")))
    ).filter(F.col("matched") >= min_lines)
    run = F.struct(F.col("pos").alias("first_line"), F.col("matched").alias("n_lines"))
    runs_df = materialize(
        runs_df.groupBy(*SEQUENCE_KEY).agg(
            F.sort_array(F.collect_list(run)).alias("runs")
        )
    )

    dedup_result = bind(
        F.split(text, "\n"), lambda lines: _remove_runs(lines, F.col("runs"), min_chars)
    )
    df = df.join(runs_df, list(SEQUENCE_KEY), "left")
    df = with_column_evaluated_once(
        df, "edit", F.when(F.col("runs").isNotNull(), dedup_result)
    )
    df = df.withColumn("text", F.coalesce("edit.text", text))
    return unnest_input_row(
        df,
        text=F.col("text"),
        n_chars=F.length("text").cast("bigint"),
        n_deleted_lines=F.coalesce("edit.n_deleted", F.lit(0)).cast("bigint"),
        deleted_runs=F.coalesce("edit.runs", F.array()),
    )


def _encode_repeated_lines(texts_df: DataFrame) -> DataFrame:
    """Return the position and ``symbol`` of each line that occurs more than once, comparing lines by 128-bit hash."""
    lines_df = texts_df.select(
        *SEQUENCE_KEY, F.posexplode(F.split("text", "\n")).alias("pos", "line")
    )
    hash_low = F.xxhash64("line")
    hash_high = F.xxhash64(F.lit(1), "line")
    lines_df = materialize(
        lines_df.select(*POSITION_KEY, hash_low.alias("low"), hash_high.alias("high"))
    )
    duplicate_hashes_df = (
        lines_df.groupBy("low", "high").count().filter(F.col("count") > 1)
    )
    # Assign ids in hash order. With first-seen ids, suffixes would sort in corpus order and few would resolve within their block.
    sorted_hashes_df = duplicate_hashes_df.orderBy("low", "high")
    symbols_df = materialize(
        sorted_hashes_df.select(
            "low", "high", F.monotonically_increasing_id().alias("symbol")
        )
    )
    return (
        lines_df.join(symbols_df, ["low", "high"])
        .select(*POSITION_KEY, "symbol")
        .distinct()
    )


def _find_maximal_runs(symbols_df: DataFrame) -> DataFrame:
    """Return duplicate runs, excluding those that are a suffix of a run starting on the previous line."""
    matches_df = find_longest_previous_factors(build_suffix_array(symbols_df)).filter(
        F.col("matched") > 0
    )
    end = F.col("pos") + F.col("matched")
    previous_end = F.lag(end, 1, 0).over(
        Window.partitionBy(*SEQUENCE_KEY).orderBy("pos")
    )
    return matches_df.withColumn("is_maximal", end > previous_end).filter("is_maximal")


def _remove_runs(lines: Column, runs: Column, min_chars: int) -> Column:
    """Remove runs of at least ``min_chars``, returning the new ``text``, line count ``n_deleted`` and removed ``runs``."""

    def get_line_indices(run: Column) -> Column:
        return F.sequence(run["first_line"], run["first_line"] + run["n_lines"] - 1)

    def count_chars(line: Column) -> Column:
        return F.when(line.rlike(r"\S"), F.length(line)).otherwise(0)

    def meets_min_chars(run: Column) -> Column:
        return (
            F.aggregate(
                get_line_indices(run),
                F.lit(0),
                lambda acc, i: acc + count_chars(lines[i]),
            )
            >= min_chars
        )

    def apply_deletions(runs_to_delete: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1),
            F.flatten(F.transform(runs_to_delete, get_line_indices)),
        )
        return bind(
            retained_indices,
            lambda indices: F.struct(
                F.concat_ws("\n", F.transform(indices, lambda i: lines[i])).alias(
                    "text"
                ),
                (F.size(lines) - F.size(indices)).alias("n_deleted"),
                runs_to_delete.alias("runs"),
            ),
        )

    return bind(F.filter(runs, meets_min_chars), apply_deletions)
