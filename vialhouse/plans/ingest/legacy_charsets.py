"""Charset detection for non-UTF-8 files without a byte-order mark (BOM).

Each distinct word with a non-ASCII byte is decoded once under every candidate charset. Decodings are
scored by character frequency and penalized for implausible character sequences. Frequencies are
learnt from files with an unambiguous charset, so detection adapts to the publishers' languages.
Each file is assigned the charset under which its words are jointly most likely. Invalid bytes
penalize a charset without excluding it, so corrupt files can be recognized as corrupt.
"""

import codecs
import math
import re
from collections import Counter
from collections.abc import Sequence
from itertools import filterfalse

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vialhouse.functions import charsets
from vialhouse.operators.rows import (
    repartition_across_cores,
    with_column_evaluated_once,
)
from vialhouse.sources.inputs import read_files
from vialhouse.sources.scratch import frees_scratch, materialize

# Python codec names of the charsets to try. Ties go to the earlier entry.
CANDIDATE_CHARSETS = (
    "windows-1252",
    "ISO-8859-15",
    "macintosh",
    "IBM850",
    "windows-1250",
    "ISO-8859-2",
    "windows-1251",
    "KOI8-R",
    "IBM866",
    "ISO-8859-5",
    "windows-1253",
    "windows-1254",
    "windows-1255",
    "windows-1256",
    "windows-1257",
    "TIS-620",
    "Shift_JIS",
    "EUC-JP",
    "GBK",
    "Big5",
    "EUC-KR",
)

# Prior odds of the first candidate relative to each of the others.
_FIRST_CANDIDATE_ODDS = 20

# Substituted for invalid bytes during decoding.
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"

# Priors by character class, covering characters unseen in files of known charset. The first match applies.
_PRIOR_PROBABILITIES = (
    (r"\p{ASCII}", 0.03),
    (_REPLACEMENT_CHAR, 0.002),
    (r"[\p{IsHan}\p{IsHangul}]", 0.0002),
    (r"[\p{Ll}\p{IsHiragana}\p{InKatakana}]", 0.01),
    (r"[\p{L}\p{M}]", 0.003),
    (r"[\p{P}\p{Sc}\p{Z}]", 0.001),
    (r"[\p{S}\p{N}]", 0.0002),
    (r"(?s).", 1e-7),
)
_SCRIPTS = (
    "Cyrillic",
    "Greek",
    "Hebrew",
    "Arabic",
    "Thai",
    "Hiragana",
    "Katakana",
    "Han",
    "Hangul",
)

# Mojibake patterns: uppercase after lowercase, Latin adjacent to another script, a symbol between
# letters, or a run of accented letters. A match only counts if at least one of its first two
# characters is non-ASCII.
_ANOMALY_PATTERNS = (
    r"\p{Ll}\p{Lu}",
    r"\p{IsLatin}[\p{L}&&\P{IsLatin}]",
    r"[\p{L}&&\P{IsLatin}]\p{IsLatin}",
    r"\p{IsLatin}[^\p{L}\p{M}\p{ASCII}’]\p{IsLatin}",
    r"[\p{IsLatin}&&\P{ASCII}]{3}",
)
_ANOMALY_PROBABILITY = 0.02

# Bytes below 0x40 are digits, whitespace and symbols in every candidate, never part of a multibyte character.
_SEPARATORS_TO_SPACES = bytes.maketrans(bytes(range(0x40)), b" " * 0x40)
# Large files are tokenized in chunks that end on a word boundary.
_CHUNK_REGEX = re.compile(rb"(?s).{1,65536}[^ ]*")


def charset_guess_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most likely charset of each landed file without a BOM."""
    return guess_charsets(read_files(spark, data_dir))


@frees_scratch
def guess_charsets(
    files: DataFrame, candidates: Sequence[str] = CANDIDATE_CHARSETS
) -> DataFrame:
    """Return the ``charset``, ``confidence`` and distinct non-ASCII word count ``n_words`` per file without a BOM.

    ``guessed`` is true unless the file is valid UTF-8; UTF-16 is detected from its zero bytes.
    Confidence is the probability that the decoded text is correct, summed over charsets that decode
    the file identically. ``n_invalid`` counts the bytes that are invalid in the chosen charset.
    """
    content = F.col("content")
    files = with_column_evaluated_once(
        files.where(content.isNotNull()),
        "certain",
        _detect_unambiguous_charset(content),
    )
    has_bom = charsets.detect_bom_charset(content).isNotNull()
    is_unknown = F.col("certain").isNull()
    text = F.when(is_unknown, content).when(
        has_bom | (F.col("certain") == charsets.UTF_8),
        charsets.decode_text(content).cast("binary"),
    )
    words = count_words(text).alias("words")
    word = F.when(is_unknown, charsets.as_latin_1(F.col("bytes"))).otherwise(
        F.col("bytes").cast("string")
    )
    is_guessed = (~F.is_valid_utf8(content.cast("string"))).alias("guessed")
    file_columns = ["file_id", "marked", "guessed", "certain"]
    word_counts = files.select(
        "file_id", has_bom.alias("marked"), is_guessed, "certain", words
    )
    word_counts = word_counts.select(
        *file_columns, F.explode_outer("words").alias("bytes", "count")
    )
    word_counts = materialize(
        word_counts.groupBy(*file_columns, word.alias("word")).agg(
            F.sum("count").alias("count")
        )
    )

    occurrences = word_counts.where(F.col("word").isNotNull())
    ambiguous_words = occurrences.where(F.col("certain").isNull())
    frequencies = _compute_character_frequencies(
        occurrences.where(F.col("certain").isNotNull()).select("word").distinct()
    )
    vocabulary = repartition_across_cores(
        ambiguous_words.select("word").distinct(), F.xxhash64("word")
    )
    scores = materialize(_score_words(vocabulary, frequencies, candidates))
    guessed = _select_best_charset(
        ambiguous_words.join(scores, "word", "left"), candidates
    )
    unambiguous = word_counts.where(F.col("certain").isNotNull() & ~F.col("marked"))
    unambiguous = unambiguous.groupBy(file_columns).agg(F.count("word").alias("n"))
    return guessed.union(
        unambiguous.select("file_id", "certain", F.lit(1.0), "n", F.lit(0), "guessed")
    )


def transcode_known_charsets(files: DataFrame, known_charsets: DataFrame) -> DataFrame:
    """Transcode files to UTF-8 using their guessed or publisher-declared ``charset`` in ``known_charsets``.

    The result is valid input for any job that reads landed files. An undecodable file keeps its bytes,
    prefixed with a UTF-8 BOM, so downstream jobs reject it instead of falling back to another charset.
    """

    @F.pandas_udf("binary")
    def transcode_udf(contents: pd.Series, charset_names: pd.Series) -> pd.Series:
        def convert(content: bytes | None, charset: str | None) -> bytes | None:
            try:
                return (
                    content.decode(charset).encode() if content and charset else content
                )
            except UnicodeDecodeError:
                return codecs.BOM_UTF8 + content

        return pd.Series(map(convert, contents, charset_names), dtype=object)

    joined = files.join(known_charsets.select("file_id", "charset"), "file_id", "left")
    return joined.withColumn("content", transcode_udf("content", "charset")).select(
        *files.columns
    )


def count_words(content: Column) -> Column:
    """Map each word with a non-ASCII byte to its count, to avoid exploding one row per occurrence."""

    @F.arrow_udf("map<binary, bigint>")
    def count_words_udf(contents: pa.Array) -> pa.Array:
        def count(text: bytes) -> list[tuple[bytes, int]]:
            word_counts = Counter()
            for chunk in _CHUNK_REGEX.finditer(text.translate(_SEPARATORS_TO_SPACES)):
                word_counts.update(filterfalse(bytes.isascii, chunk[0].split()))
            return list(word_counts.items())

        return pa.array(
            [count(text.as_py() or b"") for text in contents],
            pa.map_(pa.binary(), pa.int64()),
        )

    return count_words_udf(content)


def _detect_unambiguous_charset(content: Column) -> Column:
    """Return the charset if the bytes identify it unambiguously, otherwise null."""
    detections = [charsets.detect_bom_charset(content)]
    has_zero_byte = F.contains(content, F.lit(b"\0"))
    for charset in (charsets.UTF_16LE, charsets.UTF_16BE):
        ascii_only = F.regexp_replace(
            charsets.decode_utf_16(content, charset), r"[^\t\r\n -~]+", ""
        )
        detections.append(
            F.when(
                has_zero_byte & (F.length(ascii_only) * 10 > F.length(content)), charset
            )
        )
    return F.coalesce(
        *detections, F.when(F.is_valid_utf8(content.cast("string")), charsets.UTF_8)
    )


def _explode_characters(word_column: str) -> Column:
    return F.explode_outer(F.regexp_extract_all(word_column, F.lit("(?s)."), 0)).alias(
        "character"
    )


def _compute_character_frequencies(words: DataFrame) -> DataFrame:
    """Compute non-ASCII character frequencies, normalized per script so rare languages are not underweighted."""
    character = F.col("character")
    script = F.coalesce(
        *(F.when(character.rlike(rf"\p{{Is{name}}}"), name) for name in _SCRIPTS),
        F.lit("Latin"),
    )
    is_valid_non_ascii = character.rlike(r"\P{ASCII}") & (
        character != _REPLACEMENT_CHAR
    )
    counts = (
        words.select(_explode_characters("word"))
        .where(is_valid_non_ascii)
        .groupBy("character")
        .count()
    )
    smoothed_total = F.sum("count").over(Window.partitionBy(script)) + 20
    return counts.select("character", (F.col("count") / smoothed_total).alias("share"))


def _score_words(
    words: DataFrame, frequencies: DataFrame, candidates: Sequence[str]
) -> DataFrame:
    """Return each word's log-likelihood ``scores`` and ``invalid`` byte counts, as arrays in candidate order."""

    @F.pandas_udf("array<string>")
    def decode_words_udf(batch: pd.Series) -> pd.Series:
        return batch.map(
            lambda word: [
                word.encode("latin-1").decode(charset, "replace")
                for charset in candidates
            ]
        )

    def sum_by_candidate(value: Column) -> Column:
        return F.array(
            *(
                F.sum(F.when(F.col("candidate") == index, value))
                for index in range(len(candidates))
            )
        )

    n_anomalies = F.regexp_count(
        "reading", F.lit(rf"(?=.?\P{{ASCII}})(?={'|'.join(_ANOMALY_PATTERNS)})")
    )
    prior = F.coalesce(
        *(
            F.when(F.col("character").rlike(pattern), probability)
            for pattern, probability in _PRIOR_PROBABILITIES
        )
    )
    probability = (F.coalesce("share", F.lit(0.0)) + prior) / 2
    return (
        words.select(
            "word", F.posexplode(decode_words_udf("word")).alias("candidate", "reading")
        )
        .withColumn(
            "penalty",
            n_anomalies * math.log(_ANOMALY_PROBABILITY) / F.length("reading"),
        )
        .select("word", "candidate", "penalty", _explode_characters("reading"))
        # Safe to broadcast: there is at most one row per Unicode character.
        .join(F.broadcast(frequencies), "character", "left")
        .withColumn("score", F.log(probability) + F.col("penalty"))
        .withColumn("invalid", (F.col("character") == _REPLACEMENT_CHAR).cast("int"))
        .groupBy("word")
        .agg(
            sum_by_candidate(F.col("score")).alias("scores"),
            sum_by_candidate(F.col("invalid")).alias("invalid"),
        )
    )


def _select_best_charset(
    scored_words: DataFrame, candidates: Sequence[str]
) -> DataFrame:
    """Select each file's most likely charset, summing scores per distinct word and invalid bytes per occurrence."""
    scores = F.col("scores")
    best_index = F.col("best")
    log_priors = F.lit(
        [math.log(_FIRST_CANDIDATE_ODDS)] + [0.0] * (len(candidates) - 1)
    )
    total_scores = F.array(*(F.sum(scores[index]) for index in range(len(candidates))))
    invalid_counts = F.array(
        *(
            F.sum(F.col("invalid")[index] * F.col("count"))
            for index in range(len(candidates))
        )
    )
    files = (
        scored_words.groupBy("file_id")
        .agg(
            total_scores.alias("scores"),
            invalid_counts.alias("invalid"),
            F.count("*").alias("n_words"),
        )
        .withColumn(
            "odds",
            F.zip_with(scores, log_priors, lambda score, log_prior: score + log_prior),
        )
        .withColumn(
            "best", F.array_position("odds", F.array_max("odds")).cast("int") - 1
        )
    )

    def sum_relative_odds(log_odds: Column) -> Column:
        return F.aggregate(
            log_odds,
            F.lit(0.0),
            lambda acc, value: acc + F.exp(value - F.get("odds", best_index)),
        )

    tied_log_odds = F.filter(
        "odds",
        lambda _, index: F.abs(F.get(scores, index) - F.get(scores, best_index)) < 1e-6,
    )
    return files.select(
        "file_id",
        F.get(F.lit(list(candidates)), best_index).alias("charset"),
        (sum_relative_odds(tied_log_odds) / sum_relative_odds(F.col("odds"))).alias(
            "confidence"
        ),
        "n_words",
        F.get("invalid", best_index).alias("n_invalid"),
        F.lit(True).alias("guessed"),
    )
