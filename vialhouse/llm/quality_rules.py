"""Text quality rules with statistically certified cutoffs, using only built-in SQL functions.

Each rule computes one metric of low quality. A quarter of the good labelled documents is used to
fit each rule's scale per stratum, and a document's severity is its highest scaled metric. Each
severity level therefore defines one set of cutoffs. The remaining labelled documents form the
holdout set: a level is certified for a stratum if an exact binomial test shows that its false
rejection rate is low enough (Angelopoulos et al., "Learn then test", 2021).

Two corrections control the family-wise error rate. A Bonferroni correction splits alpha across
strata. Within a stratum the levels are nested, so fixed-sequence testing applies.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vialhouse.llm.corpus import clean_quality_labels, read_corpus, text_or_empty
from vialhouse.llm.expressions import bind, count_matches, share
from vialhouse.sources.scratch import frees_scratch, materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WORD = r"[^\x20\x09-\x0D]+"
_WINDOW_WORDS = 8
# A rule's severity unit is the distance from its mean to this quantile on good documents, floored at _MIN_UNIT.
# Standard deviation is unsuitable: most metrics are 0 for most good documents and have a long tail.
_UNIT_QUANTILE = 0.99
_MIN_UNIT = 0.01
_LEVELS = tuple(2 ** (i / 4) for i in range(29))

# DuckDB reference query for the base rule counts. Tests compare it with the Spark job's output.
BASE_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ')
           OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS words
    FROM places QUALIFY place + 7 <= n
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT inside) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS inside FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""


@dataclass(frozen=True)
class RiskConfig:
    """With the given ``confidence``, the cutoffs reject at most ``false_rejection`` of every stratum's good documents.

    The guarantee covers documents that pass the base rules, and assumes the labelled ones are a random sample of them.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self):
        if not (0 < self.false_rejection < 1 and 0.5 < self.confidence < 1):
            raise ValueError(
                "false_rejection must lie between 0 and 1, and confidence between 0.5 and 1"
            )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and verdict, using cutoffs certified per language."""
    return apply_quality_rules(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels")
    )


@frees_scratch
def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: RiskConfig = RiskConfig(),
) -> DataFrame:
    """Return ``doc_id``, the ``BASE_COUNTS``, ``base_failed``, ``kept`` and ``failed_rules`` for each input row.

    The base rules reject texts with too few words (including null or empty texts) or too many words in
    repeated windows. Other texts are kept unless a metric strictly exceeds its certified cutoff.
    A stratum with too few labels to certify a level has no cutoffs. Null is treated as its own stratum.
    Texts are not truncated. Duplicate rows each get a verdict but count once in the holdout set. Null or
    conflicting labels and extra columns are ignored, and empty input returns no rows.
    """
    metrics_df = materialize(compute_text_metrics(docs, stratum))
    certified_df = certify_cutoffs(metrics_df, labels, risk)
    cutoffs_df = materialize(
        certified_df.select(F.col("stratum").alias("certified"), "cutoffs")
    )
    joined_df = metrics_df.join(
        cutoffs_df, F.col("stratum").eqNullSafe(F.col("certified")), "left"
    )
    violations = (
        F.when(value > F.col("cutoffs")[rule], rule)
        for rule, value in _rule_metrics().items()
    )
    joined_df = joined_df.withColumn(
        "failed_rules", F.array_compact(F.array(*violations))
    )
    passes_rules = ~F.col("base_failed") & (F.size("failed_rules") == 0)
    return joined_df.select(
        "doc_id",
        *BASE_COUNTS,
        "base_failed",
        passes_rules.alias("kept"),
        "failed_rules",
    )


def compute_text_metrics(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return ``doc_id``, ``stratum``, the counts used by all rules, and ``base_failed``. Requires no shuffle."""
    text = text_or_empty()

    def compute_word_stats(words: Column) -> Column:
        consecutive_repeats = F.filter(
            words, lambda word, i: word == F.get(words, i - 1)
        )
        return F.struct(
            F.size(words).alias("n_words"),
            F.length(F.concat_ws("", words)).alias("word_chars"),
            F.when(F.size(words) > _WINDOW_WORDS, _count_repeated_words(words))
            .otherwise(0)
            .alias("n_repeat_words"),
            F.size(consecutive_repeats).alias("n_stutters"),
        )

    def compute_line_stats(lines: Column) -> Column:
        n_duplicates = F.size(lines) - F.size(F.array_distinct(lines))
        return F.struct(
            F.size(lines).alias("n_lines"), n_duplicates.alias("n_dup_lines")
        )

    counts_df = docs.select(
        "doc_id",
        F.col(stratum).cast("string").alias("stratum"),
        bind(F.regexp_extract_all(text, F.lit(_WORD), 0), compute_word_stats).alias(
            "words"
        ),
        bind(
            F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD)),
            compute_line_stats,
        ).alias("lines"),
        count_matches(text, "[#*$%&|<>]").alias("n_symbols"),
        count_matches(text, r"\p{Lu}").alias("n_capitals"),
        count_matches(text, r"[^\p{L}\s]").alias("n_non_letters"),
    ).select(
        "doc_id",
        "stratum",
        "words.*",
        "lines.*",
        "n_symbols",
        "n_capitals",
        "n_non_letters",
    )
    counts_df = counts_df.withColumns(
        {name: F.col(name).cast("bigint") for name in counts_df.columns[2:]}
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return counts_df.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


@frees_scratch
def certify_cutoffs(
    measured: DataFrame, labels: DataFrame, risk: RiskConfig = RiskConfig()
) -> DataFrame:
    """Return the per-rule ``cutoffs`` and holdout statistics for each stratum that has a certified level.

    Selects the certified level with the fewest holdout misclassifications, taking the middle level on
    ties. ``risk_bound`` is the exact upper confidence bound on its false rejection rate.
    """
    rules = _rule_metrics()
    deduped_df = (
        measured.filter(~F.col("base_failed"))
        .join(clean_quality_labels(labels), "doc_id")
        .distinct()
    )
    labelled_df = materialize(
        deduped_df.select(
            "doc_id",
            "stratum",
            "quality",
            *(v.alias(rule) for rule, v in rules.items()),
        )
    )
    is_good = F.col("quality") == 1
    is_train = is_good & (F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0)

    def compute_cutoff(rule: str) -> Column:
        return (F.col(f"{rule}.mean") + F.col("level") * F.col(f"{rule}.unit")).alias(
            rule
        )

    def fit_scale(rule: str) -> Column:
        unit = F.greatest(
            F.percentile_approx(rule, _UNIT_QUANTILE) - F.avg(rule), F.lit(_MIN_UNIT)
        )
        return F.struct(
            F.round(F.avg(rule), 6).alias("mean"), F.round(unit, 6).alias("unit")
        ).alias(rule)

    scales_df = (
        labelled_df.filter(is_train)
        .groupBy(F.col("stratum").alias("scaled"))
        .agg(*map(fit_scale, rules))
    )
    levels_df = scales_df.withColumn("level", F.explode(F.lit(list(_LEVELS))))
    levels_df = materialize(
        levels_df.select(
            "scaled", "level", F.struct(*map(compute_cutoff, rules)).alias("cutoffs")
        )
    )
    log_alpha = math.log(
        (1 - risk.confidence) / max(levels_df.count() // len(_LEVELS), 1)
    )

    is_rejected = F.array_contains(
        F.array(*(F.col(rule) > F.col("cutoffs")[rule] for rule in rules)), True
    )
    holdout_stats_df = (
        labelled_df.filter(~is_train)
        .join(levels_df, F.col("stratum").eqNullSafe(F.col("scaled")))
        .groupBy("stratum", "level", "cutoffs")
        .agg(
            F.count_if(is_good).alias("n_good"),
            F.count_if(is_good & is_rejected).alias("n_good_rejected"),
            F.count_if(~is_good & ~is_rejected).alias("n_bad_kept"),
        )
    )
    n_rejected = F.col("n_good_rejected")
    n_trials = F.col("n_good")
    max_rate = F.lit(risk.false_rejection)
    log_p_value = F.when(
        n_rejected < max_rate * n_trials,
        log_binomial_cdf(n_rejected, n_trials, max_rate),
    )
    level_stats = F.struct(
        (n_rejected + F.col("n_bad_kept")).alias("n_misjudged"),
        *holdout_stats_df.columns[1:],
    )
    passed_df = holdout_stats_df.filter(log_p_value <= log_alpha)
    certified_df = passed_df.groupBy("stratum").agg(
        F.sort_array(F.collect_list(level_stats)).alias("all")
    )
    best_levels = F.filter(
        "all", lambda stats: stats["n_misjudged"] == F.col("all")[0]["n_misjudged"]
    )
    median_level = F.get(best_levels, F.shiftright(F.size(best_levels), 1))
    selected_df = certified_df.select("stratum", median_level.alias("chosen")).select(
        "stratum", "chosen.*"
    )
    return selected_df.withColumn(
        "risk_bound", binomial_upper_bound(n_rejected, n_trials, log_alpha)
    )


def log_binomial_cdf(successes: Column, trials: Column, rate: Column) -> Column:
    """Return the exact binomial log-probability of at most ``successes``. ``rate`` must be strictly between 0 and 1."""

    def make_state(term: Column, total: Column) -> Column:
        return F.struct(term.alias("term"), total.alias("total"))

    def add_term(acc: Column, k: Column) -> Column:
        total = F.greatest(acc["total"], acc["term"]) + F.log1p(
            F.exp(-F.abs(acc["total"] - acc["term"]))
        )
        return make_state(
            acc["term"] + F.log((trials - k) / (k + 1) * rate / (1 - rate)), total
        )

    initial_state = make_state(trials * F.log1p(-rate), F.lit(-math.inf))
    return F.aggregate(
        F.sequence(F.lit(0), successes),
        initial_state,
        add_term,
        lambda acc: acc["total"],
    )


def binomial_upper_bound(successes: Column, trials: Column, log_alpha: float) -> Column:
    """Compute the Clopper-Pearson upper bound by bisection: the rate at which the log CDF equals ``log_alpha``."""

    def tighten_bound(bound: Column, step: Column) -> Column:
        return F.when(
            log_binomial_cdf(successes, trials, bound - step) <= log_alpha, bound - step
        ).otherwise(bound)

    return F.aggregate(
        F.lit([0.5**power for power in range(1, 31)]), F.lit(1.0), tighten_bound
    )


def _rule_metrics() -> dict[str, Column]:
    """Return each rule's metric, derived from the ``compute_text_metrics`` columns. Higher values are worse."""
    n_words = F.col("n_words")
    n_chars = F.col("word_chars")
    log_word_length = F.log1p(share(n_chars, n_words))
    return {
        "symbols": share(F.col("n_symbols"), n_chars),
        "capitals": share(F.col("n_capitals"), n_chars),
        "non_letters": share(F.col("n_non_letters"), n_chars),
        "duplicate_lines": share(F.col("n_dup_lines"), F.col("n_lines")),
        "repeated_windows": share(F.col("n_repeat_words"), n_words),
        "stutters": share(F.col("n_stutters"), n_words),
        "long_words": log_word_length,
        "short_words": -log_word_length,
    }


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram window that occurs more than once. Windows are compared by 64-bit hash."""

    def extend_ngrams(hashes: Column, offset: int) -> Column:
        count = F.size(hashes) - offset
        return F.zip_with(
            F.slice(hashes, 1, count),
            F.slice(hashes, offset + 1, count),
            lambda a, b: F.xxhash64(a, b),
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                F.get(sorted_ngrams, i - 1)["hash"], F.get(sorted_ngrams, i + 1)["hash"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(_WINDOW_WORDS)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_from_hashes(hashes: Column) -> Column:
        sorted_ngrams = F.sort_array(
            F.transform(
                hashes, lambda value, i: F.struct(value.alias("hash"), i.alias("start"))
            )
        )
        all_unique = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_unique, 0).otherwise(
            bind(bind(sorted_ngrams, find_duplicate_starts), count_covered_words)
        )

    fourgrams = bind(extend_ngrams(words, 1), lambda bigrams: extend_ngrams(bigrams, 2))
    return bind(
        bind(fourgrams, lambda hashes: extend_ngrams(hashes, 4)), count_from_hashes
    )
