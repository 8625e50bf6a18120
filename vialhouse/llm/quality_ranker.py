"""A document quality classifier trained on pairwise preferences.

In the Bradley-Terry model a document's strength is linear in its text features, and the probability
that one document is preferred to another is the logistic function of their difference in strength.
The weights minimise that logistic loss. Documents below a quantile of all strengths are rejected.
"""

import math
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vialhouse.llm.corpus import clean_quality_labels, read_corpus, text_or_empty
from vialhouse.llm.sampling import hash_sample
from vialhouse.sources.inputs import ensure_min_parallelism
from vialhouse.sources.scratch import frees_scratch, materialize

# The score of a document whose strength equals the cutoff.
PASS_SCORE = 0.7

_CHARACTER_KINDS = (
    "letter",
    "upper",
    "digit",
    "space",
    "newline",
    "stop",
    "exclamation",
    "symbol",
)
FEATURES = (
    *_CHARACTER_KINDS,
    "stutters",
    "repeated_words",
    "repeated_triples",
    "repeated_lines",
    "brevity",
    "word_length",
)
# Count repeated words within segments of this size, because any long text repeats most of its words.
_SEGMENT_WORDS = 100

# Resolution and range of the strength histogram, which has at most 32,769 bins.
_BINS_PER_UNIT = 256
_STRENGTH_LIMIT = 64


@dataclass(frozen=True)
class QualityModel:
    """Feature weights and a strength ``cutoff`` at the ``reject_share`` quantile of the corpus."""

    weights: Sequence[float]
    bias: float
    cutoff: float = -1.0
    reject_share: float = 0.0

    def strength(self, features: Column) -> Column:
        terms = F.zip_with(
            features, F.lit(list(self.weights)), lambda value, weight: value * weight
        )
        return F.aggregate(terms, F.lit(self.bias), lambda acc, term: acc + term)

    def score(self, features: Column) -> Column:
        """Return the win probability against a baseline, set so that a document at the cutoff scores ``PASS_SCORE``."""
        odds_against = (
            (1 - PASS_SCORE) / PASS_SCORE * F.exp(self.cutoff - self.strength(features))
        )
        return 1 / (1 + odds_against)


@frees_scratch
def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every document's quality ``score`` with a model trained without the 25% ``held_out`` split's labels."""
    features = compute_document_features(
        ensure_min_parallelism(read_corpus(spark, data_dir), "doc_id")
    )
    model = fit_to_labels(
        features, read_corpus(spark, data_dir, "labels").filter(~is_held_out())
    )
    scored = features.select(
        "doc_id",
        is_held_out().alias("held_out"),
        model.score(F.col("features")).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= PASS_SCORE).cast("int"))


@frees_scratch
def drop_low_quality(
    docs: DataFrame, labels: DataFrame, reject_share: float | None = None
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``quality``) and keep the rows that pass, with all their columns.

    The score depends only on the full text, with null treated as empty, so duplicate rows and identical
    texts are kept or dropped together, with or without an id. Training needs both a positive and a
    negative example; otherwise every row is kept.
    """
    model = fit_to_labels(compute_document_features(docs), labels, reject_share)
    return docs.filter(model.score(text_features(text_or_empty())) >= PASS_SCORE)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% split whose labels are held out for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def compute_document_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``features`` for every row, materialized to avoid recomputation."""
    return materialize(
        docs.select("doc_id", text_features(text_or_empty()).alias("features"))
    )


def fit_to_labels(
    features: DataFrame, labels: DataFrame, reject_share: float | None = None
) -> QualityModel:
    """Fit a ranker on preferences from binary labels, calibrated to reject the bottom ``reject_share`` of the corpus.

    By default, use the fraction that misclassifies the fewest labelled documents.
    """
    labelled = materialize(
        features.join(clean_quality_labels(labels), "doc_id", "left")
    )
    model = fit_ranker(features, preferences_from_labels(labelled))
    return (
        calibrate_cutoff(model, labelled, reject_share) if any(model.weights) else model
    )


def preferences_from_labels(labels: DataFrame, num_draws: int = 8) -> DataFrame:
    """Sample pairs of a positive ``winner`` and a negative ``loser``, about ``num_draws`` per minority-class document.

    Each draw hashes the documents into buckets, and each bucket yields at most one pair.
    """
    is_positive = F.col("quality") == 1
    is_negative = F.col("quality") == 0
    num_buckets = max(
        min(labels.agg(F.count_if(is_positive), F.count_if(is_negative)).first()), 1
    )
    replicated = labels.filter(is_positive | is_negative).withColumn(
        "draw", F.explode(F.sequence(F.lit(1), F.lit(num_draws)))
    )
    sample_hash = F.xxhash64("doc_id", "draw")
    pairs = replicated.groupBy("draw", F.pmod(sample_hash, F.lit(num_buckets))).agg(
        F.min_by("doc_id", F.when(is_positive, sample_hash)).alias("winner"),
        F.min_by("doc_id", F.when(is_negative, sample_hash)).alias("loser"),
    )
    return pairs.select("winner", "loser").dropna()


def fit_ranker(
    features: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 50_000,
    l2_penalty: float = 1e-3,
) -> QualityModel:
    """Fit the weights with Newton's method on a hash-based sample of at most ``max_pairs`` preferences.

    ``preferences`` has the id columns ``winner`` and ``loser``. Pairs that reference an unknown id are ignored.
    """
    features_by_id = features.groupBy("doc_id").agg(F.min("features"))
    sample = hash_sample(
        preferences.select("winner", "loser"), F.xxhash64("winner", "loser"), max_pairs
    )
    pairs = (
        sample.join(features_by_id.toDF("winner", "won"), "winner")
        .join(features_by_id.toDF("loser", "lost"), "loser")
        .toArrow()
    )
    if not pairs.num_rows:
        return QualityModel([0.0] * len(FEATURES), 0.0)
    pairs = pairs.sort_by([("winner", "ascending"), ("loser", "ascending")])
    winner_features, loser_features = (
        np.stack(pairs[column].to_numpy()).astype(float) for column in ("won", "lost")
    )
    scale = np.sqrt(np.mean((winner_features - loser_features) ** 2, axis=0)) + 0.02
    differences = (winner_features - loser_features) / scale
    weights = np.zeros(len(FEATURES))
    for _ in range(50):
        error_probs = 0.5 - 0.5 * np.tanh(differences @ weights / 2)
        gradient = l2_penalty * weights - error_probs @ differences / len(error_probs)
        hessian = (differences.T * error_probs * (1 - error_probs)) @ differences / len(
            error_probs
        ) + l2_penalty * np.eye(len(weights))
        weights -= np.linalg.solve(hessian, gradient)
        if np.abs(gradient).max() < 1e-9:
            break
    weights /= scale
    return QualityModel(
        weights.tolist(),
        float(-np.mean((winner_features + loser_features) @ weights) / 2),
    )


def calibrate_cutoff(
    model: QualityModel, labelled: DataFrame, reject_share: float | None = None
) -> QualityModel:
    """Set the cutoff at a quantile of the strengths of all rows, which have ``features`` and a nullable ``quality``.

    Documents tied at the quantile (in the same histogram bin) all pass.
    """
    strength = model.strength(F.col("features"))
    clipped_strength = F.least(
        F.greatest(strength, F.lit(-_STRENGTH_LIMIT)), F.lit(_STRENGTH_LIMIT)
    )
    histogram = labelled.groupBy(F.floor(clipped_strength * _BINS_PER_UNIT)).agg(
        F.count("*"),
        F.count_if(F.col("quality") == 1),
        F.count_if(F.col("quality") == 0),
    )
    bins, counts, positives, negatives = (
        np.array(sorted(histogram.collect()), np.int64).reshape(-1, 4).T
    )
    cdf = np.cumsum(counts) / max(counts.sum(), 1)
    if reject_share is None and len(bins):
        error_deltas = np.cumsum(positives - negatives)
        gaps = np.diff(bins, append=bins[-1])
        reject_share = (
            cdf[np.lexsort((-gaps, error_deltas))[0]] if error_deltas.min() < 0 else 0.0
        )
    num_rejected_bins = int(np.searchsorted(cdf, reject_share or 0.0, side="right"))
    if not num_rejected_bins:
        return QualityModel(model.weights, model.bias, -math.inf, 0.0)
    lower_edge = bins[num_rejected_bins - 1] + 1
    upper_edge = bins[min(num_rejected_bins, len(bins) - 1)]
    cutoff = (lower_edge + max(lower_edge, upper_edge)) / 2 / _BINS_PER_UNIT
    return QualityModel(
        model.weights, model.bias, float(cutoff), float(cdf[num_rejected_bins - 1])
    )


def text_features(text: Column) -> Column:
    """Compute the ``FEATURES`` of the full text as an array column."""
    kind_lookup = np.array(
        [
            _CHARACTER_KINDS.index(_classify_character(chr(code_point)))
            for code_point in range(0x10000)
        ],
        np.uint8,
    )

    @F.arrow_udf("array<float>")
    def extract_features_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_features(text.as_py(), kind_lookup) for text in texts],
            pa.list_(pa.float32()),
        )

    return extract_features_udf(text)


def _extract_features(text: str, kind_lookup: np.ndarray) -> np.ndarray:
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    char_ratios = np.bincount(
        kind_lookup.take(code_points, mode="clip"), minlength=len(_CHARACTER_KINDS)
    ) / max(len(text), 1)
    words = text.split()
    segments = [
        words[i : i + _SEGMENT_WORDS] for i in range(0, len(words), _SEGMENT_WORDS)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    lines = [line for line in text.split("\n") if line]
    duplicate_ratios = map(_duplicate_ratio, (segments, [trigrams], [lines]))
    adjacent_duplicate_ratio = sum(map(eq, words, words[1:])) / max(len(words), 1)
    length_features = [
        (1 + len(words)) ** -0.5,
        math.log1p(len(text) / max(len(words), 1)),
    ]
    return np.concatenate(
        [
            np.sqrt([*char_ratios, adjacent_duplicate_ratio, *duplicate_ratios]),
            length_features,
        ],
        dtype=np.float32,
    )


def _duplicate_ratio(groups: Sequence[Sequence]) -> float:
    return sum(len(group) - len(set(group)) for group in groups) / max(
        sum(map(len, groups)), 1
    )


def _classify_character(character: str) -> str:
    if character.isspace():
        return "newline" if character == "\n" else "space"
    if character in ".,;:'\"()-。，":
        return "stop"
    if character in "!?":
        return "exclamation"
    category = unicodedata.category(character)
    return (
        "upper"
        if category == "Lu"
        else {"L": "letter", "M": "letter", "N": "digit"}.get(category[0], "symbol")
    )
