"""Scan texts for credentials, using a random forest to filter out false positives.

High-recall patterns find candidates. Each candidate's features include its length, character class
transitions, dictionary word coverage, document path and surrounding words.
The forest is trained with MLlib on labelled findings and then compiled to SQL, so a scan uses
only built-in functions.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vialhouse.llm.corpus import text_or_empty
from vialhouse.llm.expressions import bind, count_matches, share
from vialhouse.llm.sampling import hash_sample
from vialhouse.sources.scratch import temporary

# Credential formats with a provider-specific prefix.
KNOWN_SECRET_PATTERNS = {
    "aws_access_key": r"A[KS]IA[0-9A-Z]{16,}",
    "github_token": r"gh[opsru]_[0-9A-Za-z]{30,}",
    "google_api_key": r"AIza[0-9A-Za-z_-]{35}",
    "json_web_token": r"eyJ[0-9A-Za-z_-]{8,}\.[0-9A-Za-z_-]{8,}\.[0-9A-Za-z_-]{8,}",
    "private_key": r"-----BEGIN [A-Z ]*PRIVATE KEY-----[0-9A-Za-z+/=\r\n]*",
    "slack_token": r"xox[abprs]-[0-9A-Za-z-]{10,}",
    "stripe_key": r"[rs]k_live_[0-9A-Za-z]{16,}",
}
# Words commonly found in identifiers and placeholders.
DICTIONARY_WORDS = tuple(
    """access account admin api app application auth base build cache change class client code config connection
    context create data database default demo dummy enter env environ error example fake false field file folder get
    handler here host index input insert internal item key label list local login manager message model module name
    none null number object option output page password path placeholder private production project public redacted
    release replace request required response result sample secret server service session settings source string
    system table test text this todo token true type undefined update user value variable version xxx your""".split()
)
# Context and path keywords that suggest a candidate is a secret or benign.
_SECRET_KEYWORDS = r"pass(word|wd|phrase)?|pwd|secret|token|(api|access|private)?key|credentials?|auth(orization)?|bearer"
_BENIGN_KEYWORDS = r"sha\d*|md5|hash|checksum|digest|commit|revision|etag|u?uid|id|version|order|card|example|sample"
_SECRET_PATH_KEYWORDS = (
    r"env|config|conf|settings|credentials|secrets?|prod|production|deploy|pem"
)
_BENIGN_PATH_KEYWORDS = (
    r"tests?|spec|fixtures?|mocks?|examples?|samples?|docs?|readme|lock|vendor"
)

_KNOWN_SECRET_REGEX = f"(?:{'|'.join(KNOWN_SECRET_PATTERNS.values())})"
_KNOWN_FIRST_CHARS = re.escape(
    "".join(pattern[0] for pattern in KNOWN_SECRET_PATTERNS.values())
)
_ASSIGNMENT_REGEX = r"""[=:](?!//)[ \t]{0,8}["']?"""
_TOKEN_CHAR_REGEX = "[0-9A-Za-z_+/-]"
_CANDIDATE_REGEX = (
    rf"""{_ASSIGNMENT_REGEX}(?!-----)[^\s"',;]{{8,}}+"""
    rf"|(?<!{_TOKEN_CHAR_REGEX})(?:(?=[{_KNOWN_FIRST_CHARS}]){_KNOWN_SECRET_REGEX}|(?=[A-Za-z_+/-]*+[0-9]){_TOKEN_CHAR_REGEX}{{16,}}+=?=?)"
)
_OPERATOR_REGEX = r"[=:][=>]*+(?!//)[ \t]*+"
_TRAILING_ASSIGNMENT_REGEX = rf"""{_OPERATOR_REGEX}["']?$"""
_NAME_REGEX = r"""[\w.-]++["'\]]*+[ \t]*+"""
_SECRET_NAME_REGEX = rf"(?<![\w.-])(?={_NAME_REGEX}[=:])(?=[\w.-]*?(?i:{_SECRET_KEYWORDS})s?(?![a-z])){_NAME_REGEX}{_OPERATOR_REGEX}"
_QUOTED_VALUE_REGEX = "|".join(
    rf"{quote}(?:[^{quote}\\\r\n]++|\\.)++" for quote in "\"'"
)
# An unquoted value ends before the next URL parameter or secret-like name.
_UNQUOTED_VALUE_REGEX = rf"""(?!-----|{_KNOWN_SECRET_REGEX})(?:(?![?&][\w.-]++=|{_SECRET_NAME_REGEX})[^\s"',;])++"""
# Base64-encoded JSON contains many occurrences of "eyJ" that do not start a JWT.
_EMBEDDED_SECRET_REGEX = (
    rf"(?=[{_KNOWN_FIRST_CHARS}])(?!eyJ(?<=[0-9A-Za-z]{{6}})){_KNOWN_SECRET_REGEX}"
)
# Each search scans the full text independently, so it cannot consume another's matches. Entries are
# (pattern, prefix pattern), where the prefix is the part of a match that precedes the candidate.
_SEARCH_PATTERNS = (
    (_EMBEDDED_SECRET_REGEX, ""),
    (
        f"{_SECRET_NAME_REGEX}(?:{_QUOTED_VALUE_REGEX}|{_UNQUOTED_VALUE_REGEX})",
        f"""{_NAME_REGEX}{_OPERATOR_REGEX}["']?""",
    ),
    (_CANDIDATE_REGEX, _ASSIGNMENT_REGEX),
)
_CONTEXT_CHARS = 48


@dataclass(frozen=True)
class SecretForest:
    """A random forest in which each tree is a SQL expression over the features that evaluates to 0 or 1."""

    trees: Sequence[str] = ("1",)
    dictionary: Sequence[str] = DICTIONARY_WORDS

    def with_score(self, findings_df: DataFrame) -> DataFrame:
        """Add ``score``, the fraction of trees that classify a finding as a secret."""
        features = _build_features(self.dictionary)
        features_df = findings_df.withColumn(
            "features", F.struct(*(v.alias(name) for name, v in features.items()))
        )
        votes = F.aggregate(
            F.array(*map(F.expr, self.trees)), F.lit(0), lambda acc, vote: acc + vote
        )
        return features_df.withColumn("score", votes / len(self.trees)).drop("features")


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_col: str = "path",
    threshold: float = 0.5,
) -> DataFrame:
    """Find and score candidate secrets, returning one row per candidate.

    Columns are ``doc_id``, ``path``, ``start``, ``end``, ``kind``, ``masked``, ``score`` and ``is_secret``.
    Offsets are in code points and ``end`` is exclusive. The raw credential is not returned. Null or empty
    texts and empty input produce no rows, and long texts are not truncated. Null ids and paths are
    preserved. Rows are deduplicated on id, path and text. A score equal to the threshold counts as a
    secret. Extra columns are ignored.
    """
    candidate = F.col("candidate")
    known_kinds = (
        F.when(candidate.rlike(f"^(?:{pattern})"), kind)
        for kind, pattern in KNOWN_SECRET_PATTERNS.items()
    )
    fallback_kind = F.when(
        F.col("before").rlike(_TRAILING_ASSIGNMENT_REGEX), "assigned_value"
    ).otherwise("bare_token")
    return forest.with_score(find_candidates(docs, path_col)).select(
        "doc_id",
        "path",
        "start",
        (F.col("start") + F.length(candidate)).alias("end"),
        F.coalesce(*known_kinds, fallback_kind).alias("kind"),
        F.concat(
            F.left(candidate, F.least(F.length(candidate) / 8, F.lit(4)).cast("int")),
            F.lit("…"),
        ).alias("masked"),
        "score",
        (F.col("score") >= threshold).alias("is_secret"),
    )


def find_candidates(docs: DataFrame, path_col: str = "path") -> DataFrame:
    """Extract candidate secrets for scoring or labelling.

    Returns ``doc_id``, ``path``, ``start``, ``candidate``, and the context ``before`` and ``after``.
    A candidate is one of:

    1. A known secret format, even inside another candidate.
    2. A value of any length after a secret-like name. Quoted values end at the closing quote or end of line.
    3. A value of at least 8 characters after any ``=`` or ``:``.
    4. A long token containing a digit.

    When candidates share a start offset, one later in this list is kept only if it is longer.
    Only the findings are shuffled, to compute their offsets with a running sum.
    """

    def extract_matches(search_id: int, pattern: str, prefix_pattern: str) -> Column:
        def build_findings(gaps: Column) -> Column:
            def build_finding(match: Column, i: Column) -> Column:
                prefix = F.regexp_extract(match, f"^{prefix_pattern}", 0)
                return F.struct(
                    F.lit(search_id).alias("search"),
                    i.alias("number"),
                    (F.length(gaps[i]) + F.length(match)).alias("advance"),
                    F.substr(match, F.length(prefix) + 1).alias("candidate"),
                    F.right(F.concat(gaps[i], prefix), F.lit(_CONTEXT_CHARS)).alias(
                        "before"
                    ),
                    F.left(gaps[i + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
                )

            matches = F.when(
                F.size(gaps) > 1,
                F.regexp_extract_all(text_or_empty(), F.lit(pattern), 0),
            )
            return F.transform(matches.otherwise(F.array()), build_finding)

        return bind(F.split(text_or_empty(), pattern), build_findings)

    doc_key = ("doc_id", "path", "variant")
    texts_df = docs.select(
        "doc_id",
        F.col(path_col).cast("string").alias("path"),
        F.xxhash64("text").alias("variant"),
        "text",
    )
    match_arrays = (
        extract_matches(search_id, *patterns)
        for search_id, patterns in enumerate(_SEARCH_PATTERNS)
    )
    findings_df = texts_df.select(
        *doc_key, F.inline(F.concat(*match_arrays))
    ).distinct()
    length = F.length("candidate")
    end = F.sum("advance").over(
        Window.partitionBy(*doc_key, "search").orderBy("number")
    )
    prev_max_length = F.max(length).over(
        Window.partitionBy(*doc_key, "start")
        .orderBy("search")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    findings_df = findings_df.withColumn("start", end - length).withColumn(
        "is_new", length > F.coalesce(prev_max_length, F.lit(0))
    )
    return findings_df.filter("is_new").select(
        "doc_id", "path", "start", "candidate", "before", "after"
    )


def fit_forest(
    labelled_df: DataFrame,
    dictionary: Sequence[str] = DICTIONARY_WORDS,
    max_findings: int = 100_000,
    n_trees: int = 25,
    max_depth: int = 8,
    seed: int = 0,
) -> SecretForest:
    """Train a forest on a hash sample of at most ``max_findings`` findings labelled with a boolean ``is_secret``.

    Findings with a null label are ignored. If either class is missing, the model flags every candidate as a secret.
    """
    features = _build_features(dictionary)
    valid_df = labelled_df.dropna(subset=["candidate", "is_secret"])
    valid_df = valid_df.select("candidate", "before", "after", "path", "is_secret")
    sample_df = hash_sample(
        valid_df, F.xxhash64(*valid_df.columns, F.lit(seed)), max_findings
    )
    label = F.col("is_secret").cast("double").alias("label")
    with temporary(
        sample_df.select(
            label, *(value.alias(name) for name, value in features.items())
        )
    ) as train_df:
        if train_df.select("label").distinct().count() < 2:
            return SecretForest(dictionary=dictionary)
        vectors_df = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(train_df)
        forest = RandomForestClassifier(
            numTrees=n_trees, maxDepth=max_depth, minInstancesPerNode=2, seed=seed
        ).fit(vectors_df)
    tree_dumps = (iter(tree.toDebugString.splitlines()[1:]) for tree in forest.trees)
    return SecretForest(
        [_tree_to_sql(lines, list(features)) for lines in tree_dumps], dictionary
    )


def _tree_to_sql(lines: Iterator[str], feature_names: Sequence[str]) -> str:
    """Convert a subtree of MLlib's debug string to SQL. Each split is listed as If, subtree, Else, subtree."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return str(round(float(line.split()[1])))
    feature_index, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left_sql = _tree_to_sql(lines, feature_names)
    _ = next(lines)
    right_sql = _tree_to_sql(lines, feature_names)
    return f"IF(features.{feature_names[int(feature_index)]} <= {threshold}D, {left_sql}, {right_sql})"


def _build_features(dictionary: Sequence[str]) -> dict[str, Column]:
    candidate = F.col("candidate")
    length = F.length(candidate)
    before, after, path = (
        F.lower(F.regexp_replace(text_or_empty(name), "([a-z])([A-Z])", "$1 $2"))
        for name in ("before", "after", "path")
    )
    prev_word = F.regexp_extract(before, "([a-z0-9]+)[^a-z0-9]*$", 1)
    dictionary_regex = "|".join(
        re.escape(word.lower()) for word in sorted(dictionary, key=len, reverse=True)
    )

    def count_keywords(text: Column, pattern: str) -> Column:
        return count_matches(text, rf"(?<!\p{{L}})(?:{pattern})(?!\p{{L}})")

    features = {
        "length": length,
        "transitions": share(
            count_matches(candidate, "[a-z]+|[A-Z]+|[0-9]+|[^0-9A-Za-z]+") - 1,
            length - 1,
        ),
        "doubled": share(count_matches(candidate, r"(.)(?=\1)"), length - 1),
        "digits": share(count_matches(candidate, "[0-9]"), length),
        "capitals": share(count_matches(candidate, "[A-Z]"), length),
        "hexadecimal": share(count_matches(candidate, "[0-9A-Fa-f]"), length),
        "punctuation": share(count_matches(candidate, r"\p{Punct}"), length),
        "dictionary_coverage": 1
        - share(
            F.length(F.regexp_replace(F.lower(candidate), dictionary_regex, "")), length
        ),
        "known_format": candidate.rlike(f"^{_KNOWN_SECRET_REGEX}"),
        "assigned": before.rlike(_TRAILING_ASSIGNMENT_REGEX),
        "secret_name": count_keywords(prev_word, _SECRET_KEYWORDS),
        "harmless_name": count_keywords(prev_word, _BENIGN_KEYWORDS),
        "secret_neighbours": count_keywords(
            F.concat_ws(" ", before, after), _SECRET_KEYWORDS
        ),
        "harmless_neighbours": count_keywords(
            F.concat_ws(" ", before, after), _BENIGN_KEYWORDS
        ),
        "secret_path": count_keywords(path, _SECRET_PATH_KEYWORDS),
        "harmless_path": count_keywords(path, _BENIGN_PATH_KEYWORDS),
    }
    return {name: value.cast("double") for name, value in features.items()}
