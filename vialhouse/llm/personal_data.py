"""Detect and redact PII: e-mail addresses, IP addresses, card numbers and phone numbers.

Strict regex patterns match the standard formats. A character-level BiLSTM-CRF tagger also scans the text and
adds variants that the patterns miss, such as ``name [at] host.org`` or a phone number without its
country code. It is trained on labelled spans: either annotations, or pattern matches from
the corpus augmented with such format variants.
"""

import random
import zlib
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from heapq import nsmallest
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vialhouse.llm.corpus import read_corpus, text_or_empty
from vialhouse.llm.sampling import hash_sample
from vialhouse.llm.span_tagger import Span, Tagger, tag_texts, train_tagger
from vialhouse.sources.inputs import ensure_min_parallelism
from vialhouse.sources.scratch import frees_scratch, materialize

_SPANS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, by_rule: boolean>>"
)
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_rule": pa.bool_(),
        }
    )
)
_EXCERPT_CHARS = 80
_EXCERPT_CATEGORIES = ("matched", "respelled", "digits", "anywhere")
_BATCH_CHARS = 1_000_000
_DIGITS = "0123456789"
_NUMBER = regex.compile("[0-9]+")
_IP_FORM = regex.compile(r"[^0-9]*[0-9]{1,3}(?:\.[0-9]{1,3}){3}[^0-9]*")
_EXTRA_DOTTED_GROUP = regex.compile(r"\.[0-9]")
_OBFUSCATED_EMAIL = regex.compile(
    r"[\w.%+-]+ ?(?:@|\[at\]|\(at\)) ?[\w-]+(?:(?:\.| ?\[dot\] ?| ?\(dot\) ?)[\w-]+)+"
)


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in _NUMBER.findall(text)]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card(text: str) -> bool:
    digits = [int(digit) for digit in reversed(text) if digit in _DIGITS]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(text: str) -> bool:
    return 10 <= sum(map(text.count, _DIGITS)) <= 15


class _DetectionRule(NamedTuple):
    """A regex pattern, prefilter characters (a text must contain at least one), and a validator for matches."""

    pattern: "regex.Pattern"
    needs: str
    is_valid: Callable[[str], bool]


# (*SKIP) does not affect the matches. It avoids retrying a failed run of characters from every position in it.
_RULES = {
    "email": _DetectionRule(
        regex.compile(r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
        "@",
        bool,
    ),
    "ip": _DetectionRule(
        regex.compile(r"[0-9]+(*SKIP)(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), _DIGITS, _is_ip
    ),
    "card": _DetectionRule(regex.compile(r"[0-9]([\x20-]?[0-9])+"), _DIGITS, _is_card),
    "phone": _DetectionRule(
        regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), "+", _is_phone
    ),
}
# A span's tag is the index of its kind in this tuple.
KINDS = (None, *_RULES)


@frees_scratch
def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per document, the rule-based span counts by kind, a digest of those spans, and all detected spans."""
    docs = ensure_min_parallelism(
        read_corpus(spark, data_dir).select("doc_id", "text"), "doc_id"
    )
    annotated_docs = find_personal_data(
        docs, fit_tagger(pattern_labelled_excerpts(docs))
    )

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_rule_spans(kind: str) -> Column:
        return (
            F.size(F.filter("base", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return annotated_docs.withColumn(
        "base", F.filter("spans", lambda span: span["by_rule"])
    ).select(
        "doc_id",
        *map(count_rule_spans, _RULES),
        F.sha2(serialize_spans(F.col("base")), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def find_personal_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """Add PII ``spans``, each with a ``kind``, ``start`` and exclusive ``end`` in code points, and a ``by_rule`` flag.

    Spans are sorted by start, then by kind in ``KINDS`` order. All rule-based spans are kept, even if
    they overlap. A tagger span is added if it overlaps none of them, does not split a word and passes
    validation for its kind. It may overlap an IP match that is only the prefix of a longer dotted number.
    Without a tagger, only the rules apply.

    Null and empty texts have no spans, and long texts are not truncated. Every row is returned, including
    duplicates, with its other columns; an existing ``spans`` column is replaced.
    """

    @F.arrow_udf(_SPANS_TYPE)
    def detect_spans_udf(texts: pa.Array) -> pa.Array:
        spans_per_text = []
        for batch in _batch_texts(text.as_py() for text in texts):
            spans_per_text += map(
                _combine_spans,
                batch,
                tag_texts(tagger, batch) if tagger else [[]] * len(batch),
            )
        return pa.array(spans_per_text, _ARROW_SPANS_TYPE)

    return docs.withColumn(
        "spans", detect_spans_udf.asNondeterministic()(text_or_empty())
    )


def redact(annotated_docs: DataFrame) -> DataFrame:
    """Replace the ``spans`` in ``text`` with placeholders such as ``<email>``.

    Overlapping spans share the first span's placeholder. Each text is copied once, regardless of its
    span count. A null text becomes empty, and null ``spans`` are treated as an empty list.
    """

    @F.arrow_udf("string")
    def redact_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts, spans)
        return pa.array(
            (
                _redact_text(text.as_py(), row_spans.as_py() or [])
                for text, row_spans in rows
            ),
            pa.string(),
        )

    return annotated_docs.withColumn("text", redact_udf(text_or_empty(), "spans"))


def fit_tagger(
    excerpts: DataFrame, max_excerpts: int = 6_000, seed: int = 0
) -> Tagger | None:
    """Train a tagger on a hash-based sample of at most ``max_excerpts`` short texts with labelled ``spans``.

    Return ``None`` if the sample contains no spans.
    """
    valid_excerpts = excerpts.select("text", "spans").dropna()
    sample = hash_sample(
        valid_excerpts, F.xxhash64("text", F.lit(seed)), max_excerpts, "spans"
    ).collect()
    examples = [
        (text, [Span(s.start, s.end, KINDS.index(s.kind)) for s in spans])
        for text, spans in sample
    ]
    return (
        train_tagger(examples, len(KINDS), seed=seed)
        if any(spans for _, spans in examples)
        else None
    )


@frees_scratch
def pattern_labelled_excerpts(docs: DataFrame, per_sort: int = 1_500) -> DataFrame:
    """Sample training excerpts (``text``, ``spans``) across a corpus, at most ``per_sort`` per category.

    The four categories are: around a match, around a format variant of it, around unmatched digits, and at
    a random position. The distinct excerpts with the smallest hashes are selected. Each task emits only
    its local top-k, so it shuffles a bounded number of rows regardless of input size.
    """
    arrow_type = pa.struct(
        {
            "sort": pa.string(),
            "lot": pa.int64(),
            "text": pa.string(),
            "spans": _ARROW_SPANS_TYPE,
        }
    )

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = {category: set() for category in _EXCERPT_CATEGORIES}
        for batch in batches:
            for text in batch["text"]:
                for category, excerpt, spans in _sample_excerpts(text.as_py()):
                    top_k[category].add(
                        (category, _hash_excerpt(excerpt), excerpt, tuple(spans))
                    )
            top_k = {
                category: set(nsmallest(per_sort, rows))
                for category, rows in top_k.items()
            }
        yield pa.RecordBatch.from_struct_array(
            pa.array(sorted(set().union(*top_k.values())), arrow_type)
        )

    schema = f"sort string, lot bigint, text string, spans {_SPANS_TYPE}"
    candidates = materialize(
        docs.select(text_or_empty().alias("text"))
        .mapInArrow(sample_partition, schema)
        .distinct()
    )
    samples = (
        hash_sample(
            candidates.filter(candidates["sort"] == category),
            candidates["lot"],
            per_sort,
            "spans",
        )
        for category in _EXCERPT_CATEGORIES
    )
    return materialize(reduce(DataFrame.unionByName, samples).drop("lot"))


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, sorted by start and then kind."""
    spans = [
        Span(*match.span(), KINDS.index(kind))
        for kind, rule in _RULES.items()
        if any(character in text for character in rule.needs)
        for match in rule.pattern.finditer(text)
        if rule.is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: (span.start, span.tag))


def _combine_spans(
    text: str, tagged: Sequence[Span]
) -> list[tuple[str, int, int, bool]]:
    rule_spans = find_pattern_spans(text)
    # The IP pattern also matches the first four groups of a phone number such as 06.12.34.56.78.
    full_matches = [
        span
        for span in rule_spans
        if not (KINDS[span.tag] == "ip" and _EXTRA_DOTTED_GROUP.match(text, span.end))
    ]
    starts = [span.start for span in full_matches]
    max_ends = [0, *accumulate((span.end for span in full_matches), max)]
    non_overlapping = (
        span for span in tagged if max_ends[bisect_left(starts, span.end)] <= span.start
    )
    relabelled = (_relabel_span(text, span) for span in non_overlapping)
    tagger_spans = [span for span in relabelled if _is_plausible(text, span)]
    combined = [(span, True) for span in rule_spans] + [
        (span, False) for span in tagger_spans
    ]
    combined.sort(key=lambda pair: (pair[0].start, pair[0].tag))
    return [
        (KINDS[tag], start, end, by_rule) for (start, end, tag), by_rule in combined
    ]


def _redact_text(text: str, spans: Sequence[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += text[cursor : span["start"]], f"<{span['kind']}>"
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]


def _relabel_span(text: str, span: Span) -> Span:
    """Relabel an IP span with over four groups as a phone number, as the tagger mistakes short dotted groups for IPs."""
    has_extra_groups = (
        KINDS[span.tag] == "ip"
        and len(_NUMBER.findall(text[span.start : span.end])) > 4
    )
    return span._replace(tag=KINDS.index("phone")) if has_extra_groups else span


def _is_plausible(text: str, span: Span) -> bool:
    span_text = text[span.start : span.end]
    kind = KINDS[span.tag]
    if (
        text[span.start - 1 : span.start].isalnum()
        or text[span.end : span.end + 1].isalnum()
        or span_text != span_text.strip()
    ):
        return False
    if kind == "email":
        return bool(_OBFUSCATED_EMAIL.fullmatch(span_text))
    # A value formatted like an IP address that failed IP validation must not pass as another kind of number.
    is_false_positive = _IP_FORM.fullmatch(span_text) or any(
        map(str.isalpha, span_text)
    )
    return not is_false_positive and _RULES[kind].is_valid(span_text)


def _sample_excerpts(text: str) -> Iterator[tuple[str, str, list]]:
    """Yield at most one excerpt per category, using an RNG seeded from the text."""
    rng = random.Random(zlib.crc32(text.encode()))
    spans = find_pattern_spans(text)

    def extract_excerpt(
        category: str,
        full_text: str,
        labelled_spans: Iterable[Span],
        start: int,
        end: int,
    ) -> tuple[str, str, list]:
        left = max(start - rng.randint(0, max(_EXCERPT_CHARS - (end - start), 0)), 0)
        right = left + _EXCERPT_CHARS
        overlapping = (
            span for span in labelled_spans if span.start < right and span.end > left
        )
        clipped = [
            (KINDS[s.tag], max(s.start, left) - left, min(s.end, right) - left, True)
            for s in overlapping
        ]
        return category, full_text[left:right], clipped

    if spans:
        start, end, tag = sampled_span = rng.choice(spans)
        yield extract_excerpt("matched", text, spans, start, end)
        variant = rng.choice(_generate_format_variants(KINDS[tag], text[start:end]))
        shift = len(variant) - (end - start)
        other_spans = [
            Span(s.start + shift, s.end + shift, s.tag) if s.start >= end else s
            for s in spans
            if s != sampled_span
        ]
        labelled_spans = [Span(start, end + shift, tag), *other_spans]
        yield extract_excerpt(
            "respelled",
            text[:start] + variant + text[end:],
            labelled_spans,
            start,
            end + shift,
        )
    elif any(digit in text for digit in _DIGITS):
        yield extract_excerpt(
            "digits",
            text,
            [],
            *rng.choice([match.span() for match in _NUMBER.finditer(text)]),
        )
    if text:
        position = rng.randrange(len(text))
        yield extract_excerpt("anywhere", text, spans, position, position)


def _hash_excerpt(excerpt: str) -> int:
    """Return the same hash as Spark SQL's ``xxhash64``."""
    return int.from_bytes(
        xxhash.xxh64_digest(excerpt.encode(), seed=42), "big", signed=True
    )


def _generate_format_variants(kind: str, span_text: str) -> list[str]:
    """Return common alternative or obfuscated formats of a matched value."""
    digits = "".join(_NUMBER.findall(span_text))
    if kind == "email":
        local_part, _, domain = span_text.partition("@")
        separators = (
            (" [at] ", "."),
            ("(at)", "."),
            (" @ ", "."),
            (" [at] ", " [dot] "),
            ("(at)", "(dot)"),
        )
        return [local_part + at + domain.replace(".", dot) for at, dot in separators]
    if kind == "ip":
        return [span_text.replace(".", "[.]")]
    if kind == "card":
        return [
            separator.join(digits[i : i + 4] for i in range(0, len(digits), 4))
            for separator in (" ", "-", ".")
        ]
    area = digits[-10:-7]
    exchange = digits[-7:-4]
    line = digits[-4:]
    return [
        f"({area}) {exchange}-{line}",
        f"{area}-{exchange}-{line}",
        f"{area}.{exchange}.{line}",
    ]


def _batch_texts(texts: Iterable[str]) -> Iterator[list[str]]:
    batch, num_chars = [], 0
    for text in texts:
        batch.append(text)
        num_chars += len(text)
        if num_chars >= _BATCH_CHARS:
            yield batch
            batch, num_chars = [], 0
    if batch:
        yield batch
