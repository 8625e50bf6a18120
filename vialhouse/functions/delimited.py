"""Parse delimited text stored in a column into lines, records and fields.

Spark's CSV reader and ``from_csv`` require one delimiter and schema for the whole input, and do not
distinguish records with too few fields from those with too many. Here each file can have its own
delimiter and field count. No regex backtracks into a group, so all run without recursion on input
of any length.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Supported delimiters in priority order. Only the first two are checked on every line.
DELIMITERS = (",", ";", "\t", "|")
LINE_DELIMITERS = DELIMITERS[:2]

# Tokens that publishers use for missing values.
NULL_TOKENS = ("NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "#N/A", "<NA>")

# Header names that identify the first column as an exported row index.
INDEX_HEADERS = ("", "Unnamed: 0")

_MISSING_FIELDS = [
    raw_field for token in ("", *NULL_TOKENS) for raw_field in (token, f'"{token}"')
]
_LINE_END = r"(?>\r\n|\r|\n)"
_QUOTED_FIELD = r'(?:"(?>[^"]*)")++'
STRICT_FIELD = rf'(?>[^",\r\n]+|{_QUOTED_FIELD}|)'


def count_lines(text: Column) -> Column:
    """Count physical lines, including empty ones. A trailing newline does not add a line."""
    return F.regexp_count(text, F.lit(rf"(?!\z)[^\r\n]*{_LINE_END}?")).cast("bigint")


def detect_line_delimiter(text: Column, sample_lines: int | None = None) -> Column:
    """Return the delimiter found on every physical line, trying comma then semicolon and ignoring quoting.

    If ``sample_lines`` is set, check only that many lines and return null if the text has fewer.
    """
    quantifier = r"*+\z" if sample_lines is None else f"{{{sample_lines}}}+"

    def is_on_every_line(sep: str) -> Column:
        return text.rlike(
            rf"\A(?:[^{sep}\r\n]*{sep}[^\r\n]*(?:{_LINE_END}|\z)){quantifier}"
        )

    return F.coalesce(*(F.when(is_on_every_line(sep), sep) for sep in LINE_DELIMITERS))


def detect_header_delimiter(text: Column) -> Column:
    """Return the highest-priority delimiter on the first non-empty line, or null if there is none."""
    candidates = ((sep, re.escape(sep)) for sep in DELIMITERS)
    return F.coalesce(
        *(
            F.when(text.rlike(rf"\A[\r\n]*+[^{escaped}\r\n]*+{escaped}"), sep)
            for sep, escaped in candidates
        )
    )


def detect_delimiter(text: Column) -> Column:
    """Return the delimiter found on every line, falling back to the header's delimiter."""
    return F.coalesce(detect_line_delimiter(text), detect_header_delimiter(text))


def first_record(text: Column, delimiter: Column) -> Column:
    """Return the first record after any leading empty lines, or an empty string if there is none."""
    return _branch_on_delimiter(
        delimiter,
        lambda sep: F.regexp_extract(text, rf"\A[\r\n]*+({_record_pattern(sep)})", 1),
    )


def split_records(text: Column, delimiter: Column, max_fields: Column) -> Column:
    """Split text into its non-empty records, in order. Records exceeding ``max_fields`` become empty strings."""

    def build_pattern(sep: str | None) -> Column:
        bounded_record = _record_pattern(sep, more_fields="{0,%d}")
        template = (
            rf"(?=[^\r\n])(?:({bounded_record})(?![^\r\n])|{_record_pattern(sep)})"
        )
        return F.format_string(template, F.greatest(max_fields - 1, F.lit(0)))

    return F.regexp_extract_all(text, _branch_on_delimiter(delimiter, build_pattern), 1)


def split_all_records(text: Column) -> Column:
    """Split comma-delimited text into its non-empty records, in order, regardless of field count."""
    return F.regexp_extract_all(text, F.lit(rf"(?=[^\r\n]){_record_pattern(',')}"), 0)


def split_fields(record: Column, delimiter: Column | str = ",") -> Column:
    """Split a record into raw fields, preserving quotes. A null delimiter yields a single field."""

    def split_on(sep: str | None) -> Column:
        if sep is None:
            return F.array(record)
        terminated = F.concat(record, F.lit(sep))
        quote_aware = F.regexp_extract_all(
            terminated, F.lit(f"({_field_pattern(sep)}){re.escape(sep)}"), 1
        )
        return F.when(record.contains('"'), quote_aware).otherwise(
            F.split(record, re.escape(sep))
        )

    return (
        split_on(delimiter)
        if isinstance(delimiter, str)
        else _branch_on_delimiter(delimiter, split_on)
    )


def is_well_formed(record: Column) -> Column:
    """Check whether a string is exactly one comma-delimited RFC 4180 record."""
    return record.rlike(rf'\A(?:(?>[^"\r\n]*)|{STRICT_FIELD}(?:,{STRICT_FIELD})*+)\z')


def count_fields(record: Column) -> Column:
    """Count the fields in a well-formed comma-delimited record without splitting it."""
    n_unquoted_commas = F.octet_length(F.regexp_replace(record, r'[^",]+|"[^"]*"', ""))
    return (
        F.when(record.contains('"'), n_unquoted_commas).otherwise(
            _count_occurrences(record, ",")
        )
        + 1
    )


def unquote(field: Column) -> Column:
    """Strip a quoted field's outer quotes and unescape its doubled quotes. Other fields are unchanged."""
    length = F.length(field)
    unescaped = F.replace(F.substring(field, 2, length - 2), F.lit('""'), F.lit('"'))
    return F.when(
        field.startswith('"') & field.endswith('"') & (length > 1), unescaped
    ).otherwise(field)


def parse_field_values(record: Column, delimiter: Column | str = ",") -> Column:
    """Parse a record into unquoted values with no null conversion. Empty fields stay empty strings."""
    return F.transform(split_fields(record, delimiter), unquote)


def parse_values_strict(record: Column) -> Column:
    """Parse a comma-delimited record, treating only unquoted empty fields as null."""
    return F.transform(
        split_fields(record), lambda field: F.when(field != "", unquote(field))
    )


def parse_values_lenient(record: Column, delimiter: Column | str = ",") -> Column:
    """Parse a record, treating empty fields and null tokens as null whether or not they are quoted."""
    fields = split_fields(record, delimiter)
    return F.transform(
        fields, lambda field: F.when(~field.isin(_MISSING_FIELDS), unquote(field))
    )


def pad_with_nulls(values: Column, width: Column) -> Column:
    """Pad an array with nulls to ``width`` elements, truncating it if it is longer."""
    return F.slice(
        F.concat(values, F.array_repeat(F.lit(None).cast("string"), width)), 1, width
    )


def count_index_columns(names: Column) -> Column:
    """Return 1 if the first header name indicates an exported row index, otherwise 0."""
    return F.get(names, 0).isin(*INDEX_HEADERS).cast("int")


def drop_index_header(names: Column) -> Column:
    """Drop the exported row index from the header names, if present."""
    return F.slice(names, count_index_columns(names) + 1, F.size(names))


def format_record(values: Column) -> Column:
    """Serialize an array as a comma-delimited record with minimal quoting. Nulls become empty fields."""
    return F.array_join(F.transform(values, _quote), ",", "")


def rewrite_fields(fields: Column, width: Column) -> Column:
    """Format ``split_fields`` output as minimally quoted CSV, padded to ``width`` fields, blanking null tokens."""

    def normalize_field(field: Column) -> Column:
        return (
            F.when(field.isin(_MISSING_FIELDS), "")
            .when(field.contains('"') | field.contains(","), _quote(unquote(field)))
            .otherwise(field)
        )

    padding = F.repeat(F.lit(","), width - F.greatest(F.size(fields), F.lit(1)))
    return F.concat(F.array_join(F.transform(fields, normalize_field), ","), padding)


def rewrite_clean_record(
    record: Column, width: Column, delimiter: Column | str = ","
) -> Column:
    """Return the same result as ``rewrite_fields`` if no field needs normalizing, otherwise null.

    This fast path only replaces delimiters and adds padding, which is much cheaper than splitting the record.
    """
    first_chars = re.escape("".join(sorted({token[0] for token in NULL_TOKENS})))
    null_token_pattern = (
        f"(?=[{first_chars}])(?:{'|'.join(map(re.escape, NULL_TOKENS))})"
    )

    def rewrite_record(sep: str | None) -> Column:
        if sep is None:
            return F.lit(None)
        escaped = re.escape(sep)
        field = rf'(?!{null_token_pattern}(?![^{escaped}]))[^",{escaped}\r\n]*'
        if sep == ",":
            needs_quotes = r'"(?>[^",\r\n]*)(?:[,\r\n]|"")'
            field = f"(?={needs_quotes}){_QUOTED_FIELD}|{field}"
            csv_record = record
            n_fields = count_fields(record)
        else:
            csv_record = F.replace(record, F.lit(sep), F.lit(","))
            n_fields = _count_occurrences(record, sep) + 1
        is_clean = record.rlike(rf"\A(?>{field})(?:{escaped}(?>{field}))*+\z")
        return F.when(
            is_clean, F.concat(csv_record, F.repeat(F.lit(","), width - n_fields))
        )

    return (
        rewrite_record(delimiter)
        if isinstance(delimiter, str)
        else _branch_on_delimiter(delimiter, rewrite_record)
    )


def _count_occurrences(text: Column, sep: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(sep)))


def _quote(value: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(value.rlike(r'[",\r\n]'), quoted).otherwise(value)


def _field_pattern(sep: str | None) -> str:
    """A quote opens a field only at its start; stray and unclosed quotes are ordinary text."""
    unquoted = rf"[^{re.escape(sep or '')}\r\n]*"
    return f'(?>(?!"){unquoted}|{_QUOTED_FIELD}{unquoted}|{unquoted})'


def _record_pattern(sep: str | None, more_fields: str = "*") -> str:
    if sep is None:
        return _field_pattern(sep)
    return (
        f"{_field_pattern(sep)}(?:{re.escape(sep)}{_field_pattern(sep)}){more_fields}+"
    )


def _branch_on_delimiter(
    delimiter: Column, build_expr: Callable[[str | None], Column]
) -> Column:
    """Build one CASE WHEN branch per delimiter so each branch's regexes are constant and compile once."""
    first, *others = DELIMITERS
    result = F.when(delimiter == first, build_expr(first))
    for sep in others:
        result = result.when(delimiter == sep, build_expr(sep))
    return result.otherwise(build_expr(None))
