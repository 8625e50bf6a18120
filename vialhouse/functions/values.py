"""Strict parsing of strings into typed values.

Spark's casts are lenient (``2021`` is a date, ``1d`` a double) and depend on the ANSI setting.
These parsers validate the text against a regex first and return null for invalid input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"[+-]?[0-9]+"
NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# Accepted boolean literals (case-insensitive).
TRUE_WORDS = ("true", "t", "yes", "y", "on", "1")
FALSE_WORDS = ("false", "f", "no", "n", "off", "0")

# Per-type regexes for common values that are guaranteed valid, so they can be checked without a cast.
_SAFE_DAY = r"(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
_SAFE_DATE = rf"[12][0-9]{{3}}-{_SAFE_DAY}"
_SAFE_NUMBER = r"-?[0-9]{1,9}(?:\.[0-9]+)?"
SAFE_PATTERNS = {
    "int": "-?[0-9]{1,9}",
    "bigint": "-?[0-9]{1,18}",
    "double": _SAFE_NUMBER,
    "decimal(38,18)": _SAFE_NUMBER,
    "date": rf"{_SAFE_DATE}(?: {TIME_PATTERN})?",
    "timestamp_ntz": rf"{_SAFE_DATE} {TIME_PATTERN}(?:\.[0-9]{{1,6}})?",
    "boolean": "(?i:true|false|t|f)",
}


def matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``, ignoring leading and trailing spaces."""
    return text.rlike(rf"\A *+(?:{pattern}) *+\z")


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse an optionally signed ASCII integer within the type's range. Values such as ``12.0`` are rejected."""
    return F.when(matches_pattern(text, INTEGER_PATTERN), text.try_cast(data_type))


def parse_double(text: Column) -> Column:
    """Parse a finite number with an optional decimal point and exponent."""
    value = text.try_cast("double")
    return F.when(
        matches_pattern(text, NUMBER_PATTERN) & (F.abs(value) < float("inf")), value
    )


def parse_decimal(text: Column, data_type: str) -> Column:
    """Parse a number as the given decimal type, rounding half up. Return null on overflow."""
    # Check the magnitude as a double first: rescaling 1e-99999999 as a decimal takes minutes.
    magnitude = F.abs(parse_double(text))
    return F.when(magnitude < 1e-40, F.lit(0).cast(data_type)).when(
        magnitude < 1e40, text.try_cast(data_type)
    )


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date. A valid trailing ``HH:mm:ss`` is accepted and discarded."""
    return F.when(
        matches_pattern(text, rf"{DATE_PATTERN}(?: {TIME_PATTERN})?"),
        text.try_cast("date"),
    )


def parse_timestamp(text: Column) -> Column:
    """Parse a date and optional time, with up to six fractional digits and no time zone."""
    pattern = rf"{DATE_PATTERN}(?: {TIME_PATTERN}(?:\.[0-9]{{1,6}})?)?"
    return F.when(matches_pattern(text, pattern), text.try_cast("timestamp_ntz"))


def parse_boolean(text: Column) -> Column:
    """Parse one of ``TRUE_WORDS`` or ``FALSE_WORDS`` as a boolean, ignoring case."""
    is_true, is_false = (
        matches_pattern(text, f"(?i){'|'.join(words)}")
        for words in (TRUE_WORDS, FALSE_WORDS)
    )
    return F.when(is_true, True).when(is_false, False)


def parse_as(text: Column, data_type: str) -> Column:
    """Parse text as the given DDL type."""
    match data_type:
        case "string":
            return text
        case "int" | "bigint":
            return parse_integer(text, data_type)
        case "double":
            return parse_double(text)
        case "date":
            return parse_date(text)
        case "timestamp_ntz":
            return parse_timestamp(text)
        case "boolean":
            return parse_boolean(text)
        case _ if data_type.startswith("decimal"):
            return parse_decimal(text, data_type)
    raise ValueError(f"No strict reading for type {data_type}")


def parse_head_count(text: Column) -> Column:
    """Parse a published head count of up to nine digits, allowing the ``.0`` suffix from float exports."""
    digits = F.substring_index(text, ".", 1)
    return F.when(text.rlike(r"\A[0-9]{1,9}(?:\.0)?\z"), digits.try_cast("bigint"))
