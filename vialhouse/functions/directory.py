"""Parsers for free-text fields in the center directory: ids, postcodes, URLs, phone numbers and opening hours."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Case-sensitive booking URL regex for the provider flagged in the marts.
DEFAULT_PROVIDER = "piquagenda"

_CLOCK_TIME = "[0-9]{1,2}[:hH](?:[0-9]{2})?"
_MINUTES_PER_DAY = 24 * 60


def provider_flag(url: Column, pattern: str = DEFAULT_PROVIDER) -> Column:
    """Return 1 if the pattern matches anywhere in the URL, otherwise 0 (including for null URLs)."""
    return F.when(url.rlike(pattern), 1).otherwise(0)


def url_host(url: Column) -> Column:
    """Extract the host from an HTTP(S) URL and lowercase its ASCII letters. Return null if there is no host."""
    host = F.regexp_extract(url, r"\A(?i:https?)://([^/?#:]*)", 1)
    return F.nullif(
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit("")
    )


def clean_center_id(text: Column) -> Column:
    """Strip padding and float formatting from a center id: ``' 007.0'`` becomes ``7``."""
    trimmed_id = F.regexp_replace(F.trim(text), r"\.0\z", "")
    return F.regexp_replace(trimmed_id, r"\A0+(?=[0-9])", "")


def repair_postcode(text: Column) -> Column:
    """Extract a five-digit postcode from text such as ``1020.0`` or ``75 020 CEDEX 2``, or return null."""
    digits = F.regexp_extract(F.replace(text, F.lit(" ")), r"\A[0-9]*", 0)
    return F.when(F.length(digits).isin(4, 5), F.lpad(digits, 5, "0"))


def commune_department(commune_code: Column) -> Column:
    """Return the department prefix of a commune code: three characters if overseas, otherwise two."""
    return F.left(commune_code, F.when(commune_code.startswith("97"), 3).otherwise(2))


def phone_digits(text: Column) -> Column:
    """Return the digits of a phone number, or null if it has fewer than the nine needed to identify a line."""
    digits = F.regexp_replace(text, "[^0-9]+", "")
    return F.when(F.length(digits) >= 9, digits)


def minutes_open(hours: Column) -> Column:
    """Return the total minutes covered by the time ranges in text such as ``9h-12h, 11:00 - 13H30``.

    Overlaps are counted once. Ranges that contain an invalid time or cross midnight are ignored.
    """
    raw_ranges = F.regexp_extract_all(
        hours, F.lit(f"{_CLOCK_TIME} *+- *+{_CLOCK_TIME}"), 0
    )
    intervals = F.transform(
        raw_ranges, lambda text: F.transform(F.split(text, " *+- *+"), _minute_of_day)
    )
    valid_intervals = F.filter(
        intervals,
        lambda interval: (interval[0] < interval[1])
        & (interval[1] <= _MINUTES_PER_DAY),
    )

    def merge_interval(acc: Column, interval: Column) -> Column:
        end = F.greatest(acc["until"], interval[1])
        added_minutes = end - F.greatest(acc["until"], interval[0])
        return F.struct(
            (acc["minutes"] + added_minutes).alias("minutes"), end.alias("until")
        )

    initial = F.struct(F.lit(0).alias("minutes"), F.lit(0).alias("until"))
    return F.coalesce(
        F.aggregate(F.sort_array(valid_intervals), initial, merge_interval)["minutes"],
        F.lit(0),
    )


def _minute_of_day(time: Column) -> Column:
    parts = F.split(time, "[:hH]")
    minutes = F.lpad(parts[1], 2, "0").cast("int")
    return F.when(minutes < 60, parts[0].cast("int") * 60 + minutes)
