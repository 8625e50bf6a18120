"""Calendar attributes, period labels and run timestamps, all independent of the session time zone."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive date range of the calendar dimension.
CALENDAR_START = date(2018, 1, 1)
CALENDAR_END = date(2025, 12, 31)

# A row is late if it is loaded more than this many days after its event date.
LATE_AFTER_DAYS = 14


def date_literal(day: date) -> Column:
    """Build a date literal. Unlike ``lit``, this supports years before 1000, which typos can produce."""
    return F.expr(f"DATE'{day}'")


def is_in_dates(column: str, dates: Iterable[date | None]) -> Column:
    """Build a null-safe IN predicate on a date column that still allows partition and row group pruning."""
    dates = set(dates)
    literals = ", ".join(f"DATE'{day}'" for day in sorted(dates - {None}))
    in_list = F.expr(f"`{column}` IN ({literals})") if literals else F.lit(False)
    return (
        in_list | F.col(column).isNull()
        if None in dates
        else in_list & F.col(column).isNotNull()
    )


def calendar_attributes(day: Column) -> dict[str, Column]:
    """Return the calendar dimension columns for a date.

    Day names are in English and padded to nine characters, and weekdays are numbered from Sunday.
    The ISO week is paired with the calendar year, so 31 December 2018 is in week 1 of 2018.
    """
    return {
        "mois": F.lpad(F.month(day).cast("string"), 2, "0"),
        "annee": F.year(day).cast("string"),
        "jour_de_la_semaine": F.rpad(F.date_format(day, "EEEE"), 9, " "),
        "numero_jour_semaine": F.dayofweek(day).cast("string"),
        "week_num": F.weekofyear(day),
        "is_week_day": (iso_weekday(day) <= 5).cast("int"),
    }


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def period_label(period: Column | str, year: Column | str) -> Column:
    """Build a label such as ``03 2021``. Null parts are omitted, but the space is always included."""
    return F.concat_ws("", period, F.lit(" "), year)


def run_date(run_time_col: str = "run_time") -> Column:
    """Return the date of a logical run time."""
    return F.col(run_time_col).cast("date")


def format_run_time(run_time_col: str = "run_time") -> Column:
    """Format a logical run time as ``yyyy-MM-dd HH:mm:ss``."""
    # Avoid date_format: it converts through the session time zone and shifts times in a DST transition.
    return F.substring_index(F.col(run_time_col).cast("string"), ".", 1)
