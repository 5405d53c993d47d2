"""Date and timestamp expressions. Only :func:`current_or_fixed_timestamp` depends on the session time zone.

Each parser accepts one exact format and returns null for any other input, including invalid calendar dates.
"""

from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_DAY_FIRST_PATTERN = rf"^([0-9]{{2}})\.([0-9]{{2}})\.({_YEAR_PATTERN})"


def timestamp_literal(value: date | datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal. A date is interpreted as midnight."""
    timestamp = (
        value if isinstance(value, datetime) else datetime.combine(value, time())
    )
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.replace(tzinfo=None).isoformat(' ')}'")


def current_or_fixed_timestamp(fixed_time: date | datetime | None = None) -> Column:
    """Return the query start time, or ``fixed_time`` if one is given to make the run reproducible."""
    return F.localtimestamp() if fixed_time is None else timestamp_literal(fixed_time)


def in_period(column: str, start: date | datetime, end: date | datetime) -> Column:
    """Check whether a timestamp is in the interval ``[start, end)``, in a form that supports predicate pushdown."""
    return (F.col(column) >= timestamp_literal(start)) & (
        F.col(column) < timestamp_literal(end)
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` string as a timestamp."""
    return F.when(
        text.rlike(rf"^{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}(?: {_TIME_PATTERN})?\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_day_first_date(text: Column) -> Column:
    """Parse a ``dd.MM.yyyy`` string as a date."""
    return F.when(
        text.rlike(rf"{_DAY_FIRST_PATTERN}\z"),
        _to_iso_date_format(text).try_cast("date"),
    )


def parse_day_first_timestamp(text: Column) -> Column:
    """Parse a ``dd.MM.yyyy HH:mm:ss`` string as a timestamp."""
    return F.when(
        text.rlike(rf"{_DAY_FIRST_PATTERN} {_TIME_PATTERN}\z"),
        _to_iso_date_format(text).try_cast("timestamp_ntz"),
    )


def age_in_years(birth_date: str, as_of: date) -> Column:
    """Return the age in whole years on ``as_of``. A 29 February birthday falls on 1 March in non-leap years."""
    return F.expr(
        f"int(({as_of:%Y%m%d} - (year({birth_date}) * 10000 + month({birth_date}) * 100 + day({birth_date}))) div 10000)"
    )


def _to_iso_date_format(text: Column) -> Column:
    return F.regexp_replace(text, _DAY_FIRST_PATTERN, "$3-$2-$1")
