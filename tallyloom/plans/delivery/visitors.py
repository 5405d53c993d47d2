"""Reports on the visitor event log, where ``user_id`` identifies the visitor."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.dates import in_period, timestamp_literal
from tallyloom.operators.filters import equals_or_not_null
from tallyloom.operators.keys import add_group_row_numbers
from tallyloom.sources.lookup_copy import LookupCopy


def get_visitor_lookup(path: str) -> LookupCopy:
    """Return the copy of the event log used for point lookups by visitor."""
    return LookupCopy(
        path, {"user_id": "bigint", "ts": "timestamp_ntz", "event_type": "string"}
    )


def build_timelines(events: DataFrame, visitor_id: int | None = None) -> DataFrame:
    """Number each visitor's events chronologically in ``step``, optionally for a single visitor."""
    filtered = events.filter(equals_or_not_null("user_id", visitor_id)).select(
        "user_id", "ts", "event_id", "event_type"
    )
    order_by = [F.asc_nulls_last(name) for name in ("ts", "event_id", "event_type")]
    return add_group_row_numbers(filtered, ["user_id"], order_by, "step").select(
        "user_id", "step", "event_type", "ts"
    )


def filter_on_day(events: DataFrame, day: date) -> DataFrame:
    """Return the events dated ``day``."""
    return events.filter(in_period("ts", day, day + timedelta(days=1)))


def filter_after_day(events: DataFrame, day: date) -> DataFrame:
    """Return the events dated after ``day``."""
    return events.filter(F.col("ts") >= timestamp_literal(day + timedelta(days=1)))
