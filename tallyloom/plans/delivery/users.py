"""Migration of the all-string users table to a typed schema, and user lookups on the result."""

import calendar
from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.dates import in_period, parse_iso_timestamp
from tallyloom.functions.text import as_integer, as_label, as_uuid
from tallyloom.operators.checks import require_no_violations
from tallyloom.operators.filters import equals_or_not_null
from tallyloom.operators.keys import add_row_numbers
from tallyloom.operators.mutations import cast_columns
from tallyloom.plans.delivery.tables import USERS
from tallyloom.sources.warehouse import Transaction

GENDERS = ("male", "female")
MAX_NAME_LENGTH = 100
FAILED_VALUES = "failed_user_values"


def _truncate_name(text: Column) -> Column:
    return text.substr(1, MAX_NAME_LENGTH)


CONVERTERS = {
    "user_id": as_uuid,
    "first_name": _truncate_name,
    "last_name": _truncate_name,
    "city_id": as_integer,
    "gender": partial(as_label, labels=GENDERS),
    "birth_date": parse_iso_timestamp,
    "registration_date": parse_iso_timestamp,
}


def cast_users(raw_users: DataFrame) -> DataFrame:
    """Trim and cast the user columns. Values that fail to cast become null and are listed in ``failures``."""
    return cast_columns(raw_users, CONVERTERS)


def get_cast_failures(typed_users: DataFrame) -> DataFrame:
    """Return the ``column_name`` and ``raw_text`` of each failed cast, with the row's cleaned ``user_id``."""
    return typed_users.selectExpr("user_id", "inline(failures)")


def migrate_users(
    txn: Transaction, raw_users: DataFrame, strict: bool = False
) -> DataFrame:
    """Write the typed users and cast failures, drop reports that depend on the old table, and return the new table.

    With ``strict``, any cast failure raises ``IntegrityError`` before anything is modified.
    """
    typed_users = cast_users(raw_users)
    if strict:
        require_no_violations(
            get_cast_failures(typed_users), "some user values do not convert"
        )
    flagged_users = typed_users.withColumn(
        "bad_columns", F.expr("array_join(failures.column_name, ',')")
    )
    txn.drop_dependents(USERS.name)
    txn.replace_all(
        {
            USERS.name: USERS.conform(flagged_users),
            FAILED_VALUES: get_cast_failures(typed_users),
        }
    )
    return txn.read(USERS.name)


def filter_by_surname(users: DataFrame, surnames: Sequence[str]) -> DataFrame:
    """Return the users whose surname is in ``surnames``, numbered in ``place`` by descending id."""
    matched = users.filter(F.col("last_name").isin(*surnames)).select(
        "user_id", "first_name"
    )
    order_by = [F.desc_nulls_first("user_id"), F.asc_nulls_last("first_name")]
    return add_row_numbers(matched, order_by, "place").select(
        "place", "user_id", "first_name"
    )


def filter_by_birthday(
    users: DataFrame, month: int, day: int, city_id: int | None = None
) -> DataFrame:
    """Return the users born on the given month and day of any year, optionally restricted to one city."""
    matched = users.filter(
        f"month(birth_date) = {month:d} AND day(birth_date) = {day:d}"
    )
    city_users = matched.filter(equals_or_not_null("city_id", city_id))
    return city_users.select("user_id", "first_name", "last_name", "city_id", "gender")


def filter_born_near(
    users: DataFrame, day: date, days: int = 3, city_id: int | None = None
) -> DataFrame:
    """Return the users whose full birth date is within ``days`` of ``day``, with the difference in days."""
    matched = users.filter(
        in_period("birth_date", day - timedelta(days), day + timedelta(days + 1))
    )
    city_users = matched.filter(equals_or_not_null("city_id", city_id))
    return city_users.selectExpr(
        "user_id", "city_id", f"datediff(DATE '{day}', date(birth_date)) AS day_diff"
    )


def filter_birthdays_near(
    users: DataFrame, today: date, days: int = 3, city_id: int | None = None
) -> DataFrame:
    """Return the users whose birthday is within ``days`` of ``today``, with the signed offset in ``days_until``.

    The window can cross a year boundary. In non-leap years, a 29 February birthday is treated as 1 March.
    """
    if not 0 <= days <= 182:
        raise ValueError("a birthday window reaches from 0 to 182 days either way")
    days_until = {}
    for offset in range(-days, days + 1):
        day = today + timedelta(offset)
        days_until[day.month * 100 + day.day] = offset
        if (day.month, day.day) == (3, 1) and not calendar.isleap(day.year):
            days_until[229] = offset
    offset_map_expr = f"map({', '.join(f'{month_day}, {offset}' for month_day, offset in days_until.items())})"
    days_until_expr = f"try_element_at({offset_map_expr}, month(birth_date) * 100 + day(birth_date)) AS days_until"
    city_users = users.filter(equals_or_not_null("city_id", city_id))
    return city_users.selectExpr("user_id", "city_id", days_until_expr).filter(
        "days_until IS NOT NULL"
    )
