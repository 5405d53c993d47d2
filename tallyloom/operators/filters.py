"""Filter predicates shared across reports."""

from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def equals_or_not_null(column: str, value: Any | None) -> Column:
    """Return the predicate ``column = value``, or ``column IS NOT NULL`` if ``value`` is None."""
    return F.col(column).isNotNull() if value is None else F.col(column) == value
