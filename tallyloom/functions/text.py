"""String length checks and strict conversions that return null unless the input exactly matches the expected format."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_UUID_PATTERN = (
    r"^\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}\z"
)
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def fits(column: str, width: int) -> str:
    """Return a SQL predicate checking that a string has at most ``width`` characters, with a byte-length fast path."""
    return f"(octet_length({column}) <= {width} OR length({column}) <= {width})"


def as_uuid(text: Column) -> Column:
    """Validate a UUID case-insensitively and convert it to lowercase."""
    return F.when(text.rlike(_UUID_PATTERN), F.lower(text))


def as_integer(text: Column, sql_type: str = "int") -> Column:
    """Parse ASCII digits with an optional sign as ``sql_type``. Return null on overflow."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(sql_type))


def as_label(text: Column, labels: Sequence[str]) -> Column:
    """Return ``text`` if it is one of the enum ``labels``, otherwise null."""
    return F.when(text.isin(*labels), text)


def enum_ordinal(text: Column, labels: Sequence[str]) -> Column:
    """Return the 1-based position of an enum label, for sorting in declaration order rather than alphabetically."""
    return F.nullifzero(F.array_position(F.lit(list(labels)), text)).cast("int")
