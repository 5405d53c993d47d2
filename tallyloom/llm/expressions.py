"""Spark column expressions for words, lines and deterministic random numbers. Null text has no words."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
NON_SPACE = r"[^\x20\x09-\x0D]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it for every array element."""
    return F.transform(F.array(value), body)[0]


def split_words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"{NON_SPACE}+"), 0)


def word_count(text: Column) -> Column:
    """Count the words in ``text``."""
    return F.size(split_words(text)).cast("bigint")


def split_lines(text: Column) -> Column:
    """Split ``text`` on newlines (LF)."""
    return F.split(text, "\n")


def select_lines(text: Column, get_indices: Callable[[Column], Column]) -> Column:
    """Filter the lines of ``text``, preserving order. ``get_indices`` maps the lines to the 0-based indices to keep."""
    return let(
        split_lines(text),
        lambda lines: F.array_join(
            F.transform(F.sort_array(get_indices(lines)), lambda i: lines[i]), "\n"
        ),
    )


def uniform(*values: Column | str) -> Column:
    """Hash ``values`` to a pseudorandom number in the open interval (0, 1), so results are stable across retries."""
    return (F.shiftrightunsigned(F.xxhash64(*values), 12) + 0.5) / 2.0**52
