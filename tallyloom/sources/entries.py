"""Metadata for a warehouse's tables and views."""

from collections.abc import Sequence
from dataclasses import dataclass

from tallyloom.schema import Columns
from tallyloom.sources.buckets import Buckets


@dataclass(frozen=True)
class StoredTable:
    """Metadata for a stored table.

    The data consists of the ``parts`` directories, relative to the warehouse root, plus the rows of any external
    files in ``adopted_paths`` that match the ``adopted_rows`` predicate.
    """

    columns: Columns
    parts: Sequence[str] = ()
    built_from: Sequence[str] = ()
    adopted_paths: Sequence[str] = ()
    adopted_rows: str = "true"
    buckets: Buckets | None = None

    @classmethod
    def from_listing(cls, entry: dict) -> "StoredTable":
        """Deserialize a table entry from a version file."""
        return cls(
            **entry | {"buckets": entry.get("buckets") and Buckets(**entry["buckets"])}
        )


@dataclass(frozen=True)
class View:
    """A Spark SQL query with a ``{name}`` placeholder for each table or view that it depends on."""

    sql: str
    built_from: Sequence[str]
