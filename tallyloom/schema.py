"""Table definitions: columns, keys, defaults and row-level constraints."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import DataFrame

Columns = Mapping[str, str]
"""Mapping of column names to SQL types, in table order."""

Rules = Mapping[str, str]
"""Mapping of rule names to SQL predicates. As with a CHECK constraint, only false is a violation; null passes."""


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(columns: Columns) -> str:
    """Convert ``columns`` to a DDL schema string for Spark's readers."""
    return ", ".join(f"{quoted(name)} {sql_type}" for name, sql_type in columns.items())


@dataclass(frozen=True)
class ForeignKey:
    """A constraint that every non-null ``column`` value exists in ``parent_column`` of the ``parent`` table."""

    column: str
    parent: str
    parent_column: str
    on_delete: Literal["restrict", "cascade"] = "restrict"


@dataclass(frozen=True)
class Table:
    """The schema and constraints of a stored table.

    ``natural_key`` is a unique key in addition to the primary key; upserts match on it. ``serial`` names a column
    populated from the table's sequence. ``defaults`` holds SQL expressions for columns that a load omits.
    """

    name: str
    columns: Columns
    primary_key: tuple[str, ...] = ()
    natural_key: tuple[str, ...] = ()
    serial: str | None = None
    foreign_keys: tuple[ForeignKey, ...] = ()
    rules: Rules = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)

    @property
    def match_key(self) -> list[str]:
        """The key columns used to match incoming rows to existing rows."""
        return list(self.natural_key or self.primary_key)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from ``df`` by name and cast them to their declared types.

        A missing column takes its default, or raises ``ValueError`` if it has none. Explicit nulls are preserved.
        """
        exprs = {**self.defaults, **{name: quoted(name) for name in df.columns}}
        if missing := [name for name in self.columns if name not in exprs]:
            raise ValueError(
                f"rows for {self.name} lack columns that have no default: {', '.join(missing)}"
            )
        return df.selectExpr(
            *(
                f"CAST({exprs[name]} AS {sql_type}) AS {quoted(name)}"
                for name, sql_type in self.columns.items()
            )
        )
