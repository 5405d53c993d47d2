"""An append-only log partitioned by date range, with one table per partition."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.keys import generate_surrogate_keys
from tallyloom.schema import Table
from tallyloom.sources.literals import from_rows
from tallyloom.sources.loading import advance_sequence, get_next_key
from tallyloom.sources.warehouse import Transaction, Version

REJECTED = "rejected"


@dataclass(frozen=True)
class DateRange:
    """A named date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    name: str
    start: date
    end: date


def quarters(year: int) -> tuple[DateRange, ...]:
    """Return the quarterly date ranges ``<year>_q1`` to ``<year>_q4``."""
    boundaries = [date(year, month, 1) for month in (1, 4, 7, 10)] + [
        date(year + 1, 1, 1)
    ]
    return tuple(
        DateRange(f"{year}_q{i + 1}", boundaries[i], boundaries[i + 1])
        for i in range(4)
    )


@dataclass(frozen=True)
class PartitionedLog:
    """A ``table`` range-partitioned on ``date_column``. Rows outside ``ranges`` go to the ``rejected`` partition."""

    table: Table
    date_column: str
    ranges: Sequence[DateRange]

    def partition(self, name: str) -> Table:
        """Return the table definition for a partition."""
        return replace(self.table, name=f"{self.table.name}_{name}")

    def append(self, txn: Transaction, df: DataFrame) -> None:
        """Assign surrogate keys and append each row to its partition, in one pass and without a shuffle."""
        when_clauses = " ".join(
            f"WHEN {self.date_column} >= DATE '{bounds.start}' AND {self.date_column} < DATE '{bounds.end}' THEN {i}"
            for i, bounds in enumerate(self.ranges)
        )
        start_key = get_next_key(txn, self.table)
        written_dfs = txn.route(
            df.withColumn(self.table.serial, generate_surrogate_keys(start_key)),
            F.expr(f"CASE {when_clauses} ELSE {len(self.ranges)} END"),
            [self.partition(name) for name in self._partition_names()],
        )
        advance_sequence(
            txn, self.table, reduce(DataFrame.unionByName, written_dfs), start_key
        )

    def rebuild(self, txn: Transaction, df: DataFrame) -> None:
        """Overwrite the entire log with ``df``."""
        txn.drop(*(self.partition(name).name for name in self._partition_names()))
        self.append(txn, df)

    def read_all(self, version: Version) -> DataFrame:
        """Read all partitions, including ``rejected``, and add a ``partition_name`` column."""
        return self._read(version, self._partition_names())

    def read_between(self, version: Version, start: date, end: date) -> DataFrame:
        """Read the rows dated in ``[start, end)``. Other partitions are pruned without listing their files."""
        overlapping = [
            bounds.name
            for bounds in self.ranges
            if bounds.start < end and start < bounds.end
        ]
        date_col = F.col(self.date_column)
        return self._read(version, overlapping).filter(
            (date_col >= start) & (date_col < end)
        )

    def _partition_names(self) -> list[str]:
        return [*(bounds.name for bounds in self.ranges), REJECTED]

    def _read(self, version: Version, partition_names: Sequence[str]) -> DataFrame:
        if not partition_names:
            return from_rows(
                version.spark, [], {**self.table.columns, "partition_name": "string"}
            )
        partition_dfs = (
            version.read_or_empty(self.partition(name)).withColumn(
                "partition_name", F.lit(name)
            )
            for name in partition_names
        )
        return reduce(DataFrame.unionByName, partition_dfs)
