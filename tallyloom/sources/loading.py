"""Inserts, upserts and deletes on declared tables, with surrogate keys and pre-commit constraint validation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.checks import validate_constraints, with_failure_reasons
from tallyloom.operators.keys import generate_surrogate_keys, add_row_numbers
from tallyloom.operators.mutations import delete, upsert
from tallyloom.schema import Rules, Table
from tallyloom.sources.warehouse import Transaction, Version


def get_next_key(version: Version, table: Table) -> int:
    """Return the table's next sequence value or, if none is recorded, the first positive key above all stored keys."""
    if (next_key := version.marks.get(_sequence_marker_name(table))) is not None:
        return next_key
    entry = version.tables.get(table.name)
    if entry is None or not (entry.parts or entry.adopted_paths):
        return 1
    return max(1, _get_key_after_max(version.read(table.name), table.serial, 1))


def advance_sequence(
    change: Transaction, table: Table, written_df: DataFrame, start_key: int
) -> None:
    """Advance the table's sequence from ``start_key`` past the keys allocated to ``written_df``."""
    change.marks[_sequence_marker_name(table)] = max(
        start_key, _get_key_after_max(written_df, table.serial, start_key)
    )


def restart_sequence(change: Transaction, table: Table, table_df: DataFrame) -> None:
    """Reset the sequence of an overwritten table to its maximum key plus one, or to 1 if it is empty."""
    change.marks[_sequence_marker_name(table)] = _get_key_after_max(
        table_df, table.serial, 1
    )


def insert(change: Transaction, table: Table, rows: DataFrame) -> DataFrame:
    """Append ``rows``, generating surrogate keys if the table has a sequence, and return the written rows."""
    if table.serial is None:
        return change.append(table, rows)
    start_key = get_next_key(change, table)
    return _record_allocated_keys(
        change,
        table,
        start_key,
        change.append(
            table, rows.withColumn(table.serial, generate_surrogate_keys(start_key))
        ),
    )


def insert_in_order(
    change: Transaction, table: Table, rows: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Like :func:`insert`, but assign consecutive keys ordered by ``order_by``, which requires a sort."""
    start_key = get_next_key(change, table)
    return _record_allocated_keys(
        change,
        table,
        start_key,
        change.append(table, add_row_numbers(rows, order_by, table.serial, start_key)),
    )


def insert_unseen(change: Transaction, table: Table, rows: DataFrame) -> DataFrame:
    """Insert and return the rows whose natural key is not already in the table."""
    return insert(
        change,
        table,
        rows.join(change.read_or_empty(table), table.match_key, "left_anti"),
    )


def upsert_into(
    change: Transaction, table: Table, rows: DataFrame, newest_by: str | None = None
) -> DataFrame:
    """Upsert ``rows`` by natural key and return the full table. Existing rows keep their surrogate keys.

    If ``newest_by`` is set, an existing row with a higher value in that column is not updated. Duplicate keys in
    ``rows`` are an error, which :func:`enforce_constraints` reports.
    """
    merged_df = upsert(
        change.read_or_empty(table), rows, table.match_key, table.defaults, newest_by
    )
    if table.serial is None:
        return change.replace(table.name, table.conform(merged_df))
    start_key = get_next_key(change, table)
    keyed_df = merged_df.withColumn(
        table.serial, F.coalesce(table.serial, generate_surrogate_keys(start_key))
    )
    return _record_allocated_keys(
        change, table, start_key, change.replace(table.name, table.conform(keyed_df))
    )


def delete_from(
    change: Transaction, tables: Sequence[Table], table: Table, keys: DataFrame
) -> None:
    """Delete the rows of ``table`` that match ``keys`` on all its columns, honoring the foreign keys in ``tables``.

    Child rows are deleted under CASCADE and raise ``IntegrityError`` under RESTRICT. Unmatched keys are ignored.
    """
    dfs = {tbl.name: change.read(tbl.name) for tbl in tables}
    dfs[table.name] = dfs[table.name].join(
        keys.distinct().withColumn("_named", F.lit(True)), keys.columns, "left"
    )
    remaining = delete(dfs, tables, table.name, F.col("_named"))
    change.replace_all(
        {
            tbl.name: tbl.conform(remaining[tbl.name])
            for tbl in tables
            if tbl.name in remaining
        }
    )


def rebuild_with_rejects(
    change: Transaction, table: Table, rejects: Table, rows: DataFrame, rules: Rules
) -> DataFrame:
    """Overwrite ``table`` with valid rows and ``rejects`` with invalid rows in one pass. Return the valid rows."""
    change.drop(table.name, rejects.name)
    return change.route(
        with_failure_reasons(rows, rules), F.col("reason").isNotNull(), [table, rejects]
    )[0]


def enforce_constraints(
    change: Transaction,
    tables: Sequence[Table],
    only: Mapping[str, DataFrame] | None = None,
) -> None:
    """Raise ``IntegrityError``, aborting the transaction, if its stored rows violate a declared constraint.

    ``only`` limits a table's validation to newly inserted rows. This is sufficient when the table's only key is
    sequence-generated, no foreign key references the table, and no parent row was deleted.
    """
    table_names = {table.name for table in tables} | {
        fk.parent for table in tables for fk in table.foreign_keys
    }
    validate_constraints(
        {name: change.read(name) for name in table_names} | dict(only or {}), tables
    )


def _sequence_marker_name(table: Table) -> str:
    return f"next key of {table.name}"


def _record_allocated_keys(
    change: Transaction, table: Table, start_key: int, written_df: DataFrame
) -> DataFrame:
    """Advance the sequence. An initial load defers this to the next load, since most tables are loaded only once."""
    if start_key != 1 or _sequence_marker_name(table) in change.marks:
        advance_sequence(change, table, written_df, start_key)
    return written_df


def _get_key_after_max(rows: DataFrame, key_column: str, default: int) -> int:
    max_key = rows.agg(F.max(key_column)).first()[0]
    return default if max_key is None else max_key + 1
