"""Update, upsert, delete and column operations, implemented as DataFrame transformations."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.checks import require_no_violations
from tallyloom.operators.joins import join_aggregate, lookup
from tallyloom.schema import ForeignKey, Table, quoted

Converter = Callable[[Column], Column]
"""Parses a string column into a typed column, returning null for malformed values."""


def update(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update matching rows. The condition and all assignments are evaluated against the original values."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in assignments.items()
        }
    )


def upsert(
    target_df: DataFrame,
    batch_df: DataFrame,
    key_cols: Sequence[str],
    defaults: Mapping[str, str] | None = None,
    newest_by: str | None = None,
) -> DataFrame:
    """Upsert ``batch_df``, which must have one row per key, into ``target_df`` and add an ``action`` column.

    For matched keys, columns present in the batch are overwritten, even with null, and the rest are preserved. New
    keys are inserted with ``defaults`` or nulls in the missing columns. ``action`` is ``inserted``, ``updated``,
    ``unchanged`` or, for keys absent from the batch, ``kept``. A target row is also kept if its ``newest_by`` value
    is greater than the batch's, so batches can arrive out of order.
    """
    is_stale = (
        f"stored.{quoted(newest_by)} > batch.{quoted(newest_by)}"
        if newest_by
        else "false"
    )
    use_batch = f"(_in_batch IS NOT NULL AND ({is_stale}) IS NOT TRUE)"
    update_cols = [
        quoted(name)
        for name in target_df.columns
        if name in batch_df.columns and name not in key_cols
    ]

    def build_merge_sql(name: str) -> str:
        column = quoted(name)
        if name in batch_df.columns:
            return f"IF({use_batch}, batch.{column}, stored.{column}) AS {column}"
        return f"IF(_in_store, stored.{column}, {(defaults or {}).get(name, 'NULL')}) AS {column}"

    is_unchanged = (
        " AND ".join(f"stored.{column} <=> batch.{column}" for column in update_cols)
        or "true"
    )
    action_sql = f"""CASE WHEN _in_store IS NULL THEN 'inserted' WHEN NOT {use_batch} THEN 'kept'
                      WHEN {is_unchanged} THEN 'unchanged' ELSE 'updated' END AS action"""
    join_condition = F.expr(
        " AND ".join(
            f"stored.{quoted(name)} = batch.{quoted(name)}" for name in key_cols
        )
    )
    old_df = target_df.selectExpr("*", "true AS _in_store").alias("stored")
    new_df = batch_df.selectExpr("*", "true AS _in_batch").alias("batch")
    return old_df.join(new_df, join_condition, "full").selectExpr(
        *map(build_merge_sql, target_df.columns), action_sql
    )


def add_column(
    df: DataFrame, col_name: str, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Add or replace the nullable column ``col_name`` by key from ``lookup_df``. No rows are dropped or duplicated."""
    return lookup(df.drop(col_name), lookup_df, join_keys, col_name)


def delete(
    dfs: Mapping[str, DataFrame], tables: Sequence[Table], name: str, condition: Column
) -> dict[str, DataFrame]:
    """Delete matching rows from table ``name`` and return the remaining rows of every affected table.

    ``tables`` must list parents before their children. Cascading foreign keys delete child rows recursively. If a
    remaining row references a deleted row through a restricting foreign key, the whole delete fails with
    ``IntegrityError``. Child rows that have a null foreign key or were already orphaned are unaffected.
    """
    deleted = {name: dfs[name].filter(condition)}
    remaining = {name: dfs[name].filter(~condition.eqNullSafe(True))}
    for table in tables:
        foreign_keys = [fk for fk in table.foreign_keys if fk.parent in deleted]
        df = remaining.get(table.name, dfs[table.name])
        cascaded_dfs = []
        for fk in (fk for fk in foreign_keys if fk.on_delete == "cascade"):
            cascaded_dfs.append(_join_parents(df, fk, deleted[fk.parent], "left_semi"))
            df = _join_parents(df, fk, deleted[fk.parent], "left_anti")
        for fk in (fk for fk in foreign_keys if fk.on_delete == "restrict"):
            violations_df = _join_parents(
                df, fk, deleted[fk.parent], "left_semi"
            ).select(fk.column)
            require_no_violations(
                violations_df, f"{table.name} still refers to rows of {fk.parent}"
            )
        if cascaded_dfs:
            deleted[table.name], remaining[table.name] = (
                reduce(DataFrame.union, cascaded_dfs),
                df,
            )
    return remaining


def evaluate_delete_requests(
    targets_df: DataFrame, request_col: str, child_df: DataFrame, fk: ForeignKey
) -> DataFrame:
    """Validate a batch of delete requests against a restricting foreign key.

    ``targets_df`` holds the parent rows to delete, grouped into requests by ``request_col``. Adds ``child_rows``, the
    child count of each target, and ``outcome``: ``refused`` for the whole request if any of its targets has a child
    row, otherwise ``deleted``.
    """
    child_counts_df = child_df.groupBy(F.col(fk.column).alias(fk.parent_column)).agg(
        F.count("*").alias("child_rows")
    )
    joined_df = targets_df.join(child_counts_df, fk.parent_column, "left").fillna(
        {"child_rows": 0}
    )
    outcomes_df = joined_df.groupBy(request_col).agg(
        F.expr("IF(max(child_rows) > 0, 'refused', 'deleted') AS outcome")
    )
    return join_aggregate(joined_df, outcomes_df, [request_col])


def cast_columns(df: DataFrame, converters: Mapping[str, Converter]) -> DataFrame:
    """Trim and cast string columns. Invalid values become null; null inputs do not count as failures.

    Adds a ``failures`` array with the ``column_name`` and ``raw_text`` of each failed cast, in column order.
    """
    col_names = [name for name in df.columns if name in converters]
    converted_df = df.withColumn("_raw", F.struct(*col_names)).withColumns(
        {name: converters[name](F.trim(name)) for name in col_names}
    )
    failures_sql = ", ".join(
        f"IF({quoted(name)} IS NULL AND _raw.{quoted(name)} IS NOT NULL,"
        f" array(named_struct('column_name', '{name}', 'raw_text', _raw.{quoted(name)})), array())"
        for name in col_names
    )
    return converted_df.withColumn("failures", F.expr(f"concat({failures_sql})")).drop(
        "_raw"
    )


def _join_parents(
    child_df: DataFrame, fk: ForeignKey, parent_df: DataFrame, how: str
) -> DataFrame:
    parent_keys_df = parent_df.select(F.col(fk.parent_column).alias("_parent_key"))
    return child_df.join(parent_keys_df, F.col(fk.column) == F.col("_parent_key"), how)
