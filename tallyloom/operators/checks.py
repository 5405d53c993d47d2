"""Validation of row-level rules, unique keys and foreign keys, none of which Parquet enforces."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.schema import Rules, Table, quoted

MAX_ERROR_EXAMPLES = 5

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


class IntegrityError(ValueError):
    """Raised when a change would violate a key, rule or type constraint."""


def filter_valid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that violate no rule."""
    return df.filter(_all_rules_pass_sql(rules))


def filter_invalid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that violate any rule, with the comma-separated names of the failed rules in ``reason``.

    Invalid rows are usually sparse, so they are rebalanced to avoid writing one small file per task.
    """
    invalid_df = df.filter(f"NOT ({_all_rules_pass_sql(rules)})").hint("rebalance")
    return invalid_df.selectExpr(
        "*", f"array_join({_failed_rules_sql(rules)}, ',') AS reason"
    )


def with_failure_reasons(df: DataFrame, rules: Rules) -> DataFrame:
    """Add a ``reason`` column as in :func:`filter_invalid_rows`, keeping all rows. It is null for valid rows."""
    return df.selectExpr(
        "*",
        f"IF({_all_rules_pass_sql(rules)}, NULL, array_join({_failed_rules_sql(rules)}, ',')) AS reason",
    )


def find_rule_violations(df: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per input row and violated rule, with the rule's name in ``rule_name``."""
    invalid_df = df.filter(f"NOT ({_all_rules_pass_sql(rules)})")
    return invalid_df.selectExpr(
        "*", f"explode({_failed_rules_sql(rules)}) AS rule_name"
    ).filter("rule_name IS NOT NULL")


def find_duplicate_keys(
    df: DataFrame, key_cols: Sequence[str], primary: bool = False
) -> DataFrame:
    """Return the values of ``key_cols`` that violate uniqueness, with their ``row_count`` and ``problem``.

    A value containing a null never violates a unique key, and always violates a primary key.
    """
    not_null_sql = _all_not_null_sql(key_cols)
    counts_df = (
        (df if primary else df.filter(not_null_sql))
        .groupBy(*key_cols)
        .agg(F.count("*").alias("row_count"))
    )
    violations_df = counts_df.filter(f"row_count > 1 OR NOT ({not_null_sql})")
    return violations_df.selectExpr(
        "*", f"IF({not_null_sql}, 'duplicate', 'null_key') AS problem"
    )


def find_orphan_keys(
    child_df: DataFrame, column: str, parent_df: DataFrame, parent_column: str
) -> DataFrame:
    """Return each non-null foreign key value with no parent row as ``missing_value``, with its ``row_count``."""
    child_keys_df = child_df.groupBy(F.col(column).alias("missing_value")).agg(
        F.count("*").alias("row_count")
    )
    parent_keys_df = parent_df.select(F.col(parent_column).alias("missing_value"))
    return child_keys_df.filter("missing_value IS NOT NULL").join(
        parent_keys_df, "missing_value", "left_anti"
    )


def find_constraint_violations(
    dfs: Mapping[str, DataFrame], tables: Sequence[Table]
) -> DataFrame:
    """Find all violations of the keys and rules of ``tables`` in ``dfs``, using one scan per table and one shuffle.

    Each row emits the key values it defines (``owners=1``) and those it references (``owners=0``). A valid value sums
    to exactly 1: more is a duplicate, and 0 is a missing parent. A failed rule is emitted with ``owners=0``.
    """
    checks_by_table: dict[str, set[str]] = defaultdict(set)
    for table in tables:
        for key_cols in filter(None, (table.primary_key, table.natural_key)):
            checks_by_table[table.name].add(
                _key_check_sql(table.name, key_cols, table, key_cols, owners=1)
            )
        for fk in table.foreign_keys:
            parent_key = [fk.parent_column]
            parent = Table(fk.parent, dict(dfs[fk.parent].dtypes))
            checks_by_table[fk.parent].add(
                _key_check_sql(fk.parent, parent_key, parent, parent_key, owners=1)
            )
            checks_by_table[table.name].add(
                _key_check_sql(fk.parent, parent_key, table, [fk.column], owners=0)
            )
        pk_not_null_rule = (
            {"null_primary_key": _all_not_null_sql(table.primary_key)}
            if table.primary_key
            else {}
        )
        for rule, condition in {**table.rules, **pk_not_null_rule}.items():
            checks_by_table[table.name].add(
                _check_entry_sql(
                    f"NOT ({condition})", f"{table.name}: {rule}", owners=0
                )
            )

    entry_dfs = [
        dfs[name].selectExpr(f"inline(array({', '.join(sorted(checks))}))")
        for name, checks in checks_by_table.items()
    ]
    problem_sql = "CASE WHEN value IS NULL THEN 'broken_rule' WHEN owners = 0 THEN 'missing_parent' ELSE 'duplicate' END"
    return (
        reduce(DataFrame.union, entry_dfs)
        .filter("subject IS NOT NULL")
        .groupBy("subject", "numbers", "texts")
        .agg(F.sum("owners").alias("owners"))
        .filter("owners != 1")
        .withColumn("texts", F.expr("coalesce(texts, CAST(numbers AS array<string>))"))
        .withColumn(
            "value", F.expr("IF(array_size(texts) = 1, texts[0], to_json(texts))")
        )
        .selectExpr("subject", "value", f"{problem_sql} AS problem")
    )


def validate_constraints(dfs: Mapping[str, DataFrame], tables: Sequence[Table]) -> None:
    """Raise ``IntegrityError`` if ``dfs`` violates any key or rule of ``tables``."""
    require_no_violations(
        find_constraint_violations(dfs, tables), "keys or rules are broken"
    )


def require_no_violations(violations_df: DataFrame, message: str) -> None:
    """Raise ``IntegrityError`` with a few example rows if ``violations_df`` is not empty."""
    if examples := violations_df.take(MAX_ERROR_EXAMPLES):
        raise IntegrityError(
            f"{message}, for example: {'; '.join(str(row.asDict()) for row in examples)}"
        )


def _all_rules_pass_sql(rules: Rules) -> str:
    return (
        " AND ".join(f"({condition}) IS NOT FALSE" for condition in rules.values())
        or "true"
    )


def _failed_rules_sql(rules: Rules) -> str:
    return (
        "array("
        + ", ".join(
            f"IF(NOT ({condition}), '{name}', NULL)"
            for name, condition in rules.items()
        )
        + ")"
    )


def _all_not_null_sql(columns: Sequence[str]) -> str:
    return " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns)


def _key_check_sql(
    key_table_name: str,
    key_cols: Sequence[str],
    table: Table,
    columns: Sequence[str],
    owners: int,
) -> str:
    """Build the SQL for a key check entry. Integer keys stay numeric; others are cast to string as a common type."""
    condition = _all_not_null_sql(columns)
    subject = f"{key_table_name}({', '.join(key_cols)})"
    if all(table.columns[name] in _INTEGER_TYPES for name in columns):
        return _check_entry_sql(
            condition,
            subject,
            owners,
            numbers=f"array({', '.join(map(quoted, columns))})",
        )
    return _check_entry_sql(
        condition,
        subject,
        owners,
        texts=f"array({', '.join(f'string({quoted(name)})' for name in columns)})",
    )


def _check_entry_sql(
    condition: str,
    subject: str,
    owners: int,
    numbers: str = "NULL",
    texts: str = "NULL",
) -> str:
    value_sql = f"CAST({numbers} AS array<bigint>) AS numbers, CAST({texts} AS array<string>) AS texts"
    return f"IF({condition}, struct('{subject}' AS subject, {value_sql}, {owners} AS owners), NULL)"
