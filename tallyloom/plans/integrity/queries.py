"""Integrity jobs that run on a directory of input tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.checks import find_duplicate_keys, find_orphan_keys
from tallyloom.operators.mutations import delete
from tallyloom.schema import ForeignKey, Table
from tallyloom.sources.inputs import INPUT_COLUMNS, read_input
from tallyloom.sources.warehouse import open_warehouse


def _input_table(name: str, **keys) -> Table:
    return Table(name, INPUT_COLUMNS[name], **keys)


KEYED_INPUTS = (
    _input_table("cafe_reports", primary_key=("cafe_name", "report_date")),
    _input_table("cafe_menus", natural_key=("cafe_name",)),
    _input_table("rail_feed", natural_key=("train_number", "car_number")),
)

# (child table, foreign key) pairs. order_items is an array column nested in food_orders.
INPUT_LINKS = (
    ("work_logs", ForeignKey("employee_id", "employees", "id")),
    ("work_logs", ForeignKey("project_id", "projects", "id")),
    ("order_statuses", ForeignKey("order_id", "food_orders", "order_id")),
    ("order_items", ForeignKey("item", "dishes", "object_id")),
)

CUSTOMER_CHAIN = (
    _input_table("customer", primary_key=("c_custkey",)),
    _input_table(
        "orders",
        primary_key=("o_orderkey",),
        foreign_keys=(ForeignKey("o_custkey", "customer", "c_custkey", "cascade"),),
    ),
    _input_table(
        "lineitem",
        foreign_keys=(ForeignKey("l_orderkey", "orders", "o_orderkey", "cascade"),),
    ),
)


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key values that would violate a primary key or unique constraint if the raw tables were loaded."""

    def find_violations(table: Table) -> DataFrame:
        violations = find_duplicate_keys(
            read_input(spark, data_dir, table.name),
            table.match_key,
            primary=bool(table.primary_key),
        )
        first_key, second_key, *_ = *table.match_key, "NULL"
        return violations.selectExpr(
            f"'{table.name}' AS table_name",
            f"string({first_key}) AS key_1",
            f"string({second_key}) AS key_2",
            "problem",
            "row_count",
        )

    return reduce(DataFrame.union, map(find_violations, KEYED_INPUTS))


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orphaned foreign key values in the payroll and delivery tables."""

    def find_violations(child_table: str, fk: ForeignKey) -> DataFrame:
        if child_table == "order_items":
            child_df = read_input(spark, data_dir, "food_orders").selectExpr(
                "explode(order_items.item) AS item"
            )
        else:
            child_df = read_input(spark, data_dir, child_table)
        orphans = find_orphan_keys(
            child_df,
            fk.column,
            read_input(spark, data_dir, fk.parent),
            fk.parent_column,
        )
        return orphans.selectExpr(
            f"'{child_table}.{fk.column}' AS reference_name",
            "string(missing_value)",
            "row_count",
        )

    return reduce(
        DataFrame.union,
        (find_violations(child_table, fk) for child_table, fk in INPUT_LINKS),
    )


def delete_debtors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete customers with a negative balance, cascade to orders and line items, and count remaining rows per key."""
    input_dfs = {
        table.name: read_input(spark, data_dir, table.name) for table in CUSTOMER_CHAIN
    }
    with open_warehouse(spark, output_dir).change() as txn:
        txn.replace_all(
            delete(input_dfs, CUSTOMER_CHAIN, "customer", F.col("c_acctbal") < 0)
        )

    def count_remaining_rows(table: Table) -> DataFrame:
        name_expr = f"'{table.name}' AS table_name"
        if table.primary_key:
            return txn.read(table.name).selectExpr(
                name_expr, f"{table.primary_key[0]} AS row_key", "1L AS row_count"
            )
        counts_by_parent = (
            txn.read(table.name)
            .groupBy(F.col(table.foreign_keys[0].column).alias("row_key"))
            .count()
        )
        return counts_by_parent.selectExpr(name_expr, "row_key", "count AS row_count")

    return reduce(DataFrame.union, map(count_remaining_rows, CUSTOMER_CHAIN))
