"""Write operations on the stored orders: reassigning keys and appending new orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.keys import add_row_numbers
from tallyloom.plans.delivery.tables import ORDERS, STATUSES, TRACED_ORDERS
from tallyloom.schema import Table
from tallyloom.session import run_concurrently
from tallyloom.sources.loading import insert_in_order, get_next_key, restart_sequence
from tallyloom.sources.warehouse import Transaction, Version

KEY_MAP = "order_key_map"
ORPHAN_STATUSES = Table("orphan_statuses", STATUSES.columns)


def renumber_orders(txn: Transaction, orders: DataFrame, statuses: DataFrame) -> None:
    """Assign sequential order keys from 1, sorted by old key, and propagate them to the status rows.

    Orphaned status rows keep their old key and go to a separate table, so it cannot be mistaken for a new key. The
    old-to-new key mapping is also stored, and the order sequence resumes after the last new key.
    """
    key_map = add_row_numbers(
        orders.selectExpr("order_id AS old_order_id"), ["old_order_id"], "order_id"
    )

    def remap_keys(df: DataFrame) -> DataFrame:
        return df.withColumnRenamed("order_id", "old_order_id").join(
            key_map, "old_order_id", "left"
        )

    flagged_statuses = remap_keys(statuses).withColumns(
        {
            "orphan": F.expr("order_id IS NULL"),
            "order_id": F.expr("coalesce(order_id, old_order_id)"),
        }
    )
    txn.drop(STATUSES.name, ORPHAN_STATUSES.name)
    run_concurrently(
        txn.spark,
        lambda: restart_sequence(txn, ORDERS, txn.replace(KEY_MAP, key_map)),
        lambda: txn.replace(ORDERS.name, ORDERS.conform(remap_keys(orders))),
        lambda: txn.route(
            flagged_statuses, F.col("orphan"), [STATUSES, ORPHAN_STATUSES]
        ),
    )


def summarize_renumbered_orders(snapshot: Version) -> DataFrame:
    """Return each renumbered order with its old key and the count of status rows referencing its new key."""
    counts = snapshot.read(STATUSES.name).groupBy("order_id").count()
    joined = (
        snapshot.read(ORDERS.name)
        .join(snapshot.read(KEY_MAP), "order_id")
        .join(counts, "order_id", "left")
    )
    return joined.selectExpr(
        "old_order_id",
        "order_id",
        "order_dt",
        "final_cost",
        "coalesce(count, 0) AS status_rows",
    )


def initialize_traced_orders(txn: Transaction, orders: DataFrame) -> None:
    """Initialise the traced orders table from ``orders``, preserving their keys."""
    stored_orders = txn.replace(
        TRACED_ORDERS.name,
        TRACED_ORDERS.conform(orders.selectExpr("*", "order_id AS source_order_id")),
    )
    restart_sequence(txn, TRACED_ORDERS, stored_orders)


def append_orders(txn: Transaction, new_orders: DataFrame) -> None:
    """Append orders with consecutive keys from the table's sequence, oldest first. Existing orders are skipped."""
    source_orders = new_orders.withColumnRenamed("order_id", "source_order_id")
    orders_to_insert = source_orders.join(
        txn.read_or_empty(TRACED_ORDERS), TRACED_ORDERS.match_key, "left_anti"
    )
    insert_in_order(
        txn, TRACED_ORDERS, orders_to_insert, ["order_dt", "source_order_id"]
    )


def flag_appended_orders(before: Version, after: Version) -> DataFrame:
    """Return all traced orders, with an ``appended`` flag for those added since the ``before`` snapshot."""
    appended_expr = f"order_id >= {get_next_key(before, TRACED_ORDERS)} AS appended"
    return after.read(TRACED_ORDERS.name).selectExpr(
        "source_order_id",
        "order_id",
        appended_expr,
        "order_dt",
        "discount",
        "final_cost",
    )
