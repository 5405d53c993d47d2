"""Full migration of the delivery service's database in a single transaction."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import join_aggregate
from tallyloom.plans.delivery import dish_reports, orders, payments, status_log, users
from tallyloom.plans.delivery.tables import (
    ORDER_LINES,
    ORDERS,
    PAYMENTS,
    STATUSES,
    TASTE_REPORT,
    USERS,
)
from tallyloom.session import run_concurrently
from tallyloom.sources.deliveries import claim_new_files
from tallyloom.sources.inputs import read_inputs
from tallyloom.sources.partitioned import REJECTED
from tallyloom.sources.warehouse import Transaction, Version, Warehouse

INPUTS = ("food_orders", "order_statuses", "food_users", "dishes")


def migrate(
    warehouse: Warehouse, data_dir: str, run_time: datetime, log_year: int
) -> None:
    """Renumber orders, cast user columns, record payments, partition the status log and rebuild the taste report.

    The log is partitioned by quarter of ``log_year`` regardless of the run date; rows from other years are quarantined.
    All tables are committed atomically. A rerun with the same files and arguments is a no-op. Any other run rebuilds
    the tables from the inputs, so no order is renumbered twice and no payment is duplicated.
    """
    with warehouse.change() as txn:
        new_files = [
            claim_new_files(
                txn, data_dir, name, f"migration of {log_year} at {run_time}"
            )
            for name in INPUTS
        ]
        if any(new_files) or ORDER_LINES.name not in txn.tables:
            _rebuild(txn, data_dir, run_time, log_year)


def summarize_migrated_orders(snapshot: Version, year: int) -> DataFrame:
    """Return each order with its old key, total paid and counts of related user, line, payment and status rows."""

    def aggregate_by_order(df: DataFrame, *agg_exprs: str) -> DataFrame:
        return df.groupBy("order_id").agg(*map(F.expr, agg_exprs))

    line_counts = aggregate_by_order(
        snapshot.read(ORDER_LINES.name), "count(*) AS line_count"
    )
    payment_totals = aggregate_by_order(
        snapshot.read(PAYMENTS.name),
        "count(*) AS payment_count",
        "sum(payment_sum) AS paid_total",
    )
    status_counts = aggregate_by_order(
        status_log.build_quarterly_log(year).read_all(snapshot),
        f"count_if(partition_name != '{REJECTED}') AS logged_statuses",
        f"count_if(partition_name = '{REJECTED}') AS rejected_statuses",
    )
    joined = snapshot.read(ORDERS.name).join(snapshot.read(orders.KEY_MAP), "order_id")
    for totals in (line_counts, payment_totals, status_counts):
        joined = joined.join(totals, "order_id", "left")
    users_with_id = snapshot.read(USERS.name).filter("user_id IS NOT NULL")
    user_counts = users_with_id.groupBy("user_id").agg(F.expr("count(*) AS user_rows"))
    count_cols = ["user_rows", "line_count", "payment_count"]
    status_cols = ["logged_statuses", "rejected_statuses"]
    summary = join_aggregate(joined, user_counts, ["user_id"], "left").fillna(
        0, count_cols + status_cols
    )
    return summary.select(
        "old_order_id", "order_id", *count_cols, "paid_total", *status_cols
    )


def _rebuild(
    txn: Transaction, data_dir: str, run_time: datetime, log_year: int
) -> None:
    raw_orders, statuses, raw_users, dishes = read_inputs(txn.spark, data_dir, *INPUTS)
    txn.drop(PAYMENTS.name)
    typed_users = users.migrate_users(txn, raw_users)
    orders.renumber_orders(txn, raw_orders, statuses)
    renumbered_orders = txn.read(ORDERS.name)
    order_lines = renumbered_orders.selectExpr(
        "order_id", "posexplode(order_items) AS (position, line)"
    )
    order_lines = order_lines.selectExpr(
        "order_id", "position + 1 AS line_no", "line.*"
    )
    taste_report = dish_reports.taste_by_age(
        renumbered_orders, dishes, typed_users, run_time.date()
    )

    def rebuild_payments_and_status_log() -> None:
        payments.settle_payments(txn, renumbered_orders, run_time)
        status_log.build_quarterly_log(log_year).rebuild(
            txn, status_log.with_log_date(txn.read(STATUSES.name))
        )

    run_concurrently(
        txn.spark,
        rebuild_payments_and_status_log,
        lambda: txn.replace(ORDER_LINES.name, ORDER_LINES.conform(order_lines)),
        lambda: txn.replace(TASTE_REPORT, taste_report, [USERS.name]),
    )
