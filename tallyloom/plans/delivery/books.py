"""The delivery order store: orders, their status log and their payments, with rows co-located by order.

Orders and statuses are bucketed identically on ``order_id``, and appends preserve that layout. Status reports
therefore run per bucket without shuffling the log, and a point lookup scans only one bucket.
"""

from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.checks import IntegrityError
from tallyloom.plans.delivery import order_reports, payments
from tallyloom.plans.delivery.orders import KEY_MAP
from tallyloom.plans.delivery.tables import ORDERS, PAID_STATUS_NAME, PAYMENTS, STATUSES
from tallyloom.session import run_concurrently
from tallyloom.sources.buckets import Buckets
from tallyloom.sources.deliveries import claim_new_files
from tallyloom.sources.inputs import has_input, read_input
from tallyloom.sources.literals import from_rows
from tallyloom.sources.warehouse import Transaction, Version, Warehouse

# Fetch a user's orders by key lookup up to this many orders; above it, use a semi join with the log.
MAX_LOOKUPS = 100


def arrange_by_order(txn: Transaction, buckets: int | None = None) -> None:
    """Bucket the order and status tables by ``order_id``, rewriting any data stored in a different layout.

    ``buckets`` defaults to the current bucket count, or to the number of shuffle partitions for unbucketed tables.
    """
    bucket_spec = txn.buckets_of(ORDERS.name)
    num_buckets = buckets or (
        bucket_spec.count
        if bucket_spec
        else int(txn.spark.conf.get("spark.sql.shuffle.partitions"))
    )
    for table in (ORDERS, STATUSES):
        txn.arrange(table, Buckets("order_id", num_buckets))


def write_orders(
    txn: Transaction, orders: DataFrame, statuses: DataFrame, buckets: int | None = None
) -> None:
    """Append new ``orders`` and all ``statuses``, bucketed by ``order_id``. A status may arrive before its order."""
    arrange_by_order(txn, buckets)
    run_concurrently(
        txn.spark,
        lambda: insert_new_orders(txn, orders),
        lambda: txn.append(STATUSES, statuses),
    )
    txn.compact_fragmented()


def insert_new_orders(txn: Transaction, orders: DataFrame) -> None:
    """Insert orders with new keys. Fails if the store was renumbered, since its keys now identify different orders."""
    if KEY_MAP in txn.tables:
        raise IntegrityError(
            "these books were renumbered, so orders under their old keys cannot be added"
        )
    txn.append(
        ORDERS, orders.join(txn.read_or_empty(ORDERS), ORDERS.match_key, "left_anti")
    )


def ingest_payment_batch(
    warehouse: Warehouse, data_dir: str, run_time: datetime
) -> None:
    """Ingest new orders and payments from ``data_dir`` and commit them atomically with the resulting paid statuses.

    A batch may also include new status log files. Batches are numbered from 1. A batch with no new order files is
    not assigned a number, so reruns are idempotent.
    """
    with warehouse.change() as txn:
        arrange_by_order(txn)
        if has_input(txn.spark, data_dir, "order_statuses"):
            txn.adopt(
                STATUSES, *claim_new_files(txn, data_dir, "order_statuses", "statuses")
            )
        if claim_new_files(txn, data_dir, "food_orders", "payments"):
            orders = read_input(txn.spark, data_dir, "food_orders")
            run_concurrently(
                txn.spark,
                lambda: insert_new_orders(txn, orders),
                lambda: payments.ingest_payments(
                    txn, orders, txn.next_number("payment delivery"), run_time
                ),
            )
        txn.compact_fragmented()


def book_payment(
    warehouse: Warehouse, order_id: int, payment_sum: Decimal, booked_at: datetime
) -> DataFrame:
    """Record a payment with its paid status and return it.

    ``payment_no`` is null because the payment does not come from an order's ``payments`` array.
    """
    new_payment = from_rows(
        warehouse.spark, [(order_id, None, None, payment_sum)], PAYMENTS.columns
    )
    with warehouse.change() as txn:
        recorded_payment = payments.book_payments(txn, new_payment, booked_at)
        txn.compact_fragmented()
    return recorded_payment


@dataclass(frozen=True)
class OrderBooks:
    """Read-only reports on a snapshot of the order store. No input files are required."""

    orders: DataFrame
    statuses: DataFrame
    payments: DataFrame

    @classmethod
    def of(cls, snapshot: Version) -> "OrderBooks":
        """Load the tables from a snapshot written by any delivery job, bucketed or not."""
        orders = snapshot.read(ORDERS.name)
        # A sort-merge join on matching buckets needs no shuffle and is cheaper than broadcasting even a small table.
        orders = orders.hint("merge") if snapshot.buckets_of(ORDERS.name) else orders
        return cls(
            orders, snapshot.read_or_empty(STATUSES), snapshot.read_or_empty(PAYMENTS)
        )

    def of_orders(self, *order_ids: int) -> "OrderBooks":
        """Filter to the given order IDs. Bucket pruning and Parquet statistics skip unrelated data."""
        id_filter = F.col("order_id").isin(*order_ids)
        return OrderBooks(
            *(
                df.filter(id_filter)
                for df in (self.orders, self.statuses, self.payments)
            )
        )

    def only(
        self, user_id: str | None = None, city_id: int | None = None
    ) -> "OrderBooks":
        """Filter orders by user, city or both. Keep all orders if neither is given."""
        orders = (
            self.orders
            if city_id is None
            else self.orders.filter(F.col("city_id") == city_id)
        )
        if user_id is not None:
            orders = orders.filter(F.col("user_id") == user_id)
            keys = orders.select("order_id").orderBy("order_id").take(MAX_LOOKUPS + 1)
            if len(keys) <= MAX_LOOKUPS:
                return self.of_orders(*(key for (key,) in keys))
        elif city_id is None:
            return self
        return OrderBooks(
            orders,
            *(
                df.join(orders, "order_id", "semi")
                for df in (self.statuses, self.payments)
            ),
        )

    def latest_status(self) -> DataFrame:
        """Return each order with exactly one current status."""
        return order_reports.latest_status(self.orders, self.statuses)

    def statuses_at_latest_time(self) -> DataFrame:
        """Return each order with all statuses set at its latest status timestamp."""
        return order_reports.statuses_at_latest_time(self.orders, self.statuses)

    def unpaid_by_city(self) -> DataFrame:
        """Count each city's ``unpaid_orders`` (with a status but never paid) and their ``status_rows``."""
        return order_reports.unpaid_by_city(self.orders, self.statuses)

    def order_states(self) -> DataFrame:
        """Return each order with its current status, status counts and unpaid flag."""
        return order_reports.order_states(self.orders, self.statuses)

    def payment_ranges(self) -> DataFrame:
        """Return the maximum and minimum stored payment per city."""
        agg_exprs = [
            F.expr(f"{agg}({agg}_payment) AS {agg}_payment") for agg in ("max", "min")
        ]
        amounts = self.payments.selectExpr(
            "order_id", "payment_sum AS max_payment", "payment_sum AS min_payment"
        )
        order_ranges = self.orders.filter("city_id IS NOT NULL").join(
            amounts.groupBy("order_id").agg(*agg_exprs), "order_id", "left"
        )
        return order_ranges.groupBy("city_id").agg(*agg_exprs)

    def city_overview(self) -> DataFrame:
        """Summarise each city's unpaid orders, payment range and orders currently in paid status (``latest_paid``)."""
        counts = (
            self.order_states()
            .groupBy("city_id")
            .agg(
                F.expr("count_if(unpaid) AS unpaid_orders"),
                F.expr("sum(IF(unpaid, status_rows, 0)) AS unpaid_status_rows"),
                F.expr(f"count_if(status_name = '{PAID_STATUS_NAME}') AS latest_paid"),
            )
        )
        return counts.join(self.payment_ranges(), "city_id").select(
            "city_id",
            "unpaid_orders",
            "unpaid_status_rows",
            "max_payment",
            "min_payment",
            "latest_paid",
        )
