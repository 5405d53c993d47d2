"""Delivery jobs that use only the order store. ``books_dir`` is the ``output_dir`` of the jobs that populated it."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans.delivery import books
from tallyloom.plans.delivery.books import OrderBooks
from tallyloom.plans.delivery.tables import ORDERS, STATUSES
from tallyloom.sources.warehouse import existing_warehouse


def book_payment(
    spark: SparkSession,
    books_dir: str,
    order_id: int,
    payment_sum: Decimal,
    booked_at: datetime | None = None,
) -> DataFrame:
    """Record a payment for an order at ``booked_at`` (default: now) and return it with its generated ID."""
    return books.book_payment(
        existing_warehouse(spark, books_dir),
        order_id,
        payment_sum,
        booked_at or datetime.now(),
    )


def bucket_by_order(
    spark: SparkSession, books_dir: str, buckets: int | None = None
) -> DataFrame:
    """Bucket or rebucket the stored orders and statuses by ``order_id`` and return their row counts."""
    with existing_warehouse(spark, books_dir).change() as txn:
        books.arrange_by_order(txn, buckets)
    return txn.row_counts({table.name: table.name for table in (ORDERS, STATUSES)})


def latest_status(
    spark: SparkSession,
    books_dir: str,
    user_id: str | None = None,
    city_id: int | None = None,
) -> DataFrame:
    """Return each stored order with exactly one current status."""
    return _load_order_store(spark, books_dir).only(user_id, city_id).latest_status()


def statuses_at_latest_time(
    spark: SparkSession,
    books_dir: str,
    user_id: str | None = None,
    city_id: int | None = None,
) -> DataFrame:
    """Return each stored order with all statuses set at its latest status timestamp."""
    return (
        _load_order_store(spark, books_dir)
        .only(user_id, city_id)
        .statuses_at_latest_time()
    )


def unpaid_orders(
    spark: SparkSession,
    books_dir: str,
    user_id: str | None = None,
    city_id: int | None = None,
) -> DataFrame:
    """Count the stored orders in each city that have a status but were never paid."""
    return (
        _load_order_store(spark, books_dir)
        .only(user_id, city_id)
        .unpaid_by_city()
        .drop("status_rows")
    )


def unpaid_status_rows(
    spark: SparkSession,
    books_dir: str,
    user_id: str | None = None,
    city_id: int | None = None,
) -> DataFrame:
    """Count the stored status rows of unpaid orders in each city."""
    return (
        _load_order_store(spark, books_dir)
        .only(user_id, city_id)
        .unpaid_by_city()
        .drop("unpaid_orders")
    )


def payment_ranges(
    spark: SparkSession, books_dir: str, city_id: int | None = None
) -> DataFrame:
    """Return the maximum and minimum stored payment per city."""
    return _load_order_store(spark, books_dir).only(city_id=city_id).payment_ranges()


def city_overview(spark: SparkSession, books_dir: str) -> DataFrame:
    """Summarise each city's unpaid orders, payment range and currently paid orders."""
    return _load_order_store(spark, books_dir).city_overview()


def find_order(spark: SparkSession, books_dir: str, order_id: int) -> DataFrame:
    """Look up a stored order and its current status, scanning only its bucket."""
    return _load_order_store(spark, books_dir).of_orders(order_id).order_states()


def _load_order_store(spark: SparkSession, books_dir: str) -> OrderBooks:
    return OrderBooks.of(existing_warehouse(spark, books_dir).current())
