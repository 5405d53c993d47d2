"""Reports on orders, statuses and payments. Status rows are aggregated per order before joining."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.dates import in_period, timestamp_literal
from tallyloom.operators.filters import equals_or_not_null
from tallyloom.plans.delivery.tables import PAID_STATUS

_ORDER_COLUMNS = ["order_id", "user_id", "order_dt", "final_cost"]

CURRENT_STATUS = """min(struct(
    status_dt IS NOT NULL, TIMESTAMP_NTZ '1970-01-01 00:00:00' - status_dt,
    status_id IS NULL, -bigint(status_id), status_name, status_id, status_dt))"""
"""Aggregate that selects the latest status (null timestamps rank latest), breaking ties by highest ID, then lowest name."""

# Accepted datetime formats for period bounds.
PERIOD_FORMATS = ("%d.%m.%Y %H-%M-%S", "%d.%m.%Y %H:%M:%S", "%d.%m.%Y")


def latest_status(
    orders: DataFrame, statuses: DataFrame, user_id: str | None = None
) -> DataFrame:
    """Return each order with exactly one current status, optionally for one user. Null status names are ignored."""
    named_statuses = statuses.filter("status_name IS NOT NULL")
    orders, named_statuses = _filter_orders_and_statuses(
        orders, named_statuses, "user_id", user_id
    )
    current_statuses = named_statuses.groupBy("order_id").agg(
        F.expr(f"{CURRENT_STATUS}.status_name AS status_name")
    )
    return orders.select(*_ORDER_COLUMNS).join(current_statuses, "order_id")


def statuses_at_latest_time(
    orders: DataFrame, statuses: DataFrame, user_id: str | None = None
) -> DataFrame:
    """Return each order with all named statuses set at its latest status timestamp, optionally for one user."""
    orders, statuses = _filter_orders_and_statuses(orders, statuses, "user_id", user_id)
    # The rank filter is pushed below the shuffle, so each task emits only its latest rows per order.
    recency_rank = F.expr("rank() OVER (PARTITION BY order_id ORDER BY status_dt DESC)")
    latest = (
        statuses.filter("status_dt IS NOT NULL")
        .withColumn("recency", recency_rank)
        .filter("recency = 1")
    )
    return orders.join(latest.filter("status_name IS NOT NULL"), "order_id").select(
        *_ORDER_COLUMNS, "status_name"
    )


def get_payment_states(statuses: DataFrame) -> DataFrame:
    """Return the ``status_rows`` count and ``unpaid`` flag for each order that has a status."""
    return statuses.groupBy("order_id").agg(
        F.expr("count(*) AS status_rows"),
        F.expr(f"NOT bool_or(status_id <=> {PAID_STATUS}) AS unpaid"),
    )


def unpaid_by_city(
    orders: DataFrame, statuses: DataFrame, city_id: int | None = None
) -> DataFrame:
    """Count ``unpaid_orders`` (with a status but never paid) and their ``status_rows``, per city or for one city."""
    orders, statuses = _filter_orders_and_statuses(
        orders.filter("city_id IS NOT NULL"), statuses, "city_id", city_id
    )
    joined = orders.join(
        get_payment_states(statuses).filter("unpaid"), "order_id", "left"
    )
    return joined.groupBy("city_id").agg(
        F.expr("count(unpaid) AS unpaid_orders"),
        F.expr("coalesce(sum(status_rows), 0) AS status_rows"),
    )


def order_states(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return every order with its ``status_rows`` count, current ``status_name`` and ``unpaid`` flag.

    ``latest_rows`` counts the named statuses set at the order's latest status timestamp. The log is scanned once.
    """
    name_filter = "FILTER (WHERE status_name IS NOT NULL)"
    states_by_timestamp = statuses.groupBy("order_id", "status_dt").agg(
        F.expr("count(*) AS status_rows"),
        F.expr(f"count(*) {name_filter} AS named_rows"),
        F.expr(f"{CURRENT_STATUS} {name_filter} AS current"),
        F.expr(f"bool_or(status_id <=> {PAID_STATUS}) AS paid"),
    )
    states = states_by_timestamp.groupBy("order_id").agg(
        F.expr("sum(status_rows) AS status_rows"),
        F.expr("min(current).status_name AS status_name"),
        F.expr("max_by(named_rows, status_dt) AS latest_rows"),
        F.expr("NOT bool_or(paid) AS unpaid"),
    )
    order_details = orders.select(
        "order_id", "user_id", "city_id", "order_dt", "final_cost"
    )
    return order_details.join(states, "order_id", "left").fillna(
        {"status_rows": 0, "latest_rows": 0, "unpaid": False}
    )


def payment_ranges(orders: DataFrame, city_id: int | None = None) -> DataFrame:
    """Return the maximum and minimum recorded payment per city, optionally filtered to one city."""
    payments = orders.filter(equals_or_not_null("city_id", city_id)).selectExpr(
        "city_id", "inline_outer(payments)"
    )
    return payments.groupBy("city_id").agg(
        *(
            F.expr(
                f"{agg}(payment_sum) FILTER (WHERE payment_id IS NOT NULL) AS {agg}_payment"
            )
            for agg in ("max", "min")
        )
    )


def get_daily_city_sales(orders: DataFrame) -> DataFrame:
    """Return the ``order_count`` and ``sales_total`` per day and city name."""
    valid_orders = orders.filter("city_name IS NOT NULL AND order_dt IS NOT NULL")
    return valid_orders.groupBy(F.expr("date(order_dt) AS order_day"), "city_name").agg(
        F.expr("count(*) AS order_count"), F.expr("sum(final_cost) AS sales_total")
    )


def rank_cities_by_day(orders: DataFrame) -> DataFrame:
    """Rank cities by descending sales within each day."""
    return _rank_by_sales(get_daily_city_sales(orders).drop("order_count"), "order_day")


def rank_cities(orders: DataFrame, start: str, end: str) -> DataFrame:
    """Rank cities by sales from ``start`` (inclusive) to ``end`` (exclusive), both given as day-first strings."""
    period_orders = orders.filter("city_name IS NOT NULL").filter(
        in_period("order_dt", _parse_period_bound(start), _parse_period_bound(end))
    )
    totals = period_orders.groupBy("city_name").agg(
        F.expr("sum(final_cost) AS sales_total")
    )
    return _rank_by_sales(
        totals.select(
            timestamp_literal(_parse_period_bound(start)).alias("period_start"), "*"
        ),
        "period_start",
    )


def count_orders_by_user(orders: DataFrame, user_id: str | None = None) -> DataFrame:
    """Count orders per user, optionally filtered to one user."""
    return (
        orders.filter(equals_or_not_null("user_id", user_id))
        .groupBy("user_id")
        .agg(F.expr("count(*) AS order_count"))
    )


def get_order_time(orders: DataFrame, order_id: int) -> DataFrame:
    """Return the time at which the given order was placed."""
    return orders.filter(F.col("order_id") == order_id).select("order_id", "order_dt")


def get_orders_after_midnight(orders: DataFrame, today: date) -> DataFrame:
    """Return the orders placed strictly after the start of ``today``."""
    return orders.filter(F.col("order_dt") > timestamp_literal(today)).select(
        "order_id", "order_dt"
    )


def _filter_orders_and_statuses(
    orders: DataFrame, statuses: DataFrame, column: str, value: object
) -> tuple[DataFrame, DataFrame]:
    """Return the orders where ``column`` equals ``value``, and their statuses. Skip filtering if ``value`` is None."""
    if value is None:
        return orders, statuses
    matching_orders = orders.filter(F.col(column) == value)
    return matching_orders, statuses.join(matching_orders, "order_id", "left_semi")


def _rank_by_sales(totals: DataFrame, period_col: str) -> DataFrame:
    sort_order = "sales_total DESC NULLS FIRST, city_name"
    return totals.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {period_col} ORDER BY {sort_order}) AS place",
    )


def _parse_period_bound(text: str) -> datetime:
    for fmt in PERIOD_FORMATS:
        try:
            return datetime.strptime(text, fmt)
        except ValueError:
            continue
    raise ValueError(
        f"{text!r} is not a day-first date or time, such as 31.12.2024 or 31.12.2024 18-30-00"
    )
