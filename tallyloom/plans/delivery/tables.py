"""Warehouse table definitions for the delivery service."""

from tallyloom.schema import ForeignKey, Table
from tallyloom.sources.inputs import INPUT_COLUMNS

PAID_STATUS, PAID_STATUS_NAME = 2, "paid"

USERS = Table(
    "users",
    {
        "user_id": "string",
        "first_name": "string",
        "last_name": "string",
        "city_id": "int",
        "gender": "string",
        "birth_date": "timestamp_ntz",
        "registration_date": "timestamp_ntz",
        "bad_columns": "string",
    },
)

ORDERS = Table(
    "orders", INPUT_COLUMNS["food_orders"], primary_key=("order_id",), serial="order_id"
)

TRACED_ORDERS = Table(
    "traced_orders",
    {"source_order_id": "bigint", **ORDERS.columns},
    primary_key=("order_id",),
    natural_key=("source_order_id",),
    serial="order_id",
)
"""Orders with their source id retained for lineage."""

ORDER_LINES = Table(
    "order_lines",
    {"order_id": "bigint", "line_no": "int", "item": "string", "quantity": "bigint"},
)

STATUSES = Table(
    "order_statuses",
    INPUT_COLUMNS["order_statuses"],
    foreign_keys=(ForeignKey("order_id", ORDERS.name, "order_id"),),
    defaults={"status_name": "NULL", "status_dt": "localtimestamp()"},
)

PAYMENTS = Table(
    "payments",
    {
        "order_id": "bigint",
        "payment_no": "int",
        "payment_id": "bigint",
        "payment_sum": "decimal(12,2)",
    },
    natural_key=("order_id", "payment_no"),
    serial="payment_id",
)

PAYMENT_LEDGER = Table(
    "payment_ledger",
    {
        "order_id": "bigint",
        "payment_no": "int",
        "delivery": "int",
        "source_payment_id": "bigint",
        "outcome": "string",
    },
)
"""Audit log of each payment's batch, source id and outcome (``kept``, ``renumbered`` or ``booked``)."""

STATUS_LOG = Table(
    "status_log",
    {"log_id": "bigint", **STATUSES.columns, "log_date": "date"},
    primary_key=("log_id",),
    serial="log_id",
)

TASTE_REPORT = "reports.taste_by_age"
