"""Micro-batch handlers for delivery orders and status updates."""

from pyspark.sql import DataFrame

from tallyloom.plans.delivery.order_reports import CURRENT_STATUS, get_daily_city_sales
from tallyloom.plans.delivery.tables import PAID_STATUS, STATUSES
from tallyloom.schema import Table
from tallyloom.sources.warehouse import Transaction
from tallyloom.streaming.running_table import IncrementalTable

CITY_SALES = IncrementalTable(
    Table(
        "city_sales",
        {
            "order_day": "date",
            "city_name": "string",
            "order_count": "bigint",
            "sales_total": "decimal(22,2)",
        },
    ),
    """SELECT order_day, city_name, sum(order_count) AS order_count,
              CAST(sum(sales_total) AS decimal(22,2)) AS sales_total
       FROM {rows} GROUP BY order_day, city_name""",
)

CURRENT_STATUSES = IncrementalTable(
    Table("current_statuses", {**STATUSES.columns, "is_paid": "boolean"}),
    f"""SELECT order_id, latest.status_id, latest.status_name, latest.status_dt, is_paid
        FROM (SELECT order_id, {CURRENT_STATUS} AS latest, bool_or(is_paid) AS is_paid FROM {{rows}} GROUP BY ALL)""",
)


def count_sales(change: Transaction, orders: DataFrame) -> None:
    """Add ``orders`` to the daily city totals by order date, however late they arrive."""
    CITY_SALES.upsert(change, get_daily_city_sales(orders), premerged=True)


def track_statuses(change: Transaction, statuses: DataFrame) -> None:
    """Upsert each order's latest status and whether it has ever been paid."""
    valid_df = statuses.filter("order_id IS NOT NULL AND status_name IS NOT NULL")
    CURRENT_STATUSES.upsert(
        change, valid_df.selectExpr("*", f"status_id <=> {PAID_STATUS} AS is_paid")
    )
