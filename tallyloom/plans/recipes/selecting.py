"""Projections, filters, conditionals and casts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.dates import in_period
from tallyloom.sources.inputs import read_input


def order_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a column, a literal and an expression, using non-ASCII aliases that contain spaces."""
    return read_input(spark, data_dir, "food_orders").select(
        F.col("order_id").alias("Номер заказа"),
        F.lit("Доставка").alias("Вид услуги"),
        (F.col("total_cost") - F.col("final_cost")).alias("Сумма скидки"),
    )


ORDER_SLIPS = """
SELECT order_id AS "Номер заказа", 'Доставка' AS "Вид услуги", total_cost - final_cost AS "Сумма скидки"
FROM food_orders
"""


def unflagged_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unflagged logs with under 1 or over 12 hours, or a future work date.

    Under three-valued logic, rows with a null review flag are excluded.
    """
    hours = F.col("work_hours")
    is_anomalous = (
        (hours < 1) | (hours > 12) | (F.col("work_date") > F.to_date("logged_at"))
    )
    return read_input(spark, data_dir, "work_logs").filter(
        is_anomalous & ~F.col("required_review")
    )


UNFLAGGED_ODDITIES = """
SELECT * FROM work_logs
WHERE (work_hours < 1 OR work_hours > 12 OR work_date > logged_at::DATE) AND NOT required_review
"""


def changed_order_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dated orders whose city name is null or whose final cost differs from the total (null-safe)."""
    cost_changed = ~F.col("final_cost").eqNullSafe(F.col("total_cost"))
    orders = read_input(spark, data_dir, "food_orders")
    filtered_orders = orders.filter(
        F.col("order_dt").isNotNull() & (F.col("city_name").isNull() | cost_changed)
    )
    return filtered_orders.select("order_id", "city_name", "total_cost", "final_cost")


CHANGED_ORDER_COSTS = """
SELECT order_id, city_name, total_cost, final_cost FROM food_orders
WHERE order_dt IS NOT NULL AND (city_name IS NULL OR final_cost IS DISTINCT FROM total_cost)
"""


def terminal_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows with a terminal order status, using an ``IN`` predicate."""
    return read_input(spark, data_dir, "order_statuses").filter(
        F.col("status_name").isin("handed over", "called off")
    )


CLOSING_STATUSES = (
    "SELECT * FROM order_statuses WHERE status_name IN ('handed over', 'called off')"
)


def dishes_by_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter dishes with case-sensitive ``LIKE`` patterns, which Spark pushes down as prefix and substring filters."""
    dishes = read_input(spark, data_dir, "dishes").select(
        "object_id", "dish_name", "rest_id"
    )
    return dishes.filter(
        F.col("dish_name").like("napitok%") | F.col("dish_name").like("%salat%")
    )


DISHES_BY_PATTERN = """
SELECT object_id, dish_name, rest_id FROM dishes WHERE dish_name LIKE 'napitok%' OR dish_name LIKE '%salat%'
"""


def late_november_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return November work logged in December, using an inclusive date range and a half-open timestamp range."""
    worked_in_november = F.col("work_date").between(
        date(2024, 11, 1), date(2024, 11, 30)
    )
    logged_in_december = in_period("logged_at", date(2024, 12, 1), date(2025, 1, 1))
    return read_input(spark, data_dir, "work_logs").filter(
        worked_in_november & logged_in_december
    )


LATE_NOVEMBER_LOGS = """
SELECT * FROM work_logs WHERE strftime(work_date, '%Y-%m') = '2024-11' AND strftime(logged_at, '%Y-%m') = '2024-12'
"""


def order_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify orders by cost with ``CASE WHEN``. A null cost matches no condition and falls through to "large"."""
    cost = F.col("final_cost")
    size = F.when(cost < 500, "small").when(cost < 3000, "medium").otherwise("large")
    return read_input(spark, data_dir, "food_orders").select(
        "order_id", size.alias("size")
    )


ORDER_SIZES = """
SELECT order_id, CASE WHEN final_cost < 500 THEN 'small' WHEN final_cost < 3000 THEN 'medium' ELSE 'large' END AS size
FROM food_orders
"""


def converted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast order columns to other types.

    Spark truncates on a decimal-to-integer cast where many databases round, so the cost is rounded first.
    """
    order_date = F.col("order_dt").cast("date")
    return read_input(spark, data_dir, "food_orders").select(
        F.col("order_id").cast("string").alias("order_text"),
        order_date.alias("order_day"),
        order_date.cast("timestamp_ntz").alias("midnight"),
        F.round("final_cost").cast("bigint").alias("whole_cost"),
        F.col("city_id").cast("decimal(20,1)").alias("city_number"),
    )


CONVERTED_ORDERS = """
SELECT order_id::VARCHAR AS order_text, order_dt::DATE AS order_day, order_day::TIMESTAMP AS midnight,
       final_cost::BIGINT AS whole_cost, city_id::DECIMAL(20, 1) AS city_number
FROM food_orders
"""
