"""Aggregations, window functions, sorts and unions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.operators.keys import add_row_numbers
from tallyloom.operators.ranking import filter_above_mean, top_n_per_group
from tallyloom.plans.delivery.dish_reports import explode_price_versions
from tallyloom.plans.delivery.order_reports import count_orders_by_user
from tallyloom.plans.delivery.sql import PRICES
from tallyloom.sources.inputs import read_input, read_inputs


def log_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute global aggregates of the work logs. Returns one row even if the table is empty."""
    return read_input(spark, data_dir, "work_logs").agg(
        F.count("*").alias("logs"),
        F.sum("work_hours").alias("hours"),
        F.avg("work_hours").alias("mean_hours"),
        F.min("work_date").alias("first_day"),
        F.max("work_date").alias("last_day"),
    )


LOG_TOTALS = """
SELECT count(*) AS logs, sum(work_hours)::BIGINT AS hours, avg(work_hours) AS mean_hours,
       min(work_date) AS first_day, max(work_date) AS last_day
FROM work_logs
"""


def discounts_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order counts and total discounts per city and device, grouping by a column and an expression."""
    grouped = read_input(spark, data_dir, "food_orders").groupBy(
        "city_id", F.lower("device_type").alias("device")
    )
    return grouped.agg(
        F.count("*").alias("orders"),
        (F.sum("total_cost") - F.sum("final_cost")).alias("given_away"),
    )


DISCOUNTS_BY_DEVICE = """
SELECT city_id, lower(device_type) AS device, count(*) AS orders,
       (sum(total_cost) - sum(final_cost))::DECIMAL(23, 2) AS given_away
FROM food_orders GROUP BY 1, 2
"""


def team_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of employees per project."""
    return (
        read_input(spark, data_dir, "work_logs")
        .groupBy("project_id")
        .agg(F.count_distinct("employee_id").alias("people"))
    )


TEAM_SIZES = (
    "SELECT project_id, count(DISTINCT employee_id) AS people FROM work_logs GROUP BY 1"
)


def distinct_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the order status log."""
    return read_input(spark, data_dir, "order_statuses").distinct()


DISTINCT_STATUSES = "SELECT DISTINCT * FROM order_statuses"


def price_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each dish's prices, oldest first, with an ordered string aggregate that keeps duplicates."""
    history = F.expr(
        "listagg(string(price), ' > ') WITHIN GROUP (ORDER BY date_begin NULLS LAST, price) AS prices"
    )
    return (
        explode_price_versions(read_input(spark, data_dir, "dishes"))
        .groupBy("object_id")
        .agg(history)
    )


PRICE_TRAILS = f"""
WITH {PRICES} SELECT object_id, string_agg(price, ' > ' ORDER BY date_begin, price) AS prices FROM prices GROUP BY 1
"""


def largest_order_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID and cost of each city's largest order (argmax), breaking ties by the highest order ID."""
    priced_orders = read_input(spark, data_dir, "food_orders").filter(
        "final_cost IS NOT NULL"
    )
    largest = priced_orders.groupBy("city_id").agg(
        F.max(F.struct("final_cost", "order_id")).alias("top")
    )
    return largest.select("city_id", "top.*")


LARGEST_ORDER_PER_CITY = """
SELECT DISTINCT ON (city_id) city_id, final_cost, order_id FROM food_orders WHERE final_cost IS NOT NULL
ORDER BY final_cost DESC, order_id DESC
"""


def above_average_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employees whose total hours exceed the mean of all employees' totals."""
    hours = (
        read_input(spark, data_dir, "work_logs")
        .groupBy("employee_id")
        .agg(F.sum("work_hours").alias("hours"))
    )
    return filter_above_mean(hours, "hours")


BUSY_EMPLOYEES = """
SELECT employee_id, sum(work_hours)::BIGINT AS hours FROM work_logs GROUP BY 1
QUALIFY hours * count(*) OVER () > sum(hours) OVER ()
"""


def top_sales_per_origin(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """Return the top ``places`` car sales by price for each country of origin (top N per group)."""
    sales = read_input(spark, data_dir, "car_sales_raw").select(
        "brand_origin", "id", "price"
    )
    return top_n_per_group(
        sales, ["brand_origin"], [F.desc_nulls_last("price"), "id"], places
    )


DEAREST_SALES_PER_ORIGIN = """
SELECT brand_origin, id, price, (row_number() OVER (PARTITION BY brand_origin ORDER BY price DESC, id))::INT AS place
FROM car_sales_raw QUALIFY place <= 3
"""


def users_by_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign users global row numbers by spending. An unpartitioned window would do this in a single task."""
    spending = (
        read_input(spark, data_dir, "food_orders")
        .groupBy("user_id")
        .agg(F.sum("final_cost").alias("spent"))
    )
    return add_row_numbers(
        spending, [F.desc_nulls_last("spent"), F.asc_nulls_last("user_id")], "place"
    )


USERS_BY_SPENDING = """
SELECT user_id, sum(final_cost)::DECIMAL(22, 2) AS spent, row_number() OVER (ORDER BY spent DESC, user_id) AS place
FROM food_orders GROUP BY 1
"""


def loyalty_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign users a global dense rank by order count, by numbering the distinct counts and joining them back."""
    counts = count_orders_by_user(read_input(spark, data_dir, "food_orders"))
    tiers = add_row_numbers(
        counts.select("order_count").distinct(), [F.desc("order_count")], "tier"
    )
    return counts.join(tiers, "order_count").select("user_id", "order_count", "tier")


LOYALTY_TIERS = """
SELECT user_id, count(*) AS order_count, dense_rank() OVER (ORDER BY order_count DESC) AS tier
FROM food_orders WHERE user_id IS NOT NULL GROUP BY 1
"""


def monthly_city_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's monthly order count alongside its previous count, using ``lag``.

    Aggregating first means a window partition holds one row per month rather than one per order.
    """
    orders = read_input(spark, data_dir, "food_orders").filter("order_dt IS NOT NULL")
    monthly_counts = orders.groupBy(
        "city_id", F.trunc("order_dt", "month").alias("month_start")
    ).agg(F.count("*").alias("orders"))
    return monthly_counts.withColumn(
        "orders_before",
        F.lag("orders").over(Window.partitionBy("city_id").orderBy("month_start")),
    )


MONTHLY_CITY_GROWTH = """
SELECT city_id, date_trunc('month', order_dt)::DATE AS month_start, count(*) AS orders,
       lag(count(*)) OVER (PARTITION BY city_id ORDER BY month_start) AS orders_before
FROM food_orders WHERE order_dt IS NOT NULL GROUP BY 1, 2
"""


def employees_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort employees on multiple keys, treating null as the largest value as many databases do.

    By default, Spark treats null as the smallest value.
    """
    employees = read_input(spark, data_dir, "employees")
    return employees.orderBy(
        F.desc_nulls_first("rate"), F.asc_nulls_last("employee_name"), "id"
    )


EMPLOYEES_BY_RATE = "SELECT * FROM employees ORDER BY rate DESC NULLS FIRST, employee_name NULLS LAST, id"


def largest_orders(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Return the top ``places`` orders by cost, without selecting the cost. Each task keeps only its local top N."""
    sorted_orders = read_input(spark, data_dir, "food_orders").orderBy(
        F.desc_nulls_last("final_cost"), "order_id"
    )
    return sorted_orders.select("order_id", "user_id").limit(places)


LARGEST_ORDERS = "SELECT order_id, user_id FROM food_orders ORDER BY final_cost DESC NULLS LAST, order_id LIMIT 10"


def all_cafe_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated union of cafe names. Spark's ``union`` alone keeps duplicates."""
    reports, menus = read_inputs(spark, data_dir, "cafe_reports", "cafe_menus")
    return reports.select("cafe_name").union(menus.select("cafe_name")).distinct()


ALL_CAFE_NAMES = (
    "SELECT cafe_name FROM cafe_reports UNION SELECT cafe_name FROM cafe_menus"
)
