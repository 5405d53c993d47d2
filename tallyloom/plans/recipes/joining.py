"""Joins, lookups and subqueries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.containment import join_within
from tallyloom.operators.joins import join_aggregate, join_as_of, lookup, lookup_first
from tallyloom.plans.cafes.entities import RESTAURANT_KEY
from tallyloom.plans.cafes.queries import read_restaurants
from tallyloom.plans.cafes.sql import CAFE_ENTITIES, CONTAINMENT
from tallyloom.plans.delivery.dish_reports import explode_price_versions
from tallyloom.plans.delivery.sql import LINES, PRICES, TYPED_USERS
from tallyloom.plans.delivery.users import cast_users
from tallyloom.sources.inputs import read_input, read_inputs


def priced_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join work logs to employees and projects, and compute each log's cost at the current rate."""
    logs, employees, projects = read_inputs(
        spark, data_dir, "work_logs", "employees", "projects"
    )
    joined = logs.join(employees, logs.employee_id == employees.id).join(
        projects, logs.project_id == projects.id
    )
    return joined.selectExpr(
        "project_id",
        "is_active",
        "employee_name",
        "work_date",
        "bigint(work_hours) * rate AS cost",
    )


PRICED_LOGS = """
SELECT project_id, is_active, employee_name, work_date, work_hours::BIGINT * rate AS cost
FROM work_logs JOIN employees e ON e.id = employee_id JOIN projects p ON p.id = project_id
"""


def hours_per_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join employees to their total hours, which are null for employees with no logs."""
    employees, logs = read_inputs(spark, data_dir, "employees", "work_logs")
    hours = logs.groupBy(F.col("employee_id").alias("id")).agg(
        F.sum("work_hours").alias("hours")
    )
    return employees.join(hours, "id", "left").select("id", "employee_name", "hours")


HOURS_OF_EVERYONE = """
SELECT id, employee_name, sum(work_hours)::BIGINT AS hours
FROM employees LEFT JOIN work_logs ON employee_id = id GROUP BY 1, 2
"""


def competitor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each chain's competitors (same type, different name) with two aggregations instead of a self-join.

    To find the best match rather than count the matches, see :mod:`tallyloom.operators.nearest`.
    """
    chains = (
        read_restaurants(spark, data_dir)
        .groupBy("cafe_name", "cafe_type")
        .agg(F.count("*").alias("places"))
    )
    totals = chains.groupBy("cafe_type").agg(F.sum("places").alias("of_type"))
    return join_aggregate(chains, totals, ["cafe_type"]).selectExpr(
        "cafe_name", "cafe_type", "of_type - places AS rivals"
    )


RIVAL_COUNTS = f"""
WITH {CAFE_ENTITIES}
SELECT DISTINCT cafe_name, cafe_type,
       (SELECT count(*) FROM restaurants b WHERE b.cafe_type = a.cafe_type AND b.cafe_name != a.cafe_name) AS rivals
FROM restaurants a
"""


def ordered_dishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dishes ordered at least once, using a semi join.

    The right side is deduplicated first because Spark cannot split a skewed key on that side.
    """
    dishes, orders = read_inputs(spark, data_dir, "dishes", "food_orders")
    ordered_dish_ids = orders.select(
        F.explode("order_items.item").alias("object_id")
    ).distinct()
    return dishes.join(ordered_dish_ids, "object_id", "left_semi").select(
        "object_id", "dish_name"
    )


ORDERED_DISHES = f"WITH {LINES} SELECT object_id, dish_name FROM dishes WHERE object_id IN (SELECT item FROM lines)"


def orders_without_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders with no status, using an anti join instead of a correlated ``count(*) = 0`` subquery."""
    orders, statuses = read_inputs(spark, data_dir, "food_orders", "order_statuses")
    return orders.join(
        statuses.select("order_id").distinct(), "order_id", "left_anti"
    ).select("order_id", "order_dt")


ORDERS_WITHOUT_STATUS = "SELECT order_id, order_dt FROM food_orders ANTI JOIN order_statuses USING (order_id)"


def logs_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each log's employee name, like a correlated scalar subquery. A duplicate employee ID fails the job."""
    logs, employees = read_inputs(spark, data_dir, "work_logs", "employees")
    names = employees.withColumnRenamed("id", "employee_id")
    return lookup(
        logs.select("employee_id", "work_date", "work_hours"),
        names,
        ["employee_id"],
        "employee_name",
    )


LOGS_WITH_NAMES = """
SELECT employee_id, work_date, work_hours, (SELECT employee_name FROM employees WHERE id = employee_id) AS employee_name
FROM work_logs
"""


def first_order_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the timestamp of each user's first order, like a correlated subquery with ``LIMIT 1``."""
    raw_users, orders = read_inputs(spark, data_dir, "food_users", "food_orders")
    return lookup_first(
        cast_users(raw_users).select("user_id"),
        orders,
        ["user_id"],
        "order_dt",
        order_by="order_id",
    )


FIRST_ORDER_TIMES = f"""
WITH {TYPED_USERS}
SELECT user_id, (SELECT order_dt FROM food_orders o WHERE o.user_id = u.user_id ORDER BY order_id LIMIT 1) AS order_dt
FROM users u
"""


def lines_with_valid_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order line to every price version valid on the order date (point-in-time join)."""
    orders, dishes = read_inputs(spark, data_dir, "food_orders", "dishes")
    order_lines = orders.selectExpr(
        "order_id", "date(order_dt) AS order_day", "explode(order_items.item) AS item"
    )
    price_versions = explode_price_versions(dishes).selectExpr(
        "object_id AS item",
        "price",
        "date(date_begin) AS valid_from",
        "date(date_end) AS valid_to",
    )
    return join_as_of(order_lines, price_versions, "item", "order_day")


LINES_WITH_VALID_PRICES = f"""
WITH {LINES}, {PRICES}
SELECT order_id, order_dt::DATE AS order_day, item, price FROM lines JOIN prices ON object_id = item
WHERE order_day BETWEEN date_begin::DATE AND coalesce(date_end::DATE, 'infinity')
"""


def restaurants_in_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restaurants strictly inside a named district, using a spatial inner join."""
    districts = read_input(spark, data_dir, "cafe_districts").filter(
        "district_name IS NOT NULL"
    )
    return join_within(
        read_restaurants(spark, data_dir).select(*RESTAURANT_KEY),
        districts,
        "district_geom",
    )


RESTAURANTS_IN_DISTRICTS = (
    f"WITH {CAFE_ENTITIES}, {CONTAINMENT} SELECT DISTINCT * EXCLUDE (area) FROM inside"
)


def city_order_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's share of all orders, using a scalar subquery for the total."""
    city_counts = (
        read_input(spark, data_dir, "food_orders")
        .groupBy("city_id")
        .agg(F.count("*").alias("orders"))
    )
    return city_counts.withColumn(
        "share", F.col("orders") / city_counts.agg(F.sum("orders")).scalar()
    )


CITY_ORDER_SHARES = """
SELECT city_id, count(*) AS orders, count(*) / (SELECT count(*) FROM food_orders) AS share FROM food_orders GROUP BY 1
"""


def main_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employees who logged over 25% of a project's hours, reusing an intermediate result like a CTE."""
    logs = read_input(spark, data_dir, "work_logs")
    contributions = logs.groupBy("project_id", "employee_id").agg(
        F.sum("work_hours").alias("hours")
    )
    totals = contributions.groupBy("project_id").agg(
        F.sum("hours").alias("project_hours")
    )
    return join_aggregate(contributions, totals, ["project_id"]).filter(
        "4 * hours > project_hours"
    )


MAIN_CONTRIBUTORS = """
SELECT project_id, employee_id, sum(work_hours)::BIGINT AS hours,
       (sum(hours) OVER (PARTITION BY project_id))::BIGINT AS project_hours
FROM work_logs GROUP BY 1, 2 QUALIFY 4 * hours > project_hours
"""
