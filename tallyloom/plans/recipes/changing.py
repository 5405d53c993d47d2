"""Recipes for updates, upserts, deletes, schema changes, surrogate keys and constraint checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.dates import parse_day_first_timestamp
from tallyloom.functions.text import enum_ordinal
from tallyloom.operators.checks import (
    find_duplicate_keys,
    find_orphan_keys,
    find_rule_violations,
)
from tallyloom.operators.keys import add_row_numbers, uuid_key
from tallyloom.operators.mutations import (
    add_column,
    delete,
    evaluate_delete_requests,
    cast_columns,
    update,
    upsert,
)
from tallyloom.operators.ranking import latest_per_key
from tallyloom.plans.cafes import entities
from tallyloom.plans.cafes.sql import CAFE_ENTITIES
from tallyloom.plans.cafes.tables import CAFE_TYPES
from tallyloom.plans.delivery.sql import LINES, TYPED_USERS
from tallyloom.plans.delivery.users import cast_users
from tallyloom.plans.payroll.reports import PAYABLE
from tallyloom.plans.payroll.tables import LOGS, POSTED, PROJECTS
from tallyloom.plans.rail.feed import MESSAGE_RULES
from tallyloom.plans.sql import strict_timestamp_sql
from tallyloom.schema import ForeignKey, Table
from tallyloom.sources.inputs import read_input, read_inputs


def home_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each user's city from their latest order, even if that order's city is null."""
    raw_users, orders = read_inputs(spark, data_dir, "food_users", "food_orders")
    registered_users = (
        cast_users(raw_users)
        .filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            F.min("city_id").cast("bigint").alias("city_id"),
            F.min("registration_date").alias("registration_date"),
        )
    )
    latest_cities = latest_per_key(
        orders.filter("user_id IS NOT NULL"), ["user_id"], "order_id", ["city_id"]
    )
    return upsert(registered_users, latest_cities, ["user_id"])


HOME_CITIES = f"""
WITH {TYPED_USERS},
old AS (SELECT user_id, min(city_id) AS city_id, min(registration_date) AS registration_date FROM users GROUP BY 1),
new AS (SELECT DISTINCT ON (user_id) user_id, city_id FROM food_orders ORDER BY order_id DESC)
SELECT user_id, IF(new.user_id IS NULL, old.city_id, new.city_id) AS city_id, registration_date,
       CASE WHEN old.user_id IS NULL THEN 'inserted' WHEN new.user_id IS NULL THEN 'kept'
            WHEN old.city_id IS DISTINCT FROM new.city_id THEN 'updated' ELSE 'unchanged' END AS action
FROM old FULL JOIN new USING (user_id) WHERE user_id IS NOT NULL
"""


def logs_after_payout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark all payable hours as paid."""
    return update(
        read_input(spark, data_dir, "work_logs"),
        F.expr(PAYABLE),
        {"is_paid": F.lit(True)},
    )


LOGS_AFTER_PAYDAY = """
SELECT * REPLACE (IF(NOT is_paid AND NOT required_review, true, is_paid) AS is_paid) FROM work_logs
"""


def logs_after_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete inactive projects, cascading to their logs, and return the remaining logs."""
    logs = Table(
        "work_logs",
        LOGS.columns,
        foreign_keys=(ForeignKey("project_id", PROJECTS.name, "id", "cascade"),),
    )
    table_dfs = {
        name: read_input(spark, data_dir, name) for name in (PROJECTS.name, logs.name)
    }
    return delete(table_dfs, [PROJECTS, logs], PROJECTS.name, ~F.col("is_active"))[
        logs.name
    ]


LOGS_AFTER_PURGE = (
    "SELECT * FROM work_logs ANTI JOIN projects ON id = project_id AND NOT is_active"
)


def dish_delete_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a delete request for each dish; any order line that references it restricts the delete."""
    dishes, orders = read_inputs(spark, data_dir, "dishes", "food_orders")
    order_lines = orders.select(F.explode("order_items.item").alias("item"))
    return evaluate_delete_requests(
        dishes.select("object_id"),
        "object_id",
        order_lines,
        ForeignKey("item", "dishes", "object_id"),
    )


DISH_REMOVALS = f"""
WITH {LINES}
SELECT object_id, count(item) AS child_rows, IF(child_rows > 0, 'refused', 'deleted') AS outcome
FROM dishes LEFT JOIN lines ON item = object_id GROUP BY 1
"""


def entries_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform pending entries to the log schema: ``is_paid`` gets its default, while a null review flag stays null."""
    return LOGS.conform(
        read_input(spark, data_dir, "work_logs")
        .filter(f"NOT ({POSTED})")
        .drop("is_paid")
    )


ENTRIES_WITH_DEFAULTS = (
    "SELECT * REPLACE (false AS is_paid) FROM work_logs WHERE is_paid IS NULL"
)


def employees_with_last_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a nullable ``last_work_date`` column to the employees and backfill it by key."""
    employees, logs = read_inputs(spark, data_dir, "employees", "work_logs")
    last_work_dates = logs.groupBy(F.col("employee_id").alias("id")).agg(
        F.max("work_date").alias("last_work_date")
    )
    return add_column(employees, "last_work_date", last_work_dates, ["id"])


EMPLOYEES_WITH_LAST_DAY = """
SELECT *, (SELECT max(work_date) FROM work_logs WHERE employee_id = id) AS last_work_date FROM employees
"""


def retyped_shipping_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast a string column of the rail feed to a timestamp, keeping the raw values that fail to parse."""
    raw_times = read_input(spark, data_dir, "rail_feed").select("feed_id", "shipped_at")
    parsed_times = cast_columns(raw_times, {"shipped_at": parse_day_first_timestamp})
    return parsed_times.selectExpr(
        "feed_id", "shipped_at", "get(failures, 0).raw_text AS failed_text"
    )


RETYPED_SHIPPING_TIMES = f"""
SELECT feed_id, typed AS shipped_at, IF(typed IS NULL, text, NULL) AS failed_text
FROM (
    SELECT feed_id, shipped_at AS text, {strict_timestamp_sql("trim(shipped_at, ' ')", "%d.%m.%Y %H:%M:%S")} AS typed
    FROM rail_feed
)
"""


def buyer_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential surrogate keys to car buyers, ordered by name and phone."""
    buyers = (
        read_input(spark, data_dir, "car_sales_raw")
        .select("person_name", "phone")
        .dropna()
        .distinct()
    )
    return add_row_numbers(buyers, buyers.columns, "buyer_id")


BUYER_NUMBERS = """
SELECT person_name, phone, row_number() OVER (ORDER BY person_name, phone) AS buyer_id FROM car_sales_raw
WHERE person_name IS NOT NULL AND phone IS NOT NULL GROUP BY person_name, phone
"""


def lines_with_new_dish_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the dishes' string keys to integers starting at 1, and propagate the new keys to the order lines."""
    dishes, orders = read_inputs(spark, data_dir, "dishes", "food_orders")
    key_map = add_row_numbers(
        dishes.select(F.col("object_id").alias("item")), ["item"], "dish_id"
    )
    order_lines = orders.select("order_id", F.inline("order_items"))
    return order_lines.join(key_map, "item", "left").select(
        "order_id", "item", "dish_id", "quantity"
    )


LINES_WITH_NEW_DISH_KEYS = f"""
WITH {LINES}
SELECT order_id, item, dish_id, quantity
FROM lines
LEFT JOIN (SELECT object_id, row_number() OVER (ORDER BY object_id) AS dish_id FROM dishes) ON object_id = item
"""


def manager_uuids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic UUID keys to the cafe managers."""
    managers = entities.get_managers(read_input(spark, data_dir, "cafe_reports"))
    return managers.withColumn("manager_uuid", uuid_key(*entities.MANAGER_KEY))


MANAGER_UUIDS = f"""
WITH {CAFE_ENTITIES}
SELECT manager, manager_phone, (h[:12] || '3' || h[14:16] || '8' || h[18:])::UUID::VARCHAR AS manager_uuid
FROM (SELECT *, md5(to_json(managers)) AS h FROM managers)
"""


def duplicate_log_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check a composite unique key: find days on which an employee logged the same project more than once."""
    return find_duplicate_keys(
        read_input(spark, data_dir, "work_logs"),
        ["employee_id", "project_id", "work_date"],
    )


DOUBLE_LOGGED_DAYS = """
SELECT employee_id, project_id, work_date, count(*) AS row_count, 'duplicate' AS problem FROM work_logs
WHERE employee_id IS NOT NULL AND project_id IS NOT NULL AND work_date IS NOT NULL GROUP BY 1, 2, 3 HAVING row_count > 1
"""


def unregistered_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check a foreign key: find user IDs on orders that have no matching user."""
    orders, raw_users = read_inputs(spark, data_dir, "food_orders", "food_users")
    return find_orphan_keys(orders, "user_id", cast_users(raw_users), "user_id")


UNREGISTERED_BUYERS = f"""
WITH {TYPED_USERS}
SELECT user_id AS missing_value, count(*) AS row_count FROM food_orders ANTI JOIN users USING (user_id)
WHERE user_id IS NOT NULL GROUP BY 1
"""


def message_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check not-null, range and cross-column rules on the rail feed in one scan."""
    return find_rule_violations(
        read_input(spark, data_dir, "rail_feed"), MESSAGE_RULES
    ).select("feed_id", "rule_name")


BROKEN_MESSAGE_RULES = """
SELECT feed_id, 'missing_value' AS rule_name FROM rail_feed
WHERE train_number IS NULL OR car_number IS NULL OR attach_date IS NULL
UNION ALL SELECT feed_id, 'unknown_car_type' FROM rail_feed WHERE car_type NOT BETWEEN 1 AND 5
UNION ALL SELECT feed_id, 'detached_too_early' FROM rail_feed WHERE detach_date <= attach_date
"""


def cafe_type_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check an enum: count reports per cafe type, sorted in declaration order with undeclared labels last."""
    type_counts = (
        read_input(spark, data_dir, "cafe_reports")
        .groupBy("cafe_type")
        .agg(F.count("*").alias("reports"))
    )
    with_ordinal = type_counts.withColumn(
        "type_order", enum_ordinal(F.col("cafe_type"), CAFE_TYPES)
    )
    return with_ordinal.orderBy(F.asc_nulls_last("type_order"), "cafe_type")


CAFE_TYPE_LABELS = f"""
SELECT cafe_type, count(*) AS reports, list_position({list(CAFE_TYPES)}, cafe_type) AS type_order
FROM cafe_reports GROUP BY 1 ORDER BY type_order NULLS LAST, cafe_type NULLS FIRST
"""
