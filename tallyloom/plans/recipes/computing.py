"""Recipes for string, date, decimal, JSON and geospatial functions."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions import geodesy
from tallyloom.functions.dates import (
    current_or_fixed_timestamp,
    age_in_years,
    parse_day_first_date,
    parse_day_first_timestamp,
)
from tallyloom.functions.json_values import (
    as_integer,
    get_member,
    as_number,
    object_entries,
    to_tagged_value,
)
from tallyloom.functions.numbers import rounded_ratio
from tallyloom.plans.cafes.entities import deduplicate_menus
from tallyloom.plans.cafes.menus import PIZZA_SECTION
from tallyloom.plans.cafes.sql import CAFE_ENTITIES, MENU_ENTRIES
from tallyloom.plans.cars.sales import VALID_AUTO_FORMAT, split_auto
from tallyloom.plans.cars.sql import CHECKED_SALES
from tallyloom.plans.delivery.sql import TYPED_USERS
from tallyloom.plans.delivery.users import cast_users
from tallyloom.plans.payroll.entries import REVIEW_AFTER_DAYS, filter_pending_entries
from tallyloom.plans.payroll.rates import explode_rate_changes, parse_rate_requests
from tallyloom.plans.payroll.sql import RATE_STEPS
from tallyloom.plans.sql import exact_quotient_sql, strict_timestamp_sql
from tallyloom.sources.inputs import read_input


def sold_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the brand, model and color substrings by position from each sale that has all three."""
    sales = read_input(spark, data_dir, "car_sales_raw").filter(VALID_AUTO_FORMAT)
    return split_auto(sales).select("id", "brand", "model", "color")


SOLD_MODELS = f"WITH {CHECKED_SALES} SELECT id, brand, model, color FROM checked WHERE well_formed"


def buyer_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate strings: ``concat_ws`` skips nulls like SQL's CONCAT, and ``concat`` propagates them like ``||``."""
    parts = ["person_name", F.lit(", "), "phone"]
    sales = read_input(spark, data_dir, "car_sales_raw")
    return sales.select(
        "id",
        F.concat_ws("", *parts).alias("loose_label"),
        F.concat(*parts).alias("full_label"),
    )


BUYER_LABELS = """
SELECT id, concat(person_name, ', ', phone) AS loose_label, person_name || ', ' || phone AS full_label
FROM car_sales_raw
"""


def trimmed_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing spaces from names. Tabs and other whitespace are preserved."""
    users = read_input(spark, data_dir, "food_users")
    return users.select(
        *(F.trim(name).alias(name) for name in ("first_name", "last_name"))
    )


TRIMMED_NAMES = "SELECT trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name FROM food_users"


def shipping_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message's shipping timestamp and last-stop arrival date from day-first strings."""
    return read_input(spark, data_dir, "rail_feed").select(
        "feed_id",
        parse_day_first_timestamp(F.col("shipped_at")).alias("shipped_at"),
        parse_day_first_date(F.expr("try_element_at(route.date_arrival, -1)")).alias(
            "due_on"
        ),
    )


SHIPPING_DATES = f"""
SELECT feed_id, {strict_timestamp_sql("shipped_at", "%d.%m.%Y %H:%M:%S")} AS shipped_at,
       ({strict_timestamp_sql("route[-1].date_arrival", "%d.%m.%Y")})::DATE AS due_on
FROM rail_feed
"""


def sales_by_calendar_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales by date formatted as ``MMdd``. In Spark, ``mm`` is the minute and ``DD`` is the day of the year."""
    sales = read_input(spark, data_dir, "car_sales_raw")
    return sales.groupBy(F.date_format("sale_date", "MMdd").alias("month_day")).agg(
        F.count("*").alias("sales")
    )


SALES_BY_CALENDAR_DAY = """
SELECT strftime(sale_date, '%m%d') AS month_day, count(*) AS sales FROM car_sales_raw GROUP BY 1
"""


def reports_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract date parts to count cafe reports by year and month."""
    date_parts = [
        F.year("report_date").alias("report_year"),
        F.month("report_date").alias("report_month"),
    ]
    return (
        read_input(spark, data_dir, "cafe_reports")
        .groupBy(*date_parts)
        .agg(F.count("*").alias("reports"))
    )


REPORTS_BY_MONTH = """
SELECT year(report_date)::INT AS report_year, month(report_date)::INT AS report_month, count(*) AS reports
FROM cafe_reports GROUP BY 1, 2
"""


def user_ages(
    spark: SparkSession, data_dir: str, today: date = date(2024, 12, 15)
) -> DataFrame:
    """Compute each user's age in completed years."""
    users = cast_users(read_input(spark, data_dir, "food_users"))
    return users.select("user_id", age_in_years("birth_date", today).alias("age"))


USER_AGES = f"""
WITH {TYPED_USERS} SELECT user_id, date_sub('year', birth_date::DATE, DATE '2024-12-15')::INT AS age FROM users
"""


def logging_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute logging delays and deadlines. Uses ``datediff`` because date subtraction in Spark returns an interval."""
    return read_input(spark, data_dir, "work_logs").select(
        "employee_id",
        F.datediff("logged_at", "work_date").alias("days_late"),
        F.date_add("work_date", REVIEW_AFTER_DAYS).alias("due_on"),
        F.expr("logged_at + INTERVAL 1 DAY").alias("editable_until"),
    )


LOGGING_DELAYS = """
SELECT employee_id, (logged_at::DATE - work_date)::INT AS days_late, work_date + 7 AS due_on,
       logged_at + INTERVAL 1 DAY AS editable_until
FROM work_logs
"""


def waiting_times(
    spark: SparkSession, data_dir: str, now: datetime | None = datetime(2025, 1, 1, 9)
) -> DataFrame:
    """Return the run timestamp and each pending entry's age in days. ``now=None`` uses the current timestamp."""
    pending = filter_pending_entries(
        read_input(spark, data_dir, "work_logs")
    ).withColumn("checked_at", current_or_fixed_timestamp(now))
    return pending.selectExpr(
        "employee_id", "checked_at", "datediff(checked_at, logged_at) AS days_waiting"
    )


WAITING_TIMES = """
SELECT employee_id, TIMESTAMP '2025-01-01 09:00:00' AS checked_at,
       (checked_at::DATE - logged_at::DATE)::INT AS days_waiting
FROM work_logs WHERE is_paid IS NULL
"""


def discount_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's discount percentage and bonus points (one per full 100 paid) using exact arithmetic."""
    return read_input(spark, data_dir, "food_orders").selectExpr(
        "order_id",
        f"{rounded_ratio('100 * discount', 'total_cost', 18)} AS discount_pct",
        "bigint(floor(final_cost * 0.01)) AS points",
    )


DISCOUNT_PERCENTAGES = f"""
SELECT order_id, {exact_quotient_sql("100 * discount", "total_cost", 18)} AS discount_pct,
       floor(final_cost * 0.01)::BIGINT AS points
FROM food_orders
"""


def event_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a JSON field as an integer, whether or not it is quoted."""
    fields = read_input(spark, data_dir, "events").selectExpr(
        "event_id", f"{get_member(to_tagged_value('props'), 'k')} AS k"
    )
    return fields.withColumn("k", F.expr(as_integer("k", "bigint")))


EVENT_COUNTERS = r"""
SELECT event_id, IF(regexp_full_match(text, '[+-]?\d+'), try_cast(text AS BIGINT), NULL) AS k
FROM (SELECT event_id, try_cast(props AS JSON) ->> 'k' AS text FROM events)
"""


def menu_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the keys of a JSON object into one row per menu section."""
    menus = deduplicate_menus(read_input(spark, data_dir, "cafe_menus"))
    return menus.selectExpr(
        "cafe_name",
        f"explode({object_entries(to_tagged_value('menu'))}.key) AS section",
    )


MENU_SECTIONS = (
    f"WITH {CAFE_ENTITIES}, {MENU_ENTRIES} SELECT cafe_name, section FROM sections"
)


def pizza_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the key-value pairs of a nested JSON object into one row per cafe and pizza, with its price."""
    menus = deduplicate_menus(read_input(spark, data_dir, "cafe_menus"))
    pizzas = menus.selectExpr(
        "cafe_name",
        f"inline({object_entries(get_member(to_tagged_value('menu'), PIZZA_SECTION))})",
    )
    return pizzas.selectExpr(
        "cafe_name", "key AS dish", f"{as_number('value', 'double')} AS price"
    )


PIZZA_PRICES = f"""
WITH {CAFE_ENTITIES}, {MENU_ENTRIES} SELECT cafe_name, dish, price::DOUBLE AS price FROM entries WHERE section = 'Пицца'
"""


def reviewed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the JSON array of each accepted pay review into one row per rate change, with its position."""
    return explode_rate_changes(
        parse_rate_requests(read_input(spark, data_dir, "projects"))
    )


REVIEWED_CHANGES = f"""
WITH RECURSIVE {RATE_STEPS}
SELECT id AS employee_id, project_id, reviewed_at, (position - 1)::INT AS position, percent FROM accepted
"""


def cafe_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build (longitude, latitude) points and their well-known text (WKT). Out-of-range coordinates yield null."""
    coordinates = (
        read_input(spark, data_dir, "cafe_reports")
        .select("cafe_name", "longitude", "latitude")
        .distinct()
    )
    points = coordinates.select(
        "cafe_name", geodesy.make_point("longitude", "latitude").alias("location")
    )
    return points.select(
        "cafe_name", "location.*", geodesy.point_as_wkt("location").alias("wkt")
    )


CAFE_POINTS = """
SELECT cafe_name, IF(on_globe, longitude, NULL) AS lon, IF(on_globe, latitude, NULL) AS lat,
       'POINT(' || lon::DECIMAL(12, 9) || ' ' || lat::DECIMAL(12, 9) || ')' AS wkt
FROM (
    SELECT DISTINCT cafe_name, longitude, latitude, abs(longitude) <= 180 AND abs(latitude) <= 90 AS on_globe
    FROM cafe_reports
)
"""


def cafe_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ellipsoidal distance between each cafe's first and last reported locations."""
    reports = read_input(spark, data_dir, "cafe_reports").withColumn(
        "location", geodesy.make_point("longitude", "latitude")
    )
    endpoints = (
        reports.dropna(subset=["cafe_name", "report_date", "location"])
        .groupBy("cafe_name")
        .agg(
            F.expr("min(struct(report_date, location)).location AS first"),
            F.expr("max(struct(report_date, location)).location AS last"),
        )
    )
    ecef_points = endpoints.selectExpr(
        "cafe_name",
        *(
            f"{geodesy.to_ecef(f'{end}.lon', f'{end}.lat')} AS {end}"
            for end in ("first", "last")
        ),
    )
    return ecef_points.select(
        "cafe_name", geodesy.distance("first", "last").alias("moved_m")
    )
