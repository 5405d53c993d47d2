"""Reading, creating, appending to and partitioning tables, and defining views."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.plans.payroll.tables import POSTED
from tallyloom.plans.rail.feed import get_latest_cars, get_valid_messages
from tallyloom.plans.rail.sql import VALID_MESSAGES
from tallyloom.plans.rail.tables import CAR_TYPE_ROWS, CAR_TYPES
from tallyloom.schema import Table
from tallyloom.sources.catalog import read_live_view
from tallyloom.sources.inputs import INPUT_COLUMNS, read_input, read_inputs
from tallyloom.sources.literals import from_rows
from tallyloom.sources.lookup_copy import LookupCopy
from tallyloom.sources.partitioned import PartitionedLog, quarters
from tallyloom.sources.scratch import new_scratch_path
from tallyloom.sources.warehouse import open_warehouse

_PARTNERS = Table(
    "partners", {"rest_id": "string", "chain_name": "string", "dishes": "bigint"}
)

_ARCHIVED_LOGS = Table(
    "archived_logs",
    {
        "work_date": "date",
        "project_id": "string",
        "employee_id": "string",
        "work_hours": "bigint",
        "note": "string",
    },
    defaults={"note": "'paid'"},
)

_KEYED_LOGS = Table(
    "work_logs", {"log_id": "bigint", **INPUT_COLUMNS["work_logs"]}, serial="log_id"
)


def all_work_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full work logs table with its declared schema."""
    return read_input(spark, data_dir, "work_logs")


ALL_WORK_LOGS = "SELECT * FROM work_logs"


def cars_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rail cars per type, using a lookup table built from literal rows."""
    counts = (
        get_latest_cars(get_valid_messages(read_input(spark, data_dir, "rail_feed")))
        .groupBy("car_type")
        .count()
    )
    joined = from_rows(spark, CAR_TYPE_ROWS, CAR_TYPES.columns).join(
        counts, "car_type", "left"
    )
    return joined.selectExpr("car_type", "car_type_name", "coalesce(count, 0) AS cars")


CARS_PER_TYPE = f"""
WITH {VALID_MESSAGES}, cars AS (SELECT DISTINCT ON (car_number) * FROM valid ORDER BY feed_id DESC)
SELECT code::SMALLINT AS car_type, car_type_name, count(car_number) AS cars
FROM (VALUES {", ".join(map(str, CAR_TYPE_ROWS))}) types(code, car_type_name)
LEFT JOIN cars ON coalesce(car_type, 1) = code GROUP BY 1, 2
"""


def partner_directory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop and recreate the partners table in its own namespace, and read it back through Spark's catalog."""
    dishes = read_input(spark, data_dir, "dishes")
    warehouse = open_warehouse(spark, output_dir, "directory")
    with warehouse.change() as txn:
        txn.drop(_PARTNERS.name)
        txn.append(
            _PARTNERS,
            dishes.groupBy("rest_id", "chain_name").agg(F.count("*").alias("dishes")),
        )
    return spark.table(f"{warehouse.database}.{_PARTNERS.name}")


PARTNER_DIRECTORY = (
    "SELECT rest_id, chain_name, count(*) AS dishes FROM dishes GROUP BY 1, 2"
)


def archived_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the paid logs to an archive table whose columns differ in order, type and number."""
    with open_warehouse(spark, output_dir).change() as txn:
        return txn.append(
            _ARCHIVED_LOGS, read_input(spark, data_dir, "work_logs").filter("is_paid")
        )


ARCHIVED_LOGS = """
SELECT work_date, project_id, employee_id, work_hours::BIGINT AS work_hours, 'paid' AS note FROM work_logs WHERE is_paid
"""


def last_quarter_hours(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, year: int = 2024
) -> DataFrame:
    """Write the work logs partitioned by quarter, and sum the hours per day, reading only the Q4 partition."""
    partitioned_log = PartitionedLog(_KEYED_LOGS, "work_date", quarters(year))
    with open_warehouse(spark, output_dir).change() as txn:
        partitioned_log.rebuild(txn, read_input(spark, data_dir, "work_logs"))
    last_quarter = partitioned_log.read_between(
        txn, date(year, 10, 1), date(year + 1, 1, 1)
    )
    return last_quarter.groupBy("work_date").agg(F.sum("work_hours").alias("hours"))


LAST_QUARTER_HOURS = """
SELECT work_date, sum(work_hours)::BIGINT AS hours FROM work_logs
WHERE year(work_date) = 2024 AND quarter(work_date) = 4 GROUP BY 1
"""


def statuses_of_order(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    order_id: int = 153,
) -> DataFrame:
    """Look up one order in a copy of the status log clustered by order ID, writing the copy if it is missing."""
    columns = {"order_id": "bigint", "status_dt": "timestamp_ntz", "status_id": "int"}
    lookup_copy = LookupCopy(
        output_dir or new_scratch_path(spark, "status-copy"), columns
    )
    if not lookup_copy.is_written(spark):
        lookup_copy.write(read_input(spark, data_dir, "order_statuses"))
    return lookup_copy.find(spark, order_id)


STATUSES_OF_ORDER = (
    "SELECT order_id, status_dt, status_id FROM order_statuses WHERE order_id = 153"
)


def open_project_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and read a temporary view of each active project's remaining hours (estimated minus posted)."""
    projects, logs = read_inputs(spark, data_dir, "projects", "work_logs")
    posted_hours = (
        logs.filter(POSTED)
        .groupBy(F.col("project_id").alias("id"))
        .agg(F.sum("work_hours").alias("hours"))
    )
    active_projects = projects.filter("is_active").join(posted_hours, "id", "left")
    remaining_hours = active_projects.selectExpr(
        "id", "estimated_time - coalesce(hours, 0) AS hours_left"
    )
    remaining_hours.createOrReplaceTempView("open_projects")
    return read_live_view(spark, "open_projects")


OPEN_PROJECT_HOURS = """
WITH posted AS (SELECT * FROM work_logs WHERE is_paid IS NOT NULL)
SELECT id, (estimated_time - (SELECT coalesce(sum(work_hours), 0) FROM posted WHERE project_id = id))::BIGINT
           AS hours_left
FROM projects WHERE is_active
"""


def device_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Return a materialized view of sales per device and year. Once built, it is refreshed only with ``rebuild``."""
    warehouse = open_warehouse(spark, output_dir)
    if rebuild or "device_sales" not in warehouse.current().tables:
        grouped = read_input(spark, data_dir, "food_orders").groupBy(
            "device_type", F.year("order_dt").alias("order_year")
        )
        with warehouse.change() as txn:
            txn.replace(
                "device_sales",
                grouped.agg(F.sum("final_cost").alias("sales")),
                built_from=["orders"],
            )
    return warehouse.read("device_sales")


DEVICE_SALES = """
SELECT device_type, year(order_dt)::INT AS order_year, sum(final_cost)::DECIMAL(22, 2) AS sales
FROM food_orders GROUP BY 1, 2
"""
