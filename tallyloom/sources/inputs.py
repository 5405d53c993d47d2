"""Input table schemas and readers. Each table is a file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.schema import Columns, to_ddl
from tallyloom.sources.files import Folder

INPUT_COLUMNS: dict[str, Columns] = {
    "rail_feed": {
        "feed_id": "bigint",
        "sent_at": "timestamp_ntz",
        "train_number": "string",
        "departure_station": "int",
        "departure_date": "timestamp_ntz",
        "arrival_station": "int",
        "arrival_date": "timestamp_ntz",
        "car_number": "bigint",
        "car_type": "smallint",
        "date_entry": "date",
        "attach_date": "timestamp_ntz",
        "detach_date": "timestamp_ntz",
        "shipment_id": "bigint",
        "shipped_at": "string",
        "freight": "string",
        "route": "array<struct<station_code:int,date_arrival:string>>",
    },
    "rail_clients": {"client_id": "bigint", "client_name": "string", "phone": "bigint"},
    "rail_discounts": {
        "discount_id": "bigint",
        "client_id": "bigint",
        "discount": "decimal(5,2)",
    },
    "rail_waybills": {
        "waybill_id": "bigint",
        "shipment_id": "bigint",
        "sender_id": "bigint",
        "receiver_id": "bigint",
        "speed_id": "int",
    },
    "car_sales_raw": {
        "id": "bigint",
        "auto": "string",
        "gasoline_consumption": "decimal(3,1)",
        "price": "decimal(19,12)",
        "sale_date": "date",
        "person_name": "string",
        "phone": "string",
        "discount": "smallint",
        "brand_origin": "string",
    },
    "cafe_reports": {
        "report_date": "date",
        "cafe_name": "string",
        "cafe_type": "string",
        "avg_check": "decimal(6,2)",
        "manager": "string",
        "manager_phone": "string",
        "latitude": "double",
        "longitude": "double",
    },
    "cafe_menus": {"cafe_name": "string", "menu": "string"},
    "cafe_districts": {
        "district_name": "string",
        "district_geom": "array<array<array<struct<lon:double,lat:double>>>>",
    },
    "employees": {"id": "string", "employee_name": "string", "rate": "int"},
    "projects": {
        "id": "string",
        "estimated_time": "int",
        "is_active": "boolean",
        "reviewed_at": "timestamp_ntz",
        "rate_changes": "string",
    },
    "work_logs": {
        "employee_id": "string",
        "project_id": "string",
        "work_date": "date",
        "work_hours": "int",
        "required_review": "boolean",
        "is_paid": "boolean",
        "logged_at": "timestamp_ntz",
    },
    "food_users": {
        "user_id": "string",
        "first_name": "string",
        "last_name": "string",
        "city_id": "string",
        "gender": "string",
        "birth_date": "string",
        "registration_date": "string",
    },
    "food_orders": {
        "order_id": "bigint",
        "order_dt": "timestamp_ntz",
        "user_id": "string",
        "device_type": "string",
        "city_id": "bigint",
        "city_name": "string",
        "total_cost": "decimal(12,2)",
        "discount": "decimal(12,2)",
        "final_cost": "decimal(12,2)",
        "order_items": "array<struct<item:string,quantity:bigint>>",
        "payments": "array<struct<payment_id:bigint,payment_sum:decimal(12,2)>>",
    },
    "order_statuses": {
        "order_id": "bigint",
        "status_id": "int",
        "status_name": "string",
        "status_dt": "timestamp_ntz",
    },
    "dishes": {
        "object_id": "string",
        "dish_name": "string",
        "rest_id": "string",
        "chain_name": "string",
        "partner_type": "string",
        "city_name": "string",
        "spicy": "int",
        "fish": "int",
        "meat": "int",
        "prices": "array<struct<price:decimal(12,2),date_begin:timestamp_ntz,date_end:timestamp_ntz>>",
    },
    "events": {
        "event_id": "bigint",
        "ts": "timestamp_ntz",
        "user_id": "bigint",
        "event_type": "string",
        "value": "double",
        "props": "string",
    },
    "customer": {
        "c_custkey": "bigint",
        "c_name": "string",
        "c_nationkey": "int",
        "c_acctbal": "double",
        "c_mktsegment": "string",
    },
    "orders": {
        "o_orderkey": "bigint",
        "o_custkey": "bigint",
        "o_orderstatus": "string",
        "o_totalprice": "double",
        "o_orderdate": "timestamp_ntz",
        "o_orderpriority": "string",
    },
    "lineitem": {
        "l_orderkey": "bigint",
        "l_partkey": "bigint",
        "l_suppkey": "bigint",
        "l_linenumber": "int",
        "l_quantity": "double",
        "l_extendedprice": "double",
        "l_discount": "double",
        "l_tax": "double",
        "l_returnflag": "string",
        "l_linestatus": "string",
        "l_shipdate": "timestamp_ntz",
    },
}


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table_name}.parquet"


def has_input(spark: SparkSession, data_dir: str, table_name: str) -> bool:
    """Return whether the input table exists in ``data_dir``."""
    return Folder(spark, data_dir).holds(input_path(".", table_name))


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table. The explicit schema skips inference, so no file is opened until an action runs."""
    return spark.read.schema(to_ddl(INPUT_COLUMNS[table_name])).parquet(
        input_path(data_dir, table_name)
    )


def read_inputs(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several input tables and return them in the given order."""
    return [read_input(spark, data_dir, table_name) for table_name in table_names]


def stream_input(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read an input table as a file stream, oldest files first."""
    reader = spark.readStream.schema(to_ddl(INPUT_COLUMNS[table_name])).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source requires a directory unless the path is a glob, so wrap the name in braces.
    return reader.parquet(input_path(data_dir, "{" + table_name + "}"))
