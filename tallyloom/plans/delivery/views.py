"""Flat relational views of the delivery data, for SQL written against a normalised schema."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans.delivery.dish_reports import explode_price_versions
from tallyloom.plans.delivery.payments import explode_payments
from tallyloom.plans.delivery.users import cast_users
from tallyloom.sources.inputs import read_inputs


def build_flat_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Flatten the nested inputs into one lazily evaluated DataFrame per entity."""
    orders, statuses, dishes, users, events = read_inputs(
        spark,
        data_dir,
        "food_orders",
        "order_statuses",
        "dishes",
        "food_users",
        "events",
    )
    partner_cols = ["rest_id", "chain_name", "partner_type", "city_name"]
    return {
        "users": cast_users(users).drop("failures"),
        "cities": orders.select("city_id", "city_name").dropna().distinct(),
        "orders": orders.drop("city_name", "order_items", "payments"),
        "order_items": orders.selectExpr("order_id", "inline(order_items)"),
        "payments": explode_payments(orders).filter("payment_id IS NOT NULL"),
        "statuses": statuses.select("status_id", "status_name").dropna().distinct(),
        "order_statuses": statuses.drop("status_name"),
        "partners": dishes.filter("rest_id IS NOT NULL")
        .select(*partner_cols)
        .distinct(),
        "dishes": dishes.select(
            "object_id", "dish_name", "rest_id", "spicy", "fish", "meat"
        ),
        "dish_prices": explode_price_versions(dishes).select(
            "object_id", "price", "date_begin", "date_end"
        ),
        "visitor_log": events,
    }


def register_flat_tables(spark: SparkSession, data_dir: str) -> None:
    """Register each table from :func:`build_flat_tables` as a temporary view of the same name."""
    for name, df in build_flat_tables(spark, data_dir).items():
        df.createOrReplaceTempView(name)
