"""Staging of the sales export, and full and incremental loads into the six shop tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import join_aggregate
from tallyloom.plans.cars import sales
from tallyloom.plans.cars.tables import (
    BRANDS,
    CARS,
    COUNTRIES,
    CUSTOMERS,
    DISCOUNTS,
    MODEL_RANGE,
    ORDERS,
    REJECTED_SALES,
    SHOP_TABLES,
    STAGED_SALES,
)
from tallyloom.session import run_concurrently
from tallyloom.sources.csv_files import read_csv
from tallyloom.sources.loading import enforce_constraints, insert, insert_unseen
from tallyloom.sources.scratch import snapshot
from tallyloom.sources.warehouse import Transaction, Version, Warehouse


def stage_sales(txn: Transaction, raw_df: DataFrame) -> DataFrame:
    """Overwrite the staging table with ``raw_df`` as is. A null or duplicate id aborts the transaction."""
    staged_df = txn.replace(STAGED_SALES.name, STAGED_SALES.conform(raw_df))
    enforce_constraints(txn, [STAGED_SALES])
    return staged_df


def stage_csv(warehouse: Warehouse, csv_path: str) -> DataFrame:
    """Load a CSV export into the staging table and return it. Any malformed record aborts the transaction."""
    with warehouse.change() as txn:
        return stage_sales(txn, read_csv(txn.spark, csv_path, STAGED_SALES.columns))


def rebuild_shop(txn: Transaction, raw_df: DataFrame) -> None:
    """Drop the shop tables and their dependent reports, then reload the tables from ``raw_df``."""
    txn.drop(REJECTED_SALES.name, *(table.name for table in SHOP_TABLES))
    append_sales(txn, raw_df)


def append_sales(txn: Transaction, raw_df: DataFrame) -> None:
    """Append new records from ``raw_df`` to the shop tables and quarantine invalid sales.

    The load is idempotent and leaves existing rows and keys unchanged.
    """
    valid_df = sales.get_valid_sales(raw_df)
    cars, customers, existing_orders, _ = run_concurrently(
        txn.spark,
        lambda: _append_car_dimensions(txn, valid_df),
        lambda: _append_customers(txn, valid_df),
        lambda: _read_overlapping_orders(txn, raw_df),
        lambda: insert_unseen(txn, REJECTED_SALES, sales.get_rejected_sales(raw_df)),
    )
    natural_key = [name for name in ORDERS.columns if name != ORDERS.serial]
    orders = (
        valid_df.join(cars, sales.CAR_KEY)
        .join(customers, sales.CUSTOMER_KEY)
        .select(*natural_key)
        .distinct()
    )
    new_orders = insert(
        txn, ORDERS, orders.join(existing_orders, natural_key, "left_anti")
    )
    enforce_constraints(txn, SHOP_TABLES, only={ORDERS.name: new_orders})


def _read_overlapping_orders(version: Version, raw_df: DataFrame) -> DataFrame:
    """Read only the stored orders that ``raw_df`` could duplicate, to avoid shuffling the full order history."""
    existing_orders = version.read_or_empty(ORDERS)
    if ORDERS.name not in version.tables:
        return existing_orders
    return existing_orders.filter(
        F.col("sale_date") >= raw_df.agg(F.min("sale_date")).first()[0]
    )


def _append_car_dimensions(txn: Transaction, valid_df: DataFrame) -> DataFrame:
    """Insert new countries, brands and cars, and materialize their join as the model range table.

    Materializing gives the table a known size, so Spark can broadcast it instead of shuffling the orders.
    """
    first_sales = snapshot(sales.get_first_model_sales(valid_df), "model-claims")
    insert_unseen(
        txn,
        COUNTRIES,
        first_sales.selectExpr("brand_origin AS country").dropna().distinct(),
    )
    countries = txn.read(COUNTRIES.name)
    insert_unseen(
        txn,
        BRANDS,
        sales.get_brand_countries(first_sales).join(countries, "country", "left"),
    )
    brands = txn.read(BRANDS.name)
    insert_unseen(txn, CARS, sales.get_car_models(first_sales).join(brands, "brand"))
    joined = (
        txn.read(CARS.name)
        .join(brands, "brand_id")
        .join(countries, "country_id", "left")
    )
    return txn.replace(
        MODEL_RANGE, joined, built_from=[COUNTRIES.name, BRANDS.name, CARS.name]
    )


def _append_customers(txn: Transaction, valid_df: DataFrame) -> DataFrame:
    """Insert new customers and their discounts, and return all customers with their ids."""
    customer_discounts = snapshot(sales.get_customer_discounts(valid_df), "buyers")
    new_customers = insert_unseen(txn, CUSTOMERS, customer_discounts)
    insert(txn, DISCOUNTS, customer_discounts.join(new_customers, sales.CUSTOMER_KEY))
    return txn.read(CUSTOMERS.name)


def read_customer_discounts(version: Version) -> DataFrame:
    """Read all stored customers with their discounts."""
    return version.read(CUSTOMERS.name).join(
        version.read(DISCOUNTS.name), "customer_id"
    )


def read_order_details(version: Version) -> DataFrame:
    """Read all stored orders joined to their dimension tables."""
    with_customers = join_aggregate(
        version.read(ORDERS.name), read_customer_discounts(version), ["customer_id"]
    )
    return with_customers.join(version.read(MODEL_RANGE), "car_id").select(
        *sales.ORDER_KEY,
        "order_id",
        "customer_id",
        "car_id",
        "country",
        "gasoline_consumption",
        "discount"
    )


def compare_customer_orders(before: Version, after: Version) -> DataFrame:
    """Return each customer's order count in ``before`` and the number of orders added between the two versions."""
    previous = before.read_or_empty(ORDERS).selectExpr(
        "customer_id", "1 AS earlier", "0 AS now"
    )
    current = after.read(ORDERS.name).selectExpr(
        "customer_id", "0 AS earlier", "1 AS now"
    )
    counts = (
        previous.union(current)
        .groupBy("customer_id")
        .agg(
            F.expr("sum(earlier) AS first_orders"),
            F.expr("sum(now - earlier) AS added_orders"),
        )
    )
    joined = read_customer_discounts(after).join(counts, "customer_id")
    return joined.select(
        *sales.CUSTOMER_KEY, "customer_id", "discount", "first_orders", "added_orders"
    )
