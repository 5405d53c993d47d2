"""Car sales jobs that read a directory of input tables. Without an ``output_dir``, they use a temporary warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans.cars import books, loads, reports, run, sales
from tallyloom.plans.cars.tables import STAGED_SALES
from tallyloom.sources.csv_files import read_csv
from tallyloom.sources.inputs import read_input
from tallyloom.sources.warehouse import open_warehouse

DATABASE = "car"


def run_shop(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Stage the export, rebuild six tables, write the reports and return the table row counts.

    If ``csv_path`` is given, it is read instead of the input table.
    """
    raw_df = (
        read_csv(spark, csv_path, STAGED_SALES.columns)
        if csv_path
        else _raw(spark, data_dir)
    )
    return run.run_shop_pipeline(open_warehouse(spark, output_dir, DATABASE), raw_df)


def normalize(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the six shop tables, and return the stored orders joined to their dimension tables."""
    with open_warehouse(spark, output_dir).change() as txn:
        loads.rebuild_shop(txn, _raw(spark, data_dir))
    return loads.read_order_details(txn)


def add_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new sales to the shop tables, and return each customer's existing and new order counts."""
    warehouse = open_warehouse(spark, output_dir)
    before = warehouse.current()
    with warehouse.change() as txn:
        loads.append_sales(txn, _raw(spark, data_dir))
    return loads.compare_customer_orders(before, txn)


def update_shop(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new sales, refresh the report tables, and return the report of prices by brand and year."""
    warehouse = open_warehouse(spark, output_dir, DATABASE)
    run.update_shop(warehouse, _raw(spark, data_dir))
    return warehouse.read(books.BRAND_YEAR_PRICES)


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all validation rule violations for each raw sale."""
    return sales.find_sale_violations(_raw(spark, data_dir))


def lookup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brands, cars and customers with conflicting attribute values across sales."""
    return sales.find_lookup_conflicts(_read_valid_sales(spark, data_dir))


def null_consumption_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of car models with null fuel consumption."""
    return reports.null_consumption_share(
        sales.get_car_models(_read_valid_sales(spark, data_dir))
    )


def brand_year_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average selling price by brand and year."""
    return reports.brand_year_prices(
        sales.deduplicate_orders(_read_valid_sales(spark, data_dir))
    )


def month_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average selling price by year and month."""
    return reports.month_prices(
        sales.deduplicate_orders(_read_valid_sales(spark, data_dir))
    )


def purchase_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a comma-separated list of purchased cars per customer name."""
    return reports.purchase_lists(
        sales.deduplicate_orders(_read_valid_sales(spark, data_dir))
    )


def country_price_ranges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the list price range per brand country. Orders without a list price are stored for inspection."""
    orders = sales.with_country_and_discount(_read_valid_sales(spark, data_dir))
    with open_warehouse(spark, output_dir).change() as txn:
        txn.replace(
            "reports.orders_without_list_price",
            reports.orders_without_list_price(orders).distinct(),
        )
    return reports.country_price_ranges(orders)


def names_with_phone_prefix(
    spark: SparkSession, data_dir: str, prefix: str = "+1"
) -> DataFrame:
    """Count the distinct names of customers whose phone number starts with ``prefix``."""
    return reports.names_with_phone_prefix(_read_valid_sales(spark, data_dir), prefix)


def price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate 10th, 50th and 90th percentiles of each brand's selling price."""
    valid_df = _read_valid_sales(spark, data_dir)
    return reports.estimate_price_quantiles(
        sales.deduplicate_orders(valid_df), valid_df
    )


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "car_sales_raw")


def _read_valid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.get_valid_sales(_raw(spark, data_dir))
