"""Dealer reports that read only the stored shop tables. ``books_dir`` is the ``output_dir`` of the load jobs."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans.cars import books
from tallyloom.plans.cars.books import ShopReports
from tallyloom.sources.warehouse import existing_warehouse


def refresh_reports(spark: SparkSession, books_dir: str) -> DataFrame:
    """Rebuild all report tables in one transaction and return their row counts."""
    with existing_warehouse(spark, books_dir).change() as txn:
        table_names = books.write_reports(txn)
    return txn.row_counts({name: name for name in table_names})


def null_consumption_share(spark: SparkSession, books_dir: str) -> DataFrame:
    """Return the percentage of stored car models with null fuel consumption."""
    return _load_shop_reports(spark, books_dir).null_consumption_share()


def brand_year_prices(
    spark: SparkSession,
    books_dir: str,
    brand: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Return the average price of stored orders by brand and year, optionally filtered on either."""
    return _load_shop_reports(spark, books_dir).brand_year_prices(brand, year)


def month_prices(
    spark: SparkSession, books_dir: str, year: int | None = None
) -> DataFrame:
    """Return the average price of stored orders by year and month, optionally filtered to one year."""
    return _load_shop_reports(spark, books_dir).month_prices(year)


def purchase_lists(
    spark: SparkSession, books_dir: str, person_name: str | None = None
) -> DataFrame:
    """Return a comma-separated list of purchased cars per customer name, optionally filtered to one name."""
    return _load_shop_reports(spark, books_dir).purchase_lists(person_name)


def country_price_ranges(spark: SparkSession, books_dir: str) -> DataFrame:
    """Return the list price range per brand country, derived from the stored discounts."""
    return _load_shop_reports(spark, books_dir).country_price_ranges()


def names_with_phone_prefix(
    spark: SparkSession, books_dir: str, prefix: str = "+1"
) -> DataFrame:
    """Count the distinct names of stored customers whose phone number starts with ``prefix``."""
    return _load_shop_reports(spark, books_dir).names_with_phone_prefix(prefix)


def _load_shop_reports(spark: SparkSession, books_dir: str) -> ShopReports:
    return ShopReports(existing_warehouse(spark, books_dir).current())
