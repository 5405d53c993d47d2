"""Cafe reports that read only warehouse tables. ``books_dir`` is the ``output_dir`` of the jobs that loaded them."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans.cafes import books
from tallyloom.plans.cafes.books import CafeBooks
from tallyloom.plans.cafes.menus import PIZZA_SECTION
from tallyloom.sources.warehouse import existing_warehouse


def refresh_reports(spark: SparkSession, books_dir: str) -> DataFrame:
    """Refresh the materialized view and all report tables in one transaction, and return their row counts."""
    with existing_warehouse(spark, books_dir).change() as txn:
        table_names = books.write_reports(txn)
    return txn.row_counts({name: name for name in table_names})


def top_by_check(
    spark: SparkSession, books_dir: str, cafe_type: str | None = None, places: int = 3
) -> DataFrame:
    """Return the restaurants with the highest mean daily check per type, optionally filtered to ``cafe_type``."""
    return _load_cafe_reports(spark, books_dir, cafe_type).top_by_check(places)


def yearly_check_changes(
    spark: SparkSession, books_dir: str, cafe_type: str | None = None
) -> DataFrame:
    """Return each restaurant's yearly mean check and its year-over-year change."""
    return _load_cafe_reports(spark, books_dir, cafe_type).yearly_check_changes()


def manager_turnover(
    spark: SparkSession, books_dir: str, cafe_type: str | None = None, places: int = 3
) -> DataFrame:
    """Return the restaurants with the most distinct managers."""
    return _load_cafe_reports(spark, books_dir, cafe_type).manager_turnover(places)


def largest_menu_sections(
    spark: SparkSession,
    books_dir: str,
    cafe_type: str | None = None,
    section: str = PIZZA_SECTION,
) -> DataFrame:
    """Return the restaurants with the most dishes in a menu section, including ties."""
    return _load_cafe_reports(spark, books_dir, cafe_type).largest_menu_sections(
        section
    )


def priciest_dishes(
    spark: SparkSession,
    books_dir: str,
    cafe_type: str | None = None,
    section: str = PIZZA_SECTION,
) -> DataFrame:
    """Return each restaurant's most expensive dish in a menu section."""
    return _load_cafe_reports(spark, books_dir, cafe_type).priciest_dishes(section)


def closest_pair(
    spark: SparkSession, books_dir: str, cafe_type: str | None = None
) -> DataFrame:
    """Return the closest pair of restaurants of the same type."""
    return _load_cafe_reports(spark, books_dir, cafe_type).closest_pair()


def district_extremes(
    spark: SparkSession, books_dir: str, cafe_type: str | None = None
) -> DataFrame:
    """Return the districts with the most and the fewest restaurants."""
    return _load_cafe_reports(spark, books_dir, cafe_type).district_extremes()


def _load_cafe_reports(
    spark: SparkSession, books_dir: str, cafe_type: str | None
) -> CafeBooks:
    return CafeBooks.of(existing_warehouse(spark, books_dir).current()).only(cafe_type)
