"""Cafe jobs that read a directory of input tables. Without an ``output_dir``, they write to a temporary warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators import nearest
from tallyloom.plans.cafes import (
    districts,
    entities,
    forecast,
    loads,
    menus,
    networks,
    reports,
    run,
)
from tallyloom.sources.catalog import read_live_view
from tallyloom.sources.inputs import read_input, read_inputs
from tallyloom.sources.warehouse import open_warehouse

DATABASE = "cafe"


def run_reporting(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild four tables and two views, write five reports and return the table row counts."""
    inputs = read_inputs(
        spark, data_dir, "cafe_reports", "cafe_menus", "cafe_districts"
    )
    return run.run_reporting(open_warehouse(spark, output_dir, DATABASE), *inputs)


def normalize(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the four tables, and return each stored restaurant with counts of its managers and sales."""
    with open_warehouse(spark, output_dir).change() as txn:
        loads.rebuild_cafes(
            txn, *read_inputs(spark, data_dir, "cafe_reports", "cafe_menus")
        )
    return loads.get_restaurant_profiles(txn)


def manager_work_dates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the shift dates of the restaurant-manager links, and return the links by name."""
    with open_warehouse(spark, output_dir).change() as txn:
        return loads.backfill_shift_dates(
            txn, *read_inputs(spark, data_dir, "cafe_reports", "cafe_menus")
        )


def top_by_check(
    spark: SparkSession, data_dir: str, view_name: str = "cafe_top_by_check"
) -> DataFrame:
    """Create and read a temporary view of the top three restaurants of each type by average check."""
    restaurants = entities.get_restaurant_types(
        *read_inputs(spark, data_dir, "cafe_reports", "cafe_menus")
    )
    sources = {"restaurants": restaurants, "daily_sales": _read_sales(spark, data_dir)}
    spark.sql(
        reports.build_top_by_check_view("cafe_name").sql, **sources
    ).createOrReplaceTempView(view_name)
    return read_live_view(spark, view_name).toDF(*reports.TOP_BY_CHECK_HEADINGS)


def yearly_check_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each restaurant's yearly average check and year-over-year change, and return the stored table."""
    changes = reports.yearly_check_changes(
        read_restaurants(spark, data_dir), _read_sales(spark, data_dir), "cafe_name"
    )
    with open_warehouse(spark, output_dir).change() as txn:
        return txn.replace("yearly_check_changes", changes)


def manager_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three restaurants by distinct manager count."""
    daily_reports, raw_menus = read_inputs(
        spark, data_dir, "cafe_reports", "cafe_menus"
    )
    names = entities.get_restaurant_names(daily_reports, raw_menus)
    return reports.top_by_manager_count(
        entities.count_managers(daily_reports).join(names, "cafe_name")
    )


def manager_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of cafes linked by shared managers."""
    return networks.find_manager_networks(read_input(spark, data_dir, "cafe_reports"))


def menu_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all menus into one table of sections, dishes and prices."""
    return menus.explode_menu_items(_read_menus(spark, data_dir))


def largest_menu_sections(
    spark: SparkSession, data_dir: str, section: str = menus.PIZZA_SECTION
) -> DataFrame:
    """Return the restaurants with the most dishes in a menu section, including ties."""
    return menus.find_largest_sections(
        read_restaurants(spark, data_dir), _read_menus(spark, data_dir), section
    )


def priciest_dishes(
    spark: SparkSession, data_dir: str, section: str = menus.PIZZA_SECTION
) -> DataFrame:
    """Return each restaurant's most expensive dish in a menu section."""
    return menus.priciest_dishes(
        read_restaurants(spark, data_dir), _read_menus(spark, data_dir), section
    )


def closest_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closest pair of restaurants of the same type."""
    return nearest.closest_pair(
        read_restaurants(spark, data_dir), "cafe_type", "cafe_name"
    )


def nearest_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each restaurant's nearest neighbour with the same type and a different name."""
    return nearest.find_nearest_competitors(
        read_restaurants(spark, data_dir), "cafe_type", "cafe_name"
    )


def district_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every restaurant with the districts that contain it."""
    return districts.assign_districts(
        read_restaurants(spark, data_dir), read_input(spark, data_dir, "cafe_districts")
    )


def district_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the districts with the most and the fewest restaurants."""
    return districts.district_extremes(
        read_restaurants(spark, data_dir), read_input(spark, data_dir, "cafe_districts")
    )


def district_summary(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Return the restaurant count and the average check for ``year``, by district and type."""
    polygons = read_input(spark, data_dir, "cafe_districts")
    return districts.summarize_districts(
        read_restaurants(spark, data_dir), _read_sales(spark, data_dir), polygons, year
    )


def check_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 1, 1)
) -> DataFrame:
    """Return actual and forecast checks from ``cutoff`` onwards, using earlier reports as training data."""
    return forecast.forecast_checks(read_input(spark, data_dir, "cafe_reports"), cutoff)


def read_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the name, type and coordinates of every restaurant from the input tables."""
    return entities.restaurants(
        *read_inputs(spark, data_dir, "cafe_reports", "cafe_menus")
    )


def _read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return entities.get_daily_sales(read_input(spark, data_dir, "cafe_reports"))


def _read_menus(spark: SparkSession, data_dir: str) -> DataFrame:
    return entities.deduplicate_menus(read_input(spark, data_dir, "cafe_menus"))
