"""Extract restaurants, managers and sales from the denormalised daily reports.

Reports identify cafes and managers by name only. Restaurants with the same name therefore share sales, a menu and
managers, and managers with the same name are linked to the same restaurants.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.text import fits
from tallyloom.operators.checks import filter_valid_rows
from tallyloom.operators.joins import salted_join, join_aggregate
from tallyloom.plans.cafes.tables import CAFE_TYPES

RESTAURANT_KEY = ["cafe_name", "cafe_type", "longitude", "latitude"]
MANAGER_KEY = ["manager", "manager_phone"]

RESTAURANT_RULES = {
    "bad_name": f"cafe_name IS NOT NULL AND {fits('cafe_name', 50)}",
    "bad_type": f"cafe_type IS NOT NULL AND cafe_type IN {CAFE_TYPES}",
    "bad_location": "longitude IS NOT NULL AND latitude IS NOT NULL AND abs(longitude) <= 180 AND abs(latitude) <= 90",
}
MANAGER_RULES = {
    "bad_manager": f"manager IS NOT NULL AND {fits('manager', 200)}",
    "bad_manager_phone": f"manager_phone IS NOT NULL AND {fits('manager_phone', 50)}",
}
SALE_RULES = {
    "missing_date": "report_date IS NOT NULL",
    "negative_check": "avg_check >= 0",
}
MENU_RULES = {"missing_value": "cafe_name IS NOT NULL AND menu IS NOT NULL"}


def deduplicate_menus(menus_df: DataFrame) -> DataFrame:
    """Return one ``menu`` per ``cafe_name``. Menus have no timestamp, so the lexicographic maximum is kept."""
    return (
        filter_valid_rows(menus_df, MENU_RULES)
        .groupBy("cafe_name")
        .agg(F.expr("max(menu) AS menu"))
    )


def get_valid_locations(reports_df: DataFrame) -> DataFrame:
    """Return distinct valid combinations of name, type and coordinates, including those without a menu."""
    return (
        filter_valid_rows(reports_df, RESTAURANT_RULES)
        .select(*RESTAURANT_KEY)
        .distinct()
    )


def restaurants(reports_df: DataFrame, menus_df: DataFrame) -> DataFrame:
    """Return the valid locations that have a menu. A cafe that relocated counts as two restaurants."""
    names_with_menu_df = (
        filter_valid_rows(menus_df, MENU_RULES).select("cafe_name").distinct()
    )
    return join_aggregate(
        get_valid_locations(reports_df), names_with_menu_df, ["cafe_name"]
    )


def get_restaurant_types(reports_df: DataFrame, menus_df: DataFrame) -> DataFrame:
    """Return the distinct ``cafe_name`` and ``cafe_type`` pairs across all restaurants."""
    types_df = (
        filter_valid_rows(reports_df, RESTAURANT_RULES)
        .select("cafe_name", "cafe_type")
        .distinct()
    )
    return types_df.join(
        filter_valid_rows(menus_df, MENU_RULES), "cafe_name", "left_semi"
    )


def get_restaurant_names(reports_df: DataFrame, menus_df: DataFrame) -> DataFrame:
    """Return each distinct ``cafe_name`` that has at least one restaurant."""
    return restaurants(reports_df, menus_df).select("cafe_name").distinct()


def get_managers(reports_df: DataFrame) -> DataFrame:
    """Return distinct valid pairs of manager name and phone number."""
    return filter_valid_rows(reports_df, MANAGER_RULES).select(*MANAGER_KEY).distinct()


def get_daily_sales(reports_df: DataFrame) -> DataFrame:
    """Return the maximum reported ``avg_check`` per ``cafe_name`` and ``sale_date``."""
    by_day = filter_valid_rows(reports_df, SALE_RULES).groupBy(
        "cafe_name", F.col("report_date").alias("sale_date")
    )
    return by_day.agg(F.expr("max(avg_check) AS avg_check"))


def get_shifts(reports_df: DataFrame) -> DataFrame:
    """Return the first and last report dates per cafe name and manager name. The end date is null if they are equal."""
    return (
        reports_df.dropna(subset=["cafe_name", "manager"])
        .groupBy("cafe_name", "manager")
        .agg(
            F.expr("min(report_date) AS shift_start_at"),
            F.expr("nullif(max(report_date), min(report_date)) AS shift_end_at"),
        )
    )


def get_work_dates(reports_df: DataFrame, menus_df: DataFrame) -> DataFrame:
    """Return restaurant-manager links with their dates from :func:`get_shifts`.

    Links are keyed by restaurant name, so a chain's managers are not duplicated for each location.
    """
    shifts_df = join_aggregate(
        get_shifts(reports_df),
        get_restaurant_names(reports_df, menus_df),
        ["cafe_name"],
    )
    links_df = salted_join(shifts_df, get_managers(reports_df), "manager")
    return links_df.select("cafe_name", *MANAGER_KEY, "shift_start_at", "shift_end_at")


def count_managers(reports_df: DataFrame) -> DataFrame:
    """Count ``managers`` per cafe name, pre-aggregating by manager name to avoid join fan-out."""
    name_counts_df = get_managers(reports_df).groupBy("manager").count()
    links_df = reports_df.select("cafe_name", "manager").distinct()
    return (
        join_aggregate(links_df, name_counts_df, ["manager"])
        .groupBy("cafe_name")
        .agg(F.expr("sum(count) AS managers"))
    )
