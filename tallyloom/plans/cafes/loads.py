"""Load the four cafe tables from daily reports and menus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.geodesy import make_point
from tallyloom.operators.checks import (
    find_duplicate_keys,
    filter_invalid_rows,
    filter_valid_rows,
)
from tallyloom.operators.joins import salted_join, join_aggregate
from tallyloom.operators.keys import uuid_key
from tallyloom.plans.cafes import entities
from tallyloom.plans.cafes.tables import (
    CAFE_TABLES,
    DAILY_SALES,
    LINKS,
    LINKS_BY_NAME,
    MANAGERS,
    RESTAURANTS,
)
from tallyloom.schema import Table
from tallyloom.session import run_concurrently
from tallyloom.sources.loading import enforce_constraints
from tallyloom.sources.warehouse import Transaction, Version

_REPORT_RULES = {
    **entities.RESTAURANT_RULES,
    **entities.MANAGER_RULES,
    **entities.SALE_RULES,
}


def rebuild_cafes(txn: Transaction, reports_df: DataFrame, menus_df: DataFrame) -> None:
    """Drop the four cafe tables and their dependent views and reports, then reload the tables.

    Links are loaded without shift dates. Reports that fail validation are quarantined with the reason, but their valid
    fields are still loaded: for example, invalid coordinates do not discard that day's sales.
    """
    txn.drop(*(table.name for table in CAFE_TABLES))
    txn.replace_all(
        {
            **_build_dimensions(reports_df, menus_df),
            **_build_quarantine_tables(reports_df, menus_df),
        }
    )
    run_concurrently(
        txn.spark,
        lambda: _write_per_restaurant(
            txn, DAILY_SALES, entities.get_daily_sales(reports_df)
        ),
        lambda: _write_links(
            txn, entities.get_shifts(reports_df).select("cafe_name", "manager")
        ),
    )
    enforce_constraints(txn, CAFE_TABLES)


def backfill_shift_dates(
    txn: Transaction, reports_df: DataFrame, menus_df: DataFrame
) -> DataFrame:
    """Overwrite the link table with shift dates included, and return the links keyed by name.

    Restaurants and managers are loaded first if the link table does not exist.
    """
    if LINKS.name not in txn.tables:
        txn.replace_all(_build_dimensions(reports_df, menus_df))
    work_dates_df, _ = run_concurrently(
        txn.spark,
        lambda: txn.replace(
            LINKS_BY_NAME, entities.get_work_dates(reports_df, menus_df)
        ),
        lambda: _write_links(txn, entities.get_shifts(reports_df)),
    )
    enforce_constraints(txn, [LINKS])
    return work_dates_df


def read_stored_restaurants(version: Version) -> DataFrame:
    """Read the restaurants table, flattening ``location`` into ``longitude`` and ``latitude``."""
    return version.read(RESTAURANTS.name).selectExpr(
        "cafe_name",
        "cafe_type",
        "location.lon AS longitude",
        "location.lat AS latitude",
        "restaurant_uuid",
        "menu",
    )


def get_restaurant_profiles(version: Version) -> DataFrame:
    """Return every restaurant with its manager count and the count and sum of its daily checks."""
    manager_counts_df = (
        version.read(LINKS.name)
        .groupBy("restaurant_uuid")
        .agg(F.expr("count(*) AS managers"))
    )
    sales_totals_df = (
        version.read(DAILY_SALES.name)
        .groupBy("restaurant_uuid")
        .agg(
            F.expr("count(*) AS sale_days"),
            F.expr("CAST(sum(avg_check) AS decimal(18,2)) AS check_total"),
        )
    )
    with_managers_df = read_stored_restaurants(version).join(
        manager_counts_df, "restaurant_uuid", "left"
    )
    profiles_df = with_managers_df.join(sales_totals_df, "restaurant_uuid", "left")
    return profiles_df.fillna({"managers": 0, "sale_days": 0}).select(
        *entities.RESTAURANT_KEY,
        "restaurant_uuid",
        "menu",
        "managers",
        "sale_days",
        "check_total"
    )


def _build_dimensions(
    reports_df: DataFrame, menus_df: DataFrame
) -> dict[str, DataFrame]:
    restaurants_df = join_aggregate(
        entities.get_valid_locations(reports_df),
        entities.deduplicate_menus(menus_df),
        ["cafe_name"],
    )
    new_cols = {
        "restaurant_uuid": uuid_key(*entities.RESTAURANT_KEY),
        "location": make_point("longitude", "latitude"),
    }
    managers_df = entities.get_managers(reports_df).withColumn(
        "manager_uuid", uuid_key(*entities.MANAGER_KEY)
    )
    return {
        RESTAURANTS.name: RESTAURANTS.conform(restaurants_df.withColumns(new_cols)),
        MANAGERS.name: MANAGERS.conform(managers_df),
    }


def _build_quarantine_tables(
    reports_df: DataFrame, menus_df: DataFrame
) -> dict[str, DataFrame]:
    current_menus_df = entities.deduplicate_menus(menus_df).withColumnRenamed(
        "menu", "current_menu"
    )
    joined_menus_df = join_aggregate(menus_df, current_menus_df, ["cafe_name"], "left")
    menu_rules = {**entities.MENU_RULES, "superseded": "menu = current_menu"}
    return {
        "rejected_reports": filter_invalid_rows(reports_df, _REPORT_RULES),
        "rejected_menus": filter_invalid_rows(joined_menus_df, menu_rules).drop(
            "current_menu"
        ),
        "repeated_days": find_duplicate_keys(
            filter_valid_rows(reports_df, entities.SALE_RULES),
            ["cafe_name", "report_date"],
        ),
    }


def _write_links(txn: Transaction, shifts_df: DataFrame) -> None:
    _write_per_restaurant(
        txn, LINKS, salted_join(shifts_df, txn.read(MANAGERS.name), "manager")
    )


def _write_per_restaurant(txn: Transaction, table: Table, df: DataFrame) -> None:
    """Overwrite ``table`` with ``df``, fanning out each row to every restaurant with the same ``cafe_name``."""
    restaurant_keys_df = txn.read(RESTAURANTS.name).select(
        "cafe_name", "restaurant_uuid"
    )
    txn.replace(
        table.name, table.conform(salted_join(df, restaurant_keys_df, "cafe_name"))
    )
