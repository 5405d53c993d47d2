"""Cafe reports built on the warehouse tables, so the raw daily reports are cleaned once rather than per query."""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators import nearest
from tallyloom.plans.cafes import districts, entities, loads, menus, reports
from tallyloom.plans.cafes.tables import (
    CAFE_TABLES,
    DAILY_SALES,
    DISTRICTS,
    LINKS,
    RESTAURANTS,
)
from tallyloom.session import run_concurrently
from tallyloom.sources.warehouse import Transaction, Version

_KEY = "restaurant_uuid"


@dataclass(frozen=True)
class CafeBooks:
    """Read-only reports on one version of the cafe tables. No source files are required."""

    restaurants: DataFrame
    links: DataFrame
    sales: DataFrame
    outlines: DataFrame

    @classmethod
    def of(cls, version: Version) -> "CafeBooks":
        """Read the cafe tables from a warehouse version. Only the full reporting job populates districts."""
        links_df = version.read(LINKS.name)
        sales_df = version.read_or_empty(DAILY_SALES)
        return cls(
            loads.read_stored_restaurants(version),
            links_df,
            sales_df,
            version.read_or_empty(DISTRICTS),
        )

    def only(self, cafe_type: str | None) -> "CafeBooks":
        """Filter restaurants to ``cafe_type``, or keep all of them if it is ``None``."""
        if cafe_type is None:
            return self
        return replace(
            self, restaurants=self.restaurants.filter(F.col("cafe_type") == cafe_type)
        )

    def top_by_check(self, places: int = 3) -> DataFrame:
        """Return the restaurants with the highest mean daily check per type."""
        view = reports.build_top_by_check_view(_KEY, places)
        ranked_df = self.sales.sparkSession.sql(
            view.sql, restaurants=self.restaurants, daily_sales=self.sales
        )
        return ranked_df.toDF(*reports.TOP_BY_CHECK_HEADINGS)

    def yearly_check_changes(self) -> DataFrame:
        """Return each restaurant's yearly mean check and its year-over-year change."""
        return reports.yearly_check_changes(self.restaurants, self.sales, _KEY)

    def manager_turnover(self, places: int = 3) -> DataFrame:
        """Return the restaurants with the most distinct managers."""
        by_cafe = self.links.join(self.restaurants, _KEY).groupBy("cafe_name")
        return reports.top_by_manager_count(
            by_cafe.agg(F.expr("count(DISTINCT manager_uuid) AS managers")), places
        )

    def largest_menu_sections(self, section: str = menus.PIZZA_SECTION) -> DataFrame:
        """Return the restaurants with the most dishes in a menu section, including ties."""
        return menus.find_largest_sections(
            self.restaurants, entities.deduplicate_menus(self.restaurants), section
        )

    def priciest_dishes(self, section: str = menus.PIZZA_SECTION) -> DataFrame:
        """Return each restaurant's most expensive dish in a menu section."""
        return menus.priciest_dishes(
            self.restaurants, entities.deduplicate_menus(self.restaurants), section
        )

    def closest_pair(self) -> DataFrame:
        """Return the closest pair of restaurants of the same type."""
        return nearest.closest_pair(self.restaurants, "cafe_type", "cafe_name")

    def district_extremes(self) -> DataFrame:
        """Return the districts with the most and the fewest restaurants."""
        return districts.district_extremes(self.restaurants, self.outlines)


_MATERIALIZED_REPORTS = {
    "yearly_check_changes": CafeBooks.yearly_check_changes,
    "reports.manager_turnover": CafeBooks.manager_turnover,
    "reports.most_pizzas": CafeBooks.largest_menu_sections,
    "reports.priciest_pizzas": CafeBooks.priciest_dishes,
    "reports.closest_pair": CafeBooks.closest_pair,
    "reports.district_extremes": CafeBooks.district_extremes,
}


def write_reports(txn: Transaction) -> list[str]:
    """Define the logical view, overwrite the materialized view and reports, and return the written table names."""
    cafe_reports = CafeBooks.of(txn)
    source_tables = [table.name for table in CAFE_TABLES]

    def write_report(name: str) -> None:
        txn.replace(name, _MATERIALIZED_REPORTS[name](cafe_reports), source_tables)

    txn.define_view("top_by_check", reports.build_top_by_check_view(_KEY))
    run_concurrently(
        txn.spark, *(partial(write_report, name) for name in _MATERIALIZED_REPORTS)
    )
    return list(_MATERIALIZED_REPORTS)
