"""Dealer reports built from the stored shop tables, so they cover every load and do not need the raw export."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.filters import equals_or_not_null
from tallyloom.plans.cars import reports
from tallyloom.plans.cars.tables import (
    CARS,
    CUSTOMERS,
    DISCOUNTS,
    MODEL_RANGE,
    ORDERS,
    SHOP_TABLES,
)
from tallyloom.sources.warehouse import Transaction, Version

BRAND_YEAR_PRICES = "reports.brand_year_prices"


@dataclass(frozen=True)
class ShopReports:
    """Reports on one version of the shop tables. Year, brand and name filters are pushed down to the scans."""

    stored: Version

    def null_consumption_share(self) -> DataFrame:
        """Return the count and percentage of stored car models with null fuel consumption."""
        return reports.null_consumption_share(self.stored.read(CARS.name))

    def brand_year_prices(
        self, brand: str | None = None, year: int | None = None
    ) -> DataFrame:
        """Return the average selling price by brand and year."""
        return reports.brand_year_prices(
            self._with_cars(year).filter(equals_or_not_null("brand", brand))
        )

    def month_prices(self, year: int | None = None) -> DataFrame:
        """Return the average selling price by year and month."""
        return reports.month_prices(self._orders(year))

    def purchase_lists(self, person_name: str | None = None) -> DataFrame:
        """Return a comma-separated list of purchased cars per customer name."""
        customers = self.stored.read(CUSTOMERS.name).filter(
            equals_or_not_null("person_name", person_name)
        )
        return reports.purchase_lists(self._with_cars().join(customers, "customer_id"))

    def country_price_ranges(self) -> DataFrame:
        """Return the maximum and minimum pre-discount price for each brand country."""
        return reports.country_price_ranges(self._with_discounts())

    def orders_without_list_price(self) -> DataFrame:
        """Return the orders excluded from the price ranges because they have a 100% discount."""
        return reports.orders_without_list_price(self._with_discounts()).select(
            *ORDERS.columns
        )

    def names_with_phone_prefix(self, prefix: str = "+1") -> DataFrame:
        """Count the distinct names of customers whose phone number starts with ``prefix``."""
        return reports.names_with_phone_prefix(self.stored.read(CUSTOMERS.name), prefix)

    def _orders(self, year: int | None = None) -> DataFrame:
        orders = self.stored.read(ORDERS.name)
        return (
            orders
            if year is None
            else orders.filter(
                F.col("sale_date").between(f"{year}-01-01", f"{year}-12-31")
            )
        )

    def _with_cars(self, year: int | None = None) -> DataFrame:
        return self._orders(year).join(self.stored.read(MODEL_RANGE), "car_id")

    def _with_discounts(self) -> DataFrame:
        return self._with_cars().join(self.stored.read(DISCOUNTS.name), "customer_id")


def write_reports(txn: Transaction) -> list[str]:
    """Rebuild all report tables from the current shop tables and return their names."""
    shop_reports = ShopReports(txn)
    results = {
        "reports.null_consumption": shop_reports.null_consumption_share(),
        BRAND_YEAR_PRICES: shop_reports.brand_year_prices(),
        "reports.month_prices": shop_reports.month_prices(),
        "reports.purchase_lists": shop_reports.purchase_lists(),
        "reports.country_price_ranges": shop_reports.country_price_ranges(),
        "reports.orders_without_list_price": shop_reports.orders_without_list_price(),
        "reports.phone_prefix_count": shop_reports.names_with_phone_prefix(),
    }
    txn.replace_all(results, built_from=[table.name for table in SHOP_TABLES])
    return list(results)
