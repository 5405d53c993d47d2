"""End-to-end cafe reporting pipeline."""

from pyspark.sql import DataFrame

from tallyloom.plans.cafes import books, loads
from tallyloom.plans.cafes.tables import CAFE_TABLES, DISTRICTS
from tallyloom.sources.warehouse import Warehouse


def run_reporting(
    warehouse: Warehouse,
    daily_reports: DataFrame,
    menus: DataFrame,
    districts: DataFrame,
) -> DataFrame:
    """Rebuild the four tables and two views, write five reports, and return each table's stored row count.

    The districts are also stored so that every report can be regenerated from the warehouse alone. All writes are
    committed atomically, so an interrupted run leaves the previous state intact and is safe to retry.
    """
    with warehouse.change() as txn:
        loads.rebuild_cafes(txn, daily_reports, menus)
        txn.replace(DISTRICTS.name, DISTRICTS.conform(districts))
        books.write_reports(txn)
    return txn.row_counts({table.name: table.name for table in CAFE_TABLES})
