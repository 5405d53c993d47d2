"""End-to-end car sales pipeline, as a full or incremental load."""

from pyspark.sql import DataFrame

from tallyloom.plans.cars import books, loads
from tallyloom.plans.cars.tables import REJECTED_SALES, SHOP_TABLES, STAGED_SALES
from tallyloom.sources.warehouse import Warehouse


def run_shop_pipeline(warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
    """Stage ``raw_df``, rebuild the shop tables, write the reports, and return each table's stored row count.

    All writes are committed atomically, so an interrupted run leaves the previous state intact and is safe to retry.
    """
    with warehouse.change() as txn:
        loads.rebuild_shop(txn, loads.stage_sales(txn, raw_df))
        books.write_reports(txn)
    tables_by_label = {
        table.name.removeprefix("shop."): table.name for table in SHOP_TABLES
    }
    return txn.row_counts(
        {
            "staging": STAGED_SALES.name,
            "rejected": REJECTED_SALES.name,
            **tables_by_label,
        }
    )


def update_shop(warehouse: Warehouse, raw_df: DataFrame) -> None:
    """Append new sales and refresh the reports in one transaction, so readers always see a consistent state."""
    with warehouse.change() as txn:
        loads.append_sales(txn, raw_df)
        txn.compact_fragmented()
        books.write_reports(txn)
