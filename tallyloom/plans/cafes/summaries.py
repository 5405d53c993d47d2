"""An append-only reports table with two yearly summaries: a live view and a materialized view for fast reads."""

from pyspark.sql import DataFrame

from tallyloom.functions.numbers import rounded_mean
from tallyloom.schema import Table
from tallyloom.sources.entries import View
from tallyloom.sources.warehouse import Version, Warehouse

REPORTED_CHECKS = Table(
    "reported_checks",
    {"cafe_name": "string", "report_date": "date", "avg_check": "decimal(6,2)"},
)
SUMMARY_VIEW = "yearly_summary"
MATERIALIZED_SUMMARY = "stored_yearly_summary"

_SUMMARY_DEFINITION = View(
    f"""SELECT cafe_name, year(report_date) AS report_year, count(*) AS reports,
               {rounded_mean("avg_check", 8)} AS mean_check
        FROM {{{REPORTED_CHECKS.name}}} GROUP BY ALL""",
    [REPORTED_CHECKS.name],
)


def append_reports(warehouse: Warehouse, reports: DataFrame) -> None:
    """Append reports with a non-null cafe name and date. Only the live view reflects them without a refresh."""
    with warehouse.change() as txn:
        txn.append(REPORTED_CHECKS, reports.dropna(subset=["cafe_name", "report_date"]))
        txn.define_view(SUMMARY_VIEW, _SUMMARY_DEFINITION)


def rebuild_materialized_summary(warehouse: Warehouse) -> None:
    """Drop the materialized summary if it exists, and recreate it from the live view."""
    with warehouse.change() as txn:
        txn.drop(MATERIALIZED_SUMMARY)
        txn.replace(
            MATERIALIZED_SUMMARY,
            txn.read(SUMMARY_VIEW),
            built_from=[REPORTED_CHECKS.name],
        )


def refresh_summary(warehouse: Warehouse) -> DataFrame:
    """Rebuild the materialized summary, and return the live, stale and rebuilt metrics for comparison."""
    before = warehouse.current()
    rebuild_materialized_summary(warehouse)
    join_keys = ["cafe_name", "report_year"]

    def read_metrics(version: Version, name: str, prefix: str) -> DataFrame:
        return version.read(name).selectExpr(
            *join_keys, f"reports AS {prefix}_reports", f"mean_check AS {prefix}_avg"
        )

    rebuilt = read_metrics(warehouse.current(), MATERIALIZED_SUMMARY, "rebuilt").drop(
        "rebuilt_reports"
    )
    stale = read_metrics(before, MATERIALIZED_SUMMARY, "stale")
    return (
        read_metrics(before, SUMMARY_VIEW, "live")
        .join(stale, join_keys, "left")
        .join(rebuilt, join_keys, "left")
    )
