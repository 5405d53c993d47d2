"""End-to-end payroll pipelines: delivery ingestion and month-end close."""

import calendar
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.plans.payroll import closing, entries, rates, reports
from tallyloom.plans.payroll.books import load_payroll_inputs
from tallyloom.plans.payroll.history import OPENING_DATE
from tallyloom.plans.payroll.tables import EMPLOYEES, LOGS, PROJECTS
from tallyloom.schema import Table
from tallyloom.session import run_concurrently
from tallyloom.sources.deliveries import claim_new_files
from tallyloom.sources.inputs import read_input
from tallyloom.sources.warehouse import Transaction, Version, Warehouse

DELIVERY_LEDGER = Table(
    "delivery_ledger",
    {"delivery": "int", "project_id": "string", "event": "string", "amount": "bigint"},
)
"""Audit log per delivery and project: project ``added`` or ``closed``, and entries ``accepted`` or ``refused``."""

_INPUTS = ("employees", "projects", "work_logs")


def ingest_delivery(
    warehouse: Warehouse,
    data_dir: str,
    to_close: DataFrame,
    hire_date: date = OPENING_DATE,
) -> None:
    """Load new employees, projects and logs, post pending entries, and close each ``project_id`` in ``to_close``.

    All changes are committed atomically. The run is idempotent: re-ingesting a delivery finds no new files and no
    active projects to close, so it adds no rows and allocates no delivery number.
    """
    with warehouse.change() as txn:
        new_files = [
            claim_new_files(txn, data_dir, name, "deliveries") for name in _INPUTS
        ]
        added_df = load_payroll_inputs(txn, data_dir, hire_date)
        outcomes_df = entries.post_pending_entries(txn, data_dir)
        closed_df = closing.close_projects(txn, to_close).filter("outcome = 'closed'")
        events_df = (
            added_df.selectExpr("id AS project_id", "'added' AS event", "1 AS amount")
            .union(
                outcomes_df.selectExpr(
                    "project_id", "IF(outcome = 'accepted', outcome, 'refused')", "1"
                )
            )
            .union(closed_df.selectExpr("project_id", "outcome", "bonus_hours"))
        )
        totals_df = events_df.groupBy("project_id", "event").agg(
            F.sum("amount").alias("amount")
        )
        if any(new_files) or not closed_df.isEmpty():
            txn.append(
                DELIVERY_LEDGER,
                totals_df.withColumn("delivery", F.lit(txn.next_number("delivery"))),
            )


def summarize_projects(version: Version) -> DataFrame:
    """Return each project with the deliveries that added and closed it, entry counts, bonus hours and total hours."""
    delivery_cols = {"added": "added_in", "closed": "closed_in"}
    amount_cols = {
        "accepted": "accepted",
        "refused": "refused",
        "closed": "bonus_hours",
    }
    ledger_df = (
        version.read_or_empty(DELIVERY_LEDGER)
        .groupBy("project_id")
        .agg(
            *(
                F.expr(f"min(delivery) FILTER (WHERE event = '{event}') AS {name}")
                for event, name in delivery_cols.items()
            ),
            *(
                F.expr(f"sum(amount) FILTER (WHERE event = '{event}') AS {name}")
                for event, name in amount_cols.items()
            ),
        )
    )
    hours_df = (
        version.read(LOGS.name)
        .groupBy("project_id")
        .agg(F.sum("work_hours").alias("stored_hours"))
    )
    projects_df = version.read(PROJECTS.name).selectExpr("id AS project_id")
    summary_df = projects_df.join(ledger_df, "project_id", "left").join(
        hours_df, "project_id", "left"
    )
    return summary_df.fillna(0, [*amount_cols.values(), "stored_hours"])


def close_month(warehouse: Warehouse, data_dir: str, month: date) -> DataFrame:
    """Post entries, close projects and apply rate changes, then write and return the salaries for ``month``.

    All tables are committed atomically with the salaries, so an interrupted run changes nothing. Salaries are only
    recomputed when the month is closed again with new input files, and no update is applied twice.
    """
    start_date = month.replace(day=1)
    end_date = month.replace(day=calendar.monthrange(month.year, month.month)[1])
    salaries_table = f"reports.salaries_{month:%Y_%m}"
    notices_table = f"reports.review_notices_{month:%Y_%m}"
    with warehouse.change() as txn:
        new_files = [
            claim_new_files(txn, data_dir, name, salaries_table) for name in _INPUTS
        ]
        if any(new_files) or salaries_table not in txn.tables:
            _apply_month_end_updates(txn, data_dir)
            logs_df = txn.read(LOGS.name).filter(
                F.col("work_date").between(start_date, end_date)
            )
            notices_df = reports.get_monthly_review_notices(
                logs_df, txn.read(EMPLOYEES.name)
            )
            txn.replace_all(
                {
                    salaries_table: _build_payslips(txn, start_date, end_date),
                    notices_table: notices_df,
                }
            )
    return txn.read(salaries_table)


def _apply_month_end_updates(txn: Transaction, data_dir: str) -> None:
    def post_entries_and_close_projects() -> None:
        entries.post_pending_entries(txn, data_dir)
        closing.close_projects(txn)

    load_payroll_inputs(txn, data_dir)
    requests_df = read_input(txn.spark, data_dir, "projects")
    # Hours and rates are independent until salaries are computed, so update them concurrently.
    run_concurrently(
        txn.spark,
        post_entries_and_close_projects,
        lambda: rates.apply_rate_requests(txn, requests_df),
    )


def _build_payslips(version: Version, start_date: date, end_date: date) -> DataFrame:
    salaries_df = reports.compute_salaries(
        version.read(LOGS.name), version.read(EMPLOYEES.name), start_date, end_date
    )
    closures_df = version.read(closing.CLOSURES.name).filter(
        F.col("work_date").between(start_date, end_date)
    )
    bonuses_df = closures_df.groupBy("employee_id").agg(
        F.expr("sum(bonus_hours) AS bonus_hours")
    )
    return salaries_df.join(bonuses_df, "employee_id", "left").selectExpr(
        "employee_id",
        "worked_hours",
        "coalesce(bonus_hours, 0) AS bonus_hours",
        "rate",
        "salary",
    )
