"""Load employees, projects and posted logs into the warehouse. Every stored rate is recorded in the rate history."""

from datetime import date

from pyspark.sql import Column, DataFrame

from tallyloom.operators.checks import require_no_violations
from tallyloom.operators.history import find_changed_values
from tallyloom.operators.mutations import upsert
from tallyloom.plans.payroll import history
from tallyloom.plans.payroll.tables import (
    EMPLOYEES,
    LOGS,
    POSTED,
    PROJECTS,
    RATE_HISTORY,
)
from tallyloom.schema import Table
from tallyloom.session import run_concurrently
from tallyloom.sources.deliveries import claim_new_files
from tallyloom.sources.inputs import read_inputs
from tallyloom.sources.loading import enforce_constraints, insert_unseen
from tallyloom.sources.warehouse import Transaction, Version


def load_payroll_inputs(
    txn: Transaction, data_dir: str, hired_on: date = history.OPENING_DATE
) -> DataFrame:
    """Load new employees, projects and posted logs from ``data_dir`` and return the new projects.

    Existing employees and projects are never updated, so a delivery cannot revert a rate change or reopen a project.
    """
    employees, projects = read_inputs(txn.spark, data_dir, "employees", "projects")
    new_projects, *_ = run_concurrently(
        txn.spark,
        lambda: insert_unseen(txn, PROJECTS, projects),
        lambda: insert_new_employees(txn, employees, hired_on),
        lambda: txn.adopt(
            LOGS,
            *claim_new_files(txn, data_dir, "work_logs", "posted logs"),
            where=POSTED
        ),
    )
    return new_projects


def insert_new_employees(
    txn: Transaction, employees: DataFrame, from_date: date = history.OPENING_DATE
) -> None:
    """Insert the ``employees`` that are not in the warehouse yet and initialise their rate history."""
    history.record_initial_rates(
        txn, insert_unseen(txn, EMPLOYEES, employees), from_date
    )


def upsert_employees(txn: Transaction, batch: DataFrame, from_date: date) -> DataFrame:
    """Upsert the employees in ``batch`` (``id``, ``employee_name``, ``rate``) and record every new rate.

    Returns all employees with their ``action``: hired, changed, unchanged, or kept if absent from the batch.
    Rejects the entire batch with ``IntegrityError`` if it sets a stored rate to null or contains duplicate ids.
    """
    existing, batch = txn.read_or_empty(EMPLOYEES), EMPLOYEES.conform(batch)
    nulled_rates = find_changed_values(existing, batch, "id", "rate").filter(
        "new_rate IS NULL"
    )
    require_no_violations(nulled_rates, "a stored rate cannot be blanked")
    merged = upsert(existing, batch, EMPLOYEES.match_key)
    run_concurrently(
        txn.spark,
        lambda: txn.replace(EMPLOYEES.name, EMPLOYEES.conform(merged)),
        lambda: history.capture_rate_changes(txn, existing, batch, from_date),
    )
    enforce_constraints(txn, [EMPLOYEES, RATE_HISTORY])
    return merged.replace(
        {"inserted": "hired", "updated": "changed"}, subset=["action"]
    )


def join_rate_history(version: Version, employees: DataFrame) -> DataFrame:
    """Join ``employees`` to their rate history, adding ``from_date`` and ``history_rate`` (null if unmatched)."""
    rates = version.read(RATE_HISTORY.name).selectExpr(
        "employee_id", "from_date", "rate AS history_rate"
    )
    return rates.join(
        employees.withColumnRenamed("id", "employee_id"), "employee_id", "right"
    )


def compute_control_totals(version: Version) -> DataFrame:
    """Return one row of counts and sums over the logs, rate history, projects and current rates."""

    def scalar_aggregate(table: Table, agg_expr: str) -> Column:
        return version.read_or_empty(table).selectExpr(agg_expr).scalar()

    log_totals = version.read_or_empty(LOGS).selectExpr(
        "count(*) AS log_rows",
        "count_if(required_review) AS flagged_rows",
        "sum(work_hours) AS hours_total",
    )
    return log_totals.select(
        "log_rows",
        "flagged_rows",
        scalar_aggregate(RATE_HISTORY, "count(*)").alias("history_rows"),
        scalar_aggregate(PROJECTS, "count_if(NOT is_active)").alias("closed_projects"),
        "hours_total",
        scalar_aggregate(EMPLOYEES, "sum(rate)").alias("rate_total"),
    )
