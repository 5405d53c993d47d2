"""Payroll jobs that run on an existing warehouse. ``books_dir`` is the ``output_dir`` of the jobs that loaded it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans.payroll import books, payouts, procedures, reports
from tallyloom.plans.payroll.tables import EMPLOYEES, LOGS, RATE_HISTORY
from tallyloom.sources.literals import from_rows
from tallyloom.sources.warehouse import existing_warehouse


def log_work(
    spark: SparkSession,
    books_dir: str,
    employee_id: str,
    project_id: str,
    work_date: date,
    hours: int,
    today: date,
) -> DataFrame:
    """Post one work entry and return its outcome."""
    warehouse = existing_warehouse(spark, books_dir)
    return _create_outcome_df(
        spark,
        procedures.log_work(
            warehouse, employee_id, project_id, work_date, hours, today
        ),
    )


def change_rates(
    spark: SparkSession, books_dir: str, changes: str, today: date
) -> DataFrame:
    """Apply a JSON array of ``employee_id`` and ``rate_change`` (percent) objects and return the outcome."""
    return _create_outcome_df(
        spark,
        procedures.change_rates(existing_warehouse(spark, books_dir), changes, today),
    )


def index_rates(
    spark: SparkSession, books_dir: str, percent: int, today: date
) -> DataFrame:
    """Apply indexation to all stored rates and return the outcome."""
    return _create_outcome_df(
        spark,
        procedures.index_rates(existing_warehouse(spark, books_dir), percent, today),
    )


def close_project(
    spark: SparkSession, books_dir: str, project_id: str, today: date
) -> DataFrame:
    """Close one project, grant its bonus hours, and return the outcome."""
    return _create_outcome_df(
        spark,
        procedures.close_project(
            existing_warehouse(spark, books_dir), project_id, today
        ),
    )


def pay_out(
    spark: SparkSession, books_dir: str, first_day: date, last_day: date
) -> DataFrame:
    """Record the salaries for a pay period, mark their logs as paid, and return the salaries."""
    return payouts.run_payout(existing_warehouse(spark, books_dir), first_day, last_day)


def monthly_salaries(spark: SparkSession, books_dir: str) -> DataFrame:
    """Compute each employee's monthly salary from the stored unpaid, unflagged hours."""
    return reports.compute_monthly_salaries(
        *_read_logs_and_employees(spark, books_dir)
    ).drop("rate")


def salaries(
    spark: SparkSession, books_dir: str, first_day: date, last_day: date
) -> DataFrame:
    """Compute each employee's salary from the stored unpaid, unflagged hours in an inclusive date range."""
    return reports.compute_salaries(
        *_read_logs_and_employees(spark, books_dir), first_day, last_day
    )


def review_notices(spark: SparkSession, books_dir: str) -> DataFrame:
    """Return the employees whose stored unpaid hours require review, by month."""
    return reports.get_monthly_review_notices(
        *_read_logs_and_employees(spark, books_dir)
    )


def notices_for_period(
    spark: SparkSession, books_dir: str, first_day: date, last_day: date
) -> DataFrame:
    """Return the employees whose stored unpaid hours in an inclusive date range require review."""
    return reports.get_period_review_notices(
        *_read_logs_and_employees(spark, books_dir), first_day, last_day
    )


def best_workers(
    spark: SparkSession, books_dir: str, project_id: str | None = None
) -> DataFrame:
    """Return the top three employees by stored hours for each project, or only for ``project_id`` if given."""
    return reports.get_top_workers(
        *_read_logs_and_employees(spark, books_dir), project_id
    )


def project_costs(spark: SparkSession, books_dir: str) -> DataFrame:
    """Compute each project's labour cost, pricing every stored log at the rate effective on its work date."""
    version = existing_warehouse(spark, books_dir).current()
    return reports.compute_project_costs(
        version.read_or_empty(LOGS), version.read(RATE_HISTORY.name)
    )


def totals(spark: SparkSession, books_dir: str) -> DataFrame:
    """Compute control totals over the payroll tables, for reconciliation before and after a transaction."""
    return books.compute_control_totals(existing_warehouse(spark, books_dir).current())


def _read_logs_and_employees(
    spark: SparkSession, books_dir: str
) -> tuple[DataFrame, DataFrame]:
    version = existing_warehouse(spark, books_dir).current()
    return version.read_or_empty(LOGS), version.read(EMPLOYEES.name)


def _create_outcome_df(spark: SparkSession, outcome: str) -> DataFrame:
    return from_rows(spark, [(outcome,)], {"outcome": "string"})
