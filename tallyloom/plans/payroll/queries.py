"""Payroll jobs that read a directory of input tables. Without ``output_dir``, they write to a temporary warehouse."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans.payroll import (
    books,
    closing,
    entries,
    history,
    indexing,
    payouts,
    rates,
    reports,
    run,
)
from tallyloom.plans.payroll.tables import POSTED, RATE_HISTORY
from tallyloom.sources.inputs import read_input, read_inputs
from tallyloom.sources.literals import from_rows
from tallyloom.sources.warehouse import Transaction, open_warehouse


def close_month(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: date = date(2024, 12, 1),
) -> DataFrame:
    """Post entries, close projects and update rates in one restartable run, and return the month's salaries."""
    return run.close_month(open_warehouse(spark, output_dir), data_dir, month)


def take_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    close: Sequence[str] = (),
    hired_on: date = history.OPENING_DATE,
) -> DataFrame:
    """Ingest new rows from ``data_dir``, close the projects listed in ``close``, and return a per-project summary."""
    warehouse = open_warehouse(spark, output_dir)
    run.ingest_delivery(
        warehouse, data_dir, _build_project_requests(spark, close), hired_on
    )
    return run.summarize_projects(warehouse.current())


def pay_period(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = date(2024, 11, 16),
    last_day: date = date(2024, 12, 15),
) -> DataFrame:
    """Load the payroll inputs from ``data_dir``, run the payout for a period, and return its salaries."""
    warehouse = open_warehouse(spark, output_dir)
    with warehouse.change() as txn:
        books.load_payroll_inputs(txn, data_dir)
    return payouts.run_payout(warehouse, first_day, last_day)


def change_staff(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    from_date: date = date(2025, 1, 1),
) -> DataFrame:
    """Upsert the employees from ``data_dir`` and return all employees with their rate history."""
    with open_warehouse(spark, output_dir).change() as txn:
        employees = books.upsert_employees(
            txn, read_input(spark, data_dir, "employees"), from_date
        )
    return books.join_rate_history(txn, employees)


def log_work(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate pending work entries, post the valid ones, and return every entry with its outcome."""
    with _payroll_transaction(spark, data_dir, output_dir) as txn:
        return entries.post_pending_entries(txn, data_dir)


def close_projects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    project_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Try to close the given projects (all by default) and return the outcomes with the bonus hours granted."""
    with _payroll_transaction(spark, data_dir, output_dir) as txn:
        return closing.close_projects(
            txn,
            (
                None
                if project_ids is None
                else _build_project_requests(spark, project_ids)
            ),
        )


def update_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the pay reviews and return each employee's old and new rate."""
    with _payroll_transaction(spark, data_dir, output_dir) as txn:
        updated = rates.apply_rate_requests(
            txn, read_input(spark, data_dir, "projects")
        )
    return updated.selectExpr(
        "id AS employee_id", "int(old_rate)", "rate AS new_rate", "changes"
    )


def opening_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialise the rate history from the current rates and return it."""
    with open_warehouse(spark, output_dir).change() as txn:
        books.insert_new_employees(txn, read_input(spark, data_dir, "employees"))
    return txn.read(RATE_HISTORY.name).drop(RATE_HISTORY.serial)


def rate_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialise the rate history, apply the pay reviews, and return the history."""
    with _payroll_transaction(spark, data_dir, output_dir) as txn:
        rates.apply_rate_requests(txn, read_input(spark, data_dir, "projects"))
    return txn.read(RATE_HISTORY.name).drop(RATE_HISTORY.serial)


def index_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, percent: int = 5
) -> DataFrame:
    """Apply indexation to all rates, effective today, and return each employee's old and new rate."""
    with _payroll_transaction(spark, data_dir, output_dir) as txn:
        indexed = indexing.index_rates(txn, percent, date.today())
    below_mean = "IF(rate IS NULL, NULL, times_below > 0) AS below_mean"
    return indexed.selectExpr(
        "id AS employee_id", "int(old_rate)", "rate AS new_rate", below_mean
    )


def projected_rates(
    spark: SparkSession, data_dir: str, percent: int = 5, years: int = 10
) -> DataFrame:
    """Return each employee's projected rate after ``years`` rounds of annual indexation."""
    indexed = indexing.apply_rate_indexation(
        read_input(spark, data_dir, "employees"), percent, years
    )
    return indexed.selectExpr(
        "id AS employee_id",
        "old_rate",
        "bigint(rate) AS new_rate",
        "times_below AS rounds_below",
    )


def monthly_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each employee's monthly salary from unpaid, unflagged hours."""
    return reports.compute_monthly_salaries(
        *read_inputs(spark, data_dir, "work_logs", "employees")
    ).drop("rate")


def salaries(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 11, 16),
    last_day: date = date(2024, 12, 15),
) -> DataFrame:
    """Compute each employee's salary from unpaid, unflagged hours in an inclusive date range."""
    return reports.compute_salaries(
        *read_inputs(spark, data_dir, "work_logs", "employees"), first_day, last_day
    )


def review_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employees whose unpaid hours require review, by month."""
    return reports.get_monthly_review_notices(
        *read_inputs(spark, data_dir, "work_logs", "employees")
    )


def notices_for_period(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 11, 16),
    last_day: date = date(2024, 12, 15),
) -> DataFrame:
    """Return the employees whose unpaid hours in an inclusive date range require review."""
    return reports.get_period_review_notices(
        *read_inputs(spark, data_dir, "work_logs", "employees"), first_day, last_day
    )


def best_workers(
    spark: SparkSession, data_dir: str, project_id: str | None = None
) -> DataFrame:
    """Return the top three employees by hours worked for each project, or only for ``project_id`` if given."""
    logs, employees = read_inputs(spark, data_dir, "work_logs", "employees")
    return reports.get_top_workers(logs.filter(POSTED), employees, project_id)


def project_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each project's labour cost using the rate effective on each work date."""
    logs, employees, projects = read_inputs(
        spark, data_dir, "work_logs", "employees", "projects"
    )
    steps = rates.rate_steps(employees, rates.snapshot_accepted_changes(projects))
    initial_rates = employees.filter("rate IS NOT NULL").selectExpr(
        "id AS employee_id", "0 AS step", "rate"
    )
    all_rates = rates.build_rate_history(steps).unionByName(
        initial_rates, allowMissingColumns=True
    )
    return reports.compute_project_costs(logs.filter(POSTED), all_rates)


def _build_project_requests(
    spark: SparkSession, project_ids: Sequence[str]
) -> DataFrame:
    return from_rows(spark, list(zip(project_ids)), {"project_id": "string"})


@contextmanager
def _payroll_transaction(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Iterator[Transaction]:
    with open_warehouse(spark, output_dir).change() as txn:
        books.load_payroll_inputs(txn, data_dir)
        yield txn
