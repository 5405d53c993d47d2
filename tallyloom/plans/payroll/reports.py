"""Salaries, review notices, project rankings and labour costs. Logs are aggregated before joining to employees."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.filters import equals_or_not_null
from tallyloom.operators.joins import join_as_of
from tallyloom.operators.ranking import latest_per_key, top_n_per_group

STANDARD_HOURS = 160
OVERTIME_FACTOR = "1.25"

PAYABLE = "NOT is_paid AND NOT required_review"
AWAITING_REVIEW = "NOT is_paid AND required_review"

_OVERTIME_HOURS = f"greatest(worked_hours - {STANDARD_HOURS}, 0)"
SALARY = f"CAST(rate * (worked_hours + ({OVERTIME_FACTOR} - 1) * {_OVERTIME_HOURS}) AS decimal(24,2))"


def compute_salaries(
    logs: DataFrame, employees: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute each employee's salary at the current rate from unpaid, unflagged hours in an inclusive date range."""
    return _aggregate_salaries(
        logs.filter(F.col("work_date").between(first_day, last_day)), employees, []
    )


def compute_monthly_salaries(logs: DataFrame, employees: DataFrame) -> DataFrame:
    """Compute salaries as in :func:`compute_salaries` for every calendar month, keyed by ``month_start``."""
    return _aggregate_salaries(_with_month(logs), employees, ["month_start"])


def get_monthly_review_notices(logs: DataFrame, employees: DataFrame) -> DataFrame:
    """Return the names of employees whose unpaid hours require review, by month."""
    flagged = (
        _with_month(logs)
        .filter(AWAITING_REVIEW)
        .selectExpr("month_start", "employee_id AS id")
        .distinct()
    )
    return (
        flagged.join(employees, "id").select("month_start", "employee_name").distinct()
    )


def get_period_review_notices(
    logs: DataFrame, employees: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the names of employees whose unpaid hours in an inclusive date range require review."""
    period_logs = logs.filter(F.col("work_date").between(first_day, last_day))
    flagged = (
        period_logs.filter(AWAITING_REVIEW).selectExpr("employee_id AS id").distinct()
    )
    return employees.join(flagged, "id").select("employee_name").distinct()


def get_top_workers(
    logs: DataFrame, employees: DataFrame, project_id: str | None = None, top_n: int = 3
) -> DataFrame:
    """Return the top employees by hours, then days worked, for each project or only for ``project_id`` if given.

    Employees with the same name are aggregated together.
    """
    # Encode work dates as one bitmap per 64 days. Bitmaps are mergeable, allowing partial aggregation before the
    # first shuffle.
    day_bitmaps = logs.filter(equals_or_not_null("project_id", project_id)).selectExpr(
        "*",
        "shiftright(unix_date(work_date), 6) AS word",
        "shiftleft(1L, unix_date(work_date) & 63) AS day_bits",
    )
    agg_exprs = [
        F.expr("sum(work_hours) AS work_hours"),
        F.expr("bit_or(day_bits) AS day_bits"),
    ]
    totals = (
        day_bitmaps.groupBy("project_id", "employee_id", "word")
        .agg(*agg_exprs)
        .join(employees.withColumnRenamed("id", "employee_id"), "employee_id")
        .groupBy("project_id", "employee_name", "word")
        .agg(*agg_exprs)
        .groupBy("project_id", "employee_name")
        .agg(agg_exprs[0], F.expr("coalesce(sum(bit_count(day_bits)), 0) AS work_days"))
    )
    order_by = [
        F.desc_nulls_first("work_hours"),
        F.desc("work_days"),
        F.asc_nulls_last("employee_name"),
    ]
    ranked = top_n_per_group(totals, ["project_id"], order_by, top_n)
    return ranked.select(
        "project_id", "place", "employee_name", "work_hours", "work_days"
    )


def compute_project_costs(logs: DataFrame, rate_history: DataFrame) -> DataFrame:
    """Compute each project's ``hours`` and ``cost``, pricing logs at the rate effective at the end of their work date.

    ``rate_history`` holds each employee's rates by ``step`` and ``from_date``. The earliest rate also applies to all
    prior dates.
    """
    end_of_day_rates = latest_per_key(
        rate_history, ["employee_id", "from_date"], "step", ["rate"]
    )
    window_sql = "OVER (PARTITION BY employee_id ORDER BY from_date)"
    rate_periods = end_of_day_rates.selectExpr(
        "employee_id",
        "rate",
        f"IF(row_number() {window_sql} = 1, date_from_unix_date({-(2**31)}), from_date) AS valid_from",
        f"date_sub(lead(from_date) {window_sql}, 1) AS valid_to",
    )
    valid_logs = logs.dropna(subset=["project_id", "work_hours"])
    logs_with_rates = join_as_of(valid_logs, rate_periods, "employee_id", "work_date")
    return logs_with_rates.groupBy("project_id").agg(
        F.expr("sum(work_hours) AS hours"), F.expr("sum(work_hours * rate) AS cost")
    )


def register_table_functions(logs: DataFrame, employees: DataFrame) -> None:
    """Register ``best_workers(project)`` and ``salaries(first_day, last_day)`` as temporary SQL table functions."""
    spark = logs.sparkSession
    get_top_workers(logs, employees).createOrReplaceTempView("payroll_rankings")
    logs.filter(PAYABLE).createOrReplaceTempView("payroll_payable_logs")
    employees.createOrReplaceTempView("payroll_employees")
    spark.sql(
        """CREATE OR REPLACE TEMPORARY FUNCTION best_workers(project string) RETURNS TABLE
           RETURN SELECT * FROM payroll_rankings WHERE project_id = project"""
    )
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION salaries(first_day date, last_day date) RETURNS TABLE
            RETURN SELECT employee_id, employee_name, worked_hours, rate, {SALARY} AS salary
            FROM payroll_employees JOIN (
                SELECT employee_id, sum(work_hours) AS worked_hours FROM payroll_payable_logs
                WHERE work_date BETWEEN first_day AND last_day GROUP BY employee_id
            ) ON employee_id = id"""
    )


def _aggregate_salaries(
    logs: DataFrame, employees: DataFrame, period_cols: Sequence[str]
) -> DataFrame:
    hours = (
        logs.filter(PAYABLE)
        .groupBy("employee_id", *period_cols)
        .agg(F.expr("sum(work_hours) AS worked_hours"))
    )
    return hours.join(
        employees.withColumnRenamed("id", "employee_id"), "employee_id"
    ).selectExpr(
        "employee_id",
        *period_cols,
        "employee_name",
        "worked_hours",
        "rate",
        f"{SALARY} AS salary",
    )


def _with_month(logs: DataFrame) -> DataFrame:
    return logs.filter("work_date IS NOT NULL").selectExpr(
        "*", "trunc(work_date, 'MONTH') AS month_start"
    )
