"""Validate submitted work entries and post the valid ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.plans.payroll.tables import (
    EMPLOYEES,
    ENTRY_COLUMNS,
    LOGS,
    POSTED,
    PROJECTS,
    REFUSED_ENTRIES,
)
from tallyloom.sources.deliveries import claim_new_rows
from tallyloom.sources.warehouse import Transaction

MIN_HOURS, MAX_HOURS = 1, 24
REVIEW_ABOVE_HOURS = 16
REVIEW_AFTER_DAYS = 7

# Maps each rejection reason to its SQL predicate. The first matching rule applies.
REJECTION_RULES = {
    "project_closed": "NOT is_active",
    "unknown_employee": "known_employee IS NULL",
    "bad_hours": f"work_hours NOT BETWEEN {MIN_HOURS} AND {MAX_HOURS}",
    "unknown_project": "known_project IS NULL",
    "incomplete": "work_date IS NULL OR work_hours IS NULL",
}

_NEEDS_REVIEW = f"work_hours > {REVIEW_ABOVE_HOURS} OR datediff(date(logged_at), work_date) NOT BETWEEN 0 AND {REVIEW_AFTER_DAYS}"


def filter_pending_entries(work_logs: DataFrame) -> DataFrame:
    """Return the unposted rows of a batch or streaming DataFrame of work logs."""
    return work_logs.filter(f"NOT ({POSTED})").select(*ENTRY_COLUMNS)


def validate_entries(
    entries: DataFrame, projects: DataFrame, employees: DataFrame
) -> DataFrame:
    """Add each entry's ``outcome``, and flag accepted entries for review if too long, future-dated or logged late."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in REJECTION_RULES.items()
    )
    known_projects = projects.selectExpr(
        "id AS project_id", "is_active", "true AS known_project"
    )
    known_employees = employees.selectExpr(
        "id AS employee_id", "true AS known_employee"
    )
    return (
        entries.join(known_projects, "project_id", "left")
        .join(known_employees, "employee_id", "left")
        .selectExpr(
            *ENTRY_COLUMNS, f"CASE {when_clauses} ELSE 'accepted' END AS outcome"
        )
        .selectExpr(
            "*", f"IF(outcome = 'accepted', {_NEEDS_REVIEW}, NULL) AS required_review"
        )
    )


def post_entries(
    change: Transaction, entries: DataFrame, projects: DataFrame, employees: DataFrame
) -> DataFrame:
    """Append accepted entries to the logs as unpaid, quarantine rejected ones, and return all of them as stored."""
    validated = validate_entries(entries, projects, employees).withColumn(
        "is_paid", F.lit(False)
    )
    return union_entry_outcomes(
        *change.route(
            validated, F.expr("IF(outcome = 'accepted', 0, 1)"), [LOGS, REFUSED_ENTRIES]
        )
    )


def post_pending_entries(change: Transaction, data_dir: str) -> DataFrame:
    """Run :func:`post_entries` on pending entries in ``data_dir``. Entries have no key, so each file is posted once."""
    pending = filter_pending_entries(
        claim_new_rows(change, data_dir, "work_logs", "entries")
    )
    return post_entries(
        change, pending, change.read(PROJECTS.name), change.read(EMPLOYEES.name)
    )


def union_entry_outcomes(posted: DataFrame, rejected: DataFrame) -> DataFrame:
    """Union posted and rejected entries into one DataFrame with ``outcome`` and ``required_review``."""
    accepted = posted.selectExpr(
        *ENTRY_COLUMNS, "'accepted' AS outcome", "required_review"
    )
    return accepted.unionByName(rejected, allowMissingColumns=True)
