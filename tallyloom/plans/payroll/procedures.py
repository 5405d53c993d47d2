"""Payroll procedures that apply a single request to an existing warehouse.

Each call runs in its own transaction, sees all earlier commits, and returns its outcome. A rejected request is recorded
with its reason and modifies no logs, projects or rates. The business rules are the same as in the batch jobs.
"""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from tallyloom.plans.payroll import closing, entries, indexing, rates
from tallyloom.plans.payroll.tables import EMPLOYEES, ENTRY_COLUMNS, PROJECTS
from tallyloom.sources.literals import from_rows
from tallyloom.sources.warehouse import Transaction, Warehouse

APPLIED = "applied"


def log_work(
    warehouse: Warehouse,
    employee_id: str,
    project_id: str,
    work_date: date,
    work_hours: int,
    today: date,
) -> str:
    """Post one work entry as unpaid, flagged if it needs review. Returns ``accepted`` or the rejection reason."""
    entry = from_rows(
        warehouse.spark,
        [(employee_id, project_id, work_date, work_hours, today)],
        ENTRY_COLUMNS,
    )
    with _transaction(warehouse) as txn:
        outcomes = entries.post_entries(
            txn, entry, txn.read_or_empty(PROJECTS), txn.read(EMPLOYEES.name)
        )
        return outcomes.first().outcome


def change_rates(
    warehouse: Warehouse, changes: Sequence[tuple[str, int]] | str, today: date
) -> str:
    """Apply percentage changes in order and record them in the rate history.

    ``changes`` is a sequence of (employee id, percent) pairs, or a pay review as a JSON string.
    Returns ``applied`` or the reason the entire request was rejected.
    """
    if not isinstance(changes, str):
        changes = json.dumps(
            [
                {"employee_id": employee_id, "rate_change": percent}
                for employee_id, percent in changes
            ]
        )
    schema = {
        name: PROJECTS.columns[name] for name in ("id", "reviewed_at", "rate_changes")
    }
    with _transaction(warehouse) as txn:
        # Rate requests are keyed by project. This one has none, so derive a synthetic id from the transaction number.
        request = from_rows(txn.spark, [(f"call {txn.number}", today, changes)], schema)
        if reason := rates.parse_rate_requests(request).first().reason:
            rates.record_new_rate_requests(txn, request)
            return reason
        rates.apply_rate_requests(txn, request)
        return APPLIED


def index_rates(warehouse: Warehouse, percent: int, today: date) -> str:
    """Adjust all rates by ``percent``, with an extra increase for rates below the mean. Returns ``applied``."""
    with _transaction(warehouse) as txn:
        indexing.index_rates(txn, percent, today)
        return APPLIED


def close_project(warehouse: Warehouse, project_id: str, today: date) -> str:
    """Close one project and post its bonuses, logged ``today``. Returns ``closed``, ``not_active`` or ``unknown``."""
    request = from_rows(warehouse.spark, [(project_id,)], {"project_id": "string"})
    with _transaction(warehouse) as txn:
        return closing.close_projects(txn, request, today).first().outcome


@contextmanager
def _transaction(warehouse: Warehouse) -> Iterator[Transaction]:
    with warehouse.change() as txn:
        yield txn
        txn.compact_fragmented()
