"""Payroll table definitions."""

from tallyloom.schema import ForeignKey, Table
from tallyloom.sources.inputs import INPUT_COLUMNS

POSTED = "is_paid IS NOT NULL"
"""Predicate that separates posted logs from entries pending validation; the input table contains both."""

EMPLOYEES = Table(
    "employees",
    {"id": "string", "employee_name": "string", "rate": "bigint"},
    primary_key=("id",),
)
PROJECTS = Table("projects", INPUT_COLUMNS["projects"], primary_key=("id",))

LOGS = Table(
    "logs",
    INPUT_COLUMNS["work_logs"],
    defaults={
        "required_review": "false",
        "is_paid": "false",
        "logged_at": "localtimestamp()",
    },
)

ENTRY_COLUMNS = {
    name: LOGS.columns[name]
    for name in ("employee_id", "project_id", "work_date", "work_hours", "logged_at")
}
REFUSED_ENTRIES = Table("refused_entries", {**ENTRY_COLUMNS, "outcome": "string"})

RATE_HISTORY = Table(
    "rate_history",
    {
        "history_id": "bigint",
        "employee_id": "string",
        "step": "int",
        "rate": "bigint",
        "from_date": "date",
    },
    primary_key=("history_id",),
    natural_key=("employee_id", "step"),
    serial="history_id",
    foreign_keys=(ForeignKey("employee_id", EMPLOYEES.name, "id"),),
    defaults={"from_date": "current_date()"},
)

CALL_KEY = {"project_id": "string", "reviewed_at": "timestamp_ntz"}
ACCEPTED_CALLS = Table(
    "accepted_calls",
    {**CALL_KEY, "changes": "array<struct<employee_id:string,percent:int>>"},
)
REJECTED_CALLS = Table(
    "rejected_calls", {**CALL_KEY, "rate_changes": "string", "reason": "string"}
)
