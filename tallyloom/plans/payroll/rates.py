"""Pay reviews. A *rate request* (or *call*) is a project's JSON array of percentage changes, applied atomically."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.json_values import (
    array_of_objects,
    as_integer,
    to_tagged_value,
    as_string,
)
from tallyloom.functions.numbers import change_by_percent
from tallyloom.operators.history import apply_in_order
from tallyloom.operators.ranking import latest_per_key
from tallyloom.plans.payroll.history import append_rate_history
from tallyloom.plans.payroll.tables import (
    ACCEPTED_CALLS,
    CALL_KEY,
    EMPLOYEES,
    REJECTED_CALLS,
)
from tallyloom.session import run_concurrently
from tallyloom.sources.scratch import snapshot
from tallyloom.sources.warehouse import Transaction

MIN_RATE = 500
CALL_ORDER = ["reviewed_at", "project_id"]


def parse_rate_requests(projects: DataFrame) -> DataFrame:
    """Parse each request into typed ``changes``. Invalid requests get null ``changes`` and a rejection ``reason``."""
    struct_sql = f"struct(lower({as_string('e.employee_id')}) AS employee_id, {as_integer('e.rate_change')} AS percent)"
    array_sql = array_of_objects(
        to_tagged_value("rate_changes"), "employee_id", "rate_change"
    )
    reason_sql = """CASE WHEN listed IS NULL THEN 'not_a_list_of_changes'
                     WHEN exists(listed, e -> e.employee_id IS NULL) THEN 'bad_employee_id'
                     WHEN exists(listed, e -> e.percent IS NULL) THEN 'bad_rate_change' END"""
    return (
        projects.filter("reviewed_at IS NOT NULL AND rate_changes IS NOT NULL")
        .selectExpr(
            "id AS project_id",
            "reviewed_at",
            "rate_changes",
            f"transform({array_sql}, e -> {struct_sql}) AS listed",
        )
        .selectExpr("*", f"{reason_sql} AS reason")
        .selectExpr(
            *REJECTED_CALLS.columns, "IF(reason IS NULL, listed, NULL) AS changes"
        )
    )


def explode_rate_changes(requests: DataFrame) -> DataFrame:
    """Explode accepted requests into one row per rate change, with its ``position`` in the request's array."""
    exploded = requests.selectExpr(
        *CALL_KEY, "posexplode(changes) AS (position, change)"
    )
    return exploded.selectExpr(
        "change.employee_id", *CALL_KEY, "position", "change.percent"
    )


def snapshot_accepted_changes(projects: DataFrame) -> DataFrame:
    """Materialise the changes from all valid requests in ``projects`` so that their JSON is parsed only once."""
    return snapshot(explode_rate_changes(parse_rate_requests(projects)), "rate-changes")


def rate_steps(employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply ``changes`` in request order and return each with the rate ``before`` and ``after`` it.

    Rounding and the minimum rate apply after every change, so the percentages cannot be compounded up front.
    """
    rates = employees.selectExpr("id AS employee_id", "bigint(rate) AS state")
    steps = changes.withColumnRenamed("percent", "operand")
    return apply_in_order(
        rates, steps, "employee_id", [*CALL_ORDER, "position"], _adjusted_rate_sql
    )


def build_rate_history(steps: DataFrame) -> DataFrame:
    """Return the steps that changed a rate, numbered from 1 per employee and effective from their review date."""
    changed = steps.filter("after != before")
    return changed.selectExpr(
        "employee_id",
        "int(moves) AS step",
        "after AS rate",
        "date(reviewed_at) AS from_date",
    )


def compute_final_rates(employees: DataFrame, steps: DataFrame) -> DataFrame:
    """Return the employees with their final ``rate``, ``old_rate`` and the number of ``changes`` applied to them."""
    last_steps = latest_per_key(
        steps.withColumnRenamed("employee_id", "id"),
        ["id"],
        "step_no",
        ["step_no", "after"],
    )
    return employees.join(last_steps, "id", "left").selectExpr(
        "id",
        "employee_name",
        "coalesce(after, rate) AS rate",
        "rate AS old_rate",
        "coalesce(step_no, 0) AS changes",
    )


def record_new_rate_requests(txn: Transaction, projects: DataFrame) -> DataFrame:
    """Record unprocessed requests as accepted or rejected, and return the accepted ones."""
    accepted, rejected = (
        txn.read_or_empty(table).select(*CALL_KEY)
        for table in (ACCEPTED_CALLS, REJECTED_CALLS)
    )
    seen_keys = accepted.union(rejected)
    new_requests = projects.join(
        seen_keys.withColumnRenamed("project_id", "id"),
        ["id", "reviewed_at"],
        "left_anti",
    )
    return txn.route(
        parse_rate_requests(new_requests),
        F.expr("IF(reason IS NULL, 0, 1)"),
        [ACCEPTED_CALLS, REJECTED_CALLS],
    )[0]


def apply_rate_requests(txn: Transaction, projects: DataFrame) -> DataFrame:
    """Apply new requests in ``projects`` to the stored employees and return the result of :func:`compute_final_rates`.

    Each individual change that alters a rate is recorded in the history.
    """
    employees = txn.read(EMPLOYEES.name)
    steps = rate_steps(
        employees, explode_rate_changes(record_new_rate_requests(txn, projects))
    )
    updated = compute_final_rates(employees, steps)
    run_concurrently(
        txn.spark,
        lambda: txn.replace(EMPLOYEES.name, EMPLOYEES.conform(updated)),
        lambda: append_rate_history(txn, build_rate_history(steps)),
    )
    return updated


def _adjusted_rate_sql(rate: str, percent: str) -> str:
    return f"IF({rate} IS NULL, NULL, greatest({change_by_percent(rate, percent)}, {MIN_RATE}))"
