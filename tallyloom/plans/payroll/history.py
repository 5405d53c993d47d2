"""The append-only history of hourly rates. ``step`` is a per-employee sequence number starting at 0."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.history import find_changed_values
from tallyloom.operators.joins import join_aggregate
from tallyloom.plans.payroll.tables import RATE_HISTORY
from tallyloom.sources.loading import insert
from tallyloom.sources.warehouse import Transaction

# Effective date of the initial rates in the history.
OPENING_DATE = date(2020, 12, 26)


def record_initial_rates(
    txn: Transaction, new_employees: DataFrame, from_date: date
) -> None:
    """Insert a step 0 history row for each new employee with a non-null rate."""
    initial_rates = new_employees.filter("rate IS NOT NULL").selectExpr(
        "id AS employee_id", "0 AS step", "rate"
    )
    insert(txn, RATE_HISTORY, initial_rates.withColumn("from_date", F.lit(from_date)))


def append_rate_history(txn: Transaction, new_rates: DataFrame) -> None:
    """Append rows that continue each employee's sequence. In ``new_rates``, ``step`` must start at 1 per employee."""
    last_steps = (
        txn.read_or_empty(RATE_HISTORY)
        .groupBy("employee_id")
        .agg(F.expr("max(step) AS last_step"))
    )
    with_last_step = join_aggregate(new_rates, last_steps, ["employee_id"], "left")
    insert(
        txn,
        RATE_HISTORY,
        with_last_step.withColumn("step", F.expr("coalesce(last_step, -1) + step")),
    )


def capture_rate_changes(
    txn: Transaction, before: DataFrame, after: DataFrame, from_date: date
) -> DataFrame:
    """Compare two employee snapshots, then record and return the new employees and changed rates."""
    rate_changes = find_changed_values(before, after, "id", "rate").selectExpr(
        "id AS employee_id",
        "bigint(old_rate)",
        "bigint(new_rate)",
        "change_kind",
        f"DATE '{from_date}' AS from_date",
    )
    append_rate_history(
        txn,
        rate_changes.selectExpr(
            "employee_id", "1 AS step", "new_rate AS rate", "from_date"
        ),
    )
    return rate_changes
