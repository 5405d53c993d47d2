"""Payouts: record a period's salaries and mark exactly the logs they cover as paid, in a single transaction."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.mutations import update
from tallyloom.plans.payroll.reports import PAYABLE, SALARY
from tallyloom.plans.payroll.tables import EMPLOYEES, LOGS
from tallyloom.schema import Table
from tallyloom.sources.warehouse import Transaction, Warehouse

PAYOUTS = Table(
    "payouts",
    {
        "payout": "int",
        "first_day": "date",
        "last_day": "date",
        "employee_id": "string",
        "log_rows": "bigint",
        "worked_hours": "bigint",
        "rate": "bigint",
        "salary": "decimal(24,2)",
    },
    primary_key=("payout", "employee_id"),
)


def run_payout(warehouse: Warehouse, first_day: date, last_day: date) -> DataFrame:
    """Pay the unpaid, unflagged hours in an inclusive date range at the current rates, and return the salaries.

    Logs for unknown employees or employees without a rate stay unpaid until a later payout. Overtime is computed per
    payout and excludes previously paid hours. Every payout consumes a sequence number, even if there is nothing to
    pay, as on a rerun. The payout is atomic: if it fails, no salaries are recorded and no logs are marked as paid.
    """
    if first_day > last_day:
        raise ValueError(
            f"the period ends on {last_day}, before it starts on {first_day}"
        )
    payable_filter = (
        f"{PAYABLE} AND work_date BETWEEN DATE '{first_day}' AND DATE '{last_day}'"
    )
    with warehouse.change() as txn:
        agg_exprs = F.expr("count(*) AS log_rows"), F.expr(
            "sum(work_hours) AS worked_hours"
        )
        hours = (
            txn.read_or_empty(LOGS)
            .filter(payable_filter)
            .groupBy("employee_id")
            .agg(*agg_exprs)
        )
        rates = (
            txn.read(EMPLOYEES.name)
            .filter("rate IS NOT NULL")
            .selectExpr("id AS employee_id", "rate")
        )
        metadata = {
            "payout": txn.next_number("payout"),
            "first_day": first_day,
            "last_day": last_day,
        }
        salaries = hours.join(rates, "employee_id").withColumns(
            {name: F.lit(val) for name, val in metadata.items()}
        )
        payouts = txn.append(PAYOUTS, salaries.withColumn("salary", F.expr(SALARY)))
        if not payouts.isEmpty():
            _mark_paid(txn, payable_filter, payouts)
    return payouts


def _mark_paid(txn: Transaction, payable_filter: str, payouts: DataFrame) -> None:
    """Mark the logs covered by ``payouts`` as paid, rewriting only the table parts that contain a payable log.

    Paid logs are stored separately, so later payouts never rewrite them.
    """
    logs = txn.withdraw(LOGS.name, payable_filter).join(
        payouts.select("employee_id", "payout"), "employee_id", "left"
    )
    updated_logs = update(
        logs,
        F.expr(f"payout IS NOT NULL AND {payable_filter}"),
        {"is_paid": F.lit(True)},
    )
    txn.route(updated_logs, F.expr("is_paid IS TRUE"), [LOGS, LOGS])
