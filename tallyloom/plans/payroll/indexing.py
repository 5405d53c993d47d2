"""Wage indexation: adjust all hourly rates by a percentage, with an extra increase for rates below the mean."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numbers import change_by_percent
from tallyloom.plans.payroll.history import append_rate_history
from tallyloom.plans.payroll.tables import EMPLOYEES
from tallyloom.session import run_concurrently
from tallyloom.sources.scratch import snapshot
from tallyloom.sources.warehouse import Transaction

EXTRA_PERCENT_BELOW_MEAN = 2


def apply_rate_indexation(
    employees: DataFrame, percent: int, num_rounds: int = 1
) -> DataFrame:
    """Apply ``num_rounds`` rounds of indexation to the employees' rates, recomputing the mean before each round.

    Adds ``old_rate`` and ``times_below``, the number of rounds in which the rate was below the mean. Equal rates get
    equal adjustments, so the means are computed from employee counts per rate and ``employees`` needs only one more
    scan.
    """
    indexed = employees.selectExpr("*", "rate AS old_rate", "0 AS times_below")
    rate_counts = (
        indexed.filter("rate IS NOT NULL").groupBy("rate", "times_below").count()
    )
    if num_rounds > 1:
        rate_counts = snapshot(rate_counts, "rates")
    for _ in range(num_rounds):
        total, count = rate_counts.selectExpr(
            "sum(CAST(rate AS decimal(19,0)) * count)", "sum(count)"
        ).first()
        # An integer rate is below the mean if and only if it is below the ceiling of the mean.
        below_mean = f"rate < {-(-int(total) // count) if count else 'NULL'}"
        updates = {
            "rate": F.expr(
                change_by_percent(
                    "rate",
                    f"IF({below_mean}, {percent + EXTRA_PERCENT_BELOW_MEAN}, {percent})",
                )
            ),
            "times_below": F.expr(f"times_below + IF({below_mean}, 1, 0)"),
        }
        indexed = indexed.withColumns(updates)
        rate_counts = rate_counts.withColumns(updates)
    return indexed


def index_rates(txn: Transaction, percent: int, from_date: date) -> DataFrame:
    """Apply one indexation round to the stored rates, record changes in the history, and return the employees."""
    indexed = apply_rate_indexation(txn.read(EMPLOYEES.name), percent)
    changed_rates = indexed.filter("rate != old_rate").selectExpr(
        "id AS employee_id", "1 AS step", "rate"
    )
    run_concurrently(
        txn.spark,
        lambda: txn.replace(EMPLOYEES.name, EMPLOYEES.conform(indexed)),
        lambda: append_rate_history(
            txn, changed_rates.withColumn("from_date", F.lit(from_date))
        ),
    )
    return indexed
