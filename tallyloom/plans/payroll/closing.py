"""Close projects and distribute their unused hours to contributors as bonuses."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.dates import current_or_fixed_timestamp
from tallyloom.operators.joins import join_aggregate, prefilter
from tallyloom.operators.mutations import update
from tallyloom.plans.payroll.tables import LOGS, PROJECTS
from tallyloom.schema import Table
from tallyloom.session import run_concurrently
from tallyloom.sources.scratch import snapshot
from tallyloom.sources.warehouse import Transaction

BONUS_SHARE = Fraction(3, 4)
MAX_BONUS_HOURS = 16

CLOSURES = Table(
    "project_closures",
    {
        "project_id": "string",
        "employee_id": "string",
        "outcome": "string",
        "bonus_hours": "int",
        "work_date": "date",
    },
)


def evaluate_closures(
    projects: DataFrame, logs: DataFrame, requests: DataFrame | None = None
) -> DataFrame:
    """Return the ``outcome`` of closing each requested ``project_id``, one row per contributor if there is a bonus.

    If ``requests`` is omitted, every project in ``projects`` or ``logs`` is evaluated. Bonuses use the project's
    latest work date.
    """
    logs = logs.filter("project_id IS NOT NULL")
    if requests is not None:
        requests = snapshot(
            requests.select("project_id").distinct(), "closing-requests"
        )
        # Avoid skew: a join would shuffle all of a project's logs to one task. False positives are dropped below.
        logs = prefilter(logs, "project_id", requests)
    agg_exprs = [
        F.expr("sum(work_hours) AS work_hours"),
        F.expr("max(work_date) AS work_date"),
    ]
    contributions = snapshot(
        logs.groupBy("project_id", "employee_id").agg(*agg_exprs), "contributions"
    )
    totals = contributions.groupBy("project_id").agg(
        *agg_exprs, F.expr("nullif(count(employee_id), 0) AS heads")
    )
    project_stats = projects.selectExpr("id AS project_id", "*").join(
        totals, "project_id", "full"
    )
    if requests is not None:
        project_stats = requests.join(project_stats, "project_id", "left")

    outcome = "CASE WHEN id IS NULL THEN 'unknown' WHEN NOT is_active THEN 'not_active' ELSE 'closed' END"
    share = f"{BONUS_SHARE.numerator} * (estimated_time - work_hours) div ({BONUS_SHARE.denominator} * heads)"
    outcomes = project_stats.selectExpr(
        "project_id", "work_date", f"{outcome} AS outcome", f"{share} AS share"
    )
    has_bonus = "outcome = 'closed' AND share >= 1"
    bonuses = outcomes.filter(has_bonus).selectExpr(
        "*", f"least(share, {MAX_BONUS_HOURS}) AS bonus_hours"
    )
    contributors = contributions.select("project_id", "employee_id").filter(
        "employee_id IS NOT NULL"
    )
    without_bonus = outcomes.filter(f"({has_bonus}) IS NOT TRUE").select(
        "project_id", "outcome"
    )
    return join_aggregate(contributors, bonuses, ["project_id"]).unionByName(
        without_bonus, allowMissingColumns=True
    )


def close_projects(
    txn: Transaction, requests: DataFrame | None = None, logged_at: date | None = None
) -> DataFrame:
    """Close the requested projects (all by default), post bonuses as unpaid logs, and return the stored outcomes.

    Bonuses are logged at ``logged_at``, which defaults to the current time. Closed projects become inactive, so
    repeating a request does not grant a duplicate bonus.
    """
    projects = txn.read_or_empty(PROJECTS)
    outcomes = txn.append(
        CLOSURES, evaluate_closures(projects, txn.read_or_empty(LOGS), requests)
    )
    closed = outcomes.filter("outcome = 'closed'").selectExpr(
        "project_id AS id", "true AS closed"
    )
    if closed.isEmpty():
        return outcomes
    deactivated = update(
        projects.join(closed.distinct(), "id", "left"),
        F.col("closed"),
        {"is_active": F.lit(False)},
    )
    bonus_logs = outcomes.filter("bonus_hours IS NOT NULL").withColumnRenamed(
        "bonus_hours", "work_hours"
    )
    run_concurrently(
        txn.spark,
        lambda: txn.replace(PROJECTS.name, PROJECTS.conform(deactivated)),
        lambda: txn.append(
            LOGS,
            bonus_logs.withColumn("logged_at", current_or_fixed_timestamp(logged_at)),
        ),
    )
    return outcomes
