"""Micro-batch handler that incrementally updates the rate history from pay reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import join_aggregate
from tallyloom.operators.ranking import latest_per_key
from tallyloom.plans.payroll import rates
from tallyloom.plans.payroll.tables import ACCEPTED_CALLS, CALL_KEY
from tallyloom.schema import Table
from tallyloom.session import run_concurrently
from tallyloom.sources.entries import View
from tallyloom.sources.warehouse import Transaction
from tallyloom.streaming.running_table import IncrementalTable

CURRENT_HISTORY = Table(
    "current_rate_history",
    {"employee_id": "string", "step": "int", "rate": "bigint", "from_date": "date"},
)

# A row with a null step is a tombstone that invalidates all earlier revisions for that employee.
_REVISIONS = IncrementalTable(
    Table("rate_revisions", {**CURRENT_HISTORY.columns, "revision": "bigint"}),
    """SELECT * FROM {rows} ANTI JOIN (
           SELECT employee_id AS replayed, max(revision) AS replayed_in FROM {rows} WHERE step IS NULL GROUP BY ALL
       ) ON employee_id = replayed AND revision < replayed_in""",
)

_REVISION_STEPS_VIEW = View(
    "SELECT * EXCEPT (revision) FROM {rate_revisions} WHERE step IS NOT NULL",
    [_REVISIONS.table.name],
)

# Per-employee state: the last applied rate request, the resulting rate and the cumulative count of history steps.
_RATE_STATE_COLUMNS = {
    **CALL_KEY,
    "after": "bigint",
    "moves": "bigint",
    "revision": "bigint",
}
_LATEST_RATE_STATE_SQL = ", ".join(
    f"max_by({name}, revision) AS {name}" for name in _RATE_STATE_COLUMNS
)
_RATE_STATES = IncrementalTable(
    Table("rate_standings", {"employee_id": "string", **_RATE_STATE_COLUMNS}),
    f"SELECT employee_id, {_LATEST_RATE_STATE_SQL} FROM {{rows}} GROUP BY ALL",
)


def revise_history(
    change: Transaction, projects: DataFrame, employees: DataFrame
) -> None:
    """Record a batch of rate requests and extend each affected employee's history from the saved state.

    A request is late if it sorts before changes that were already applied. Only then are earlier requests reread, to
    replay the affected employees' histories from their initial rates in ``employees``.
    """
    rate_changes = rates.explode_rate_changes(
        rates.record_new_rate_requests(change, projects)
    )
    states = change.read_or_empty(_RATE_STATES.table)
    request_order = F.struct(*rates.CALL_ORDER)
    first_requests = rate_changes.groupBy("employee_id").agg(
        F.min(request_order).alias("earliest")
    )
    replay_ids = (
        first_requests.join(states, "employee_id")
        .filter(F.col("earliest") < request_order)
        .select("employee_id")
    )
    if not replay_ids.isEmpty():
        replay_changes = join_aggregate(
            rates.explode_rate_changes(change.read(ACCEPTED_CALLS.name)),
            replay_ids,
            ["employee_id"],
        )
        rate_changes = join_aggregate(
            rate_changes, replay_ids, ["employee_id"], "left_anti"
        ).unionByName(replay_changes)
        states = states.join(replay_ids, "employee_id", "left_anti")

    prior_states = states.selectExpr(
        "employee_id", "after AS last_rate", "moves AS earlier_moves"
    )
    employees_with_state = employees.join(
        prior_states, F.expr("id = employee_id"), "left"
    )
    steps = rates.rate_steps(
        employees_with_state.selectExpr("id", "coalesce(last_rate, rate) AS rate"),
        rate_changes,
    )
    steps = join_aggregate(steps, prior_states, ["employee_id"], "left")
    steps = steps.withColumn("moves", F.expr("moves + coalesce(earlier_moves, 0)"))

    revision = {"revision": F.lit(change.number)}
    history_updates = rates.build_rate_history(steps).unionByName(
        replay_ids, allowMissingColumns=True
    )
    new_states = latest_per_key(
        steps, ["employee_id"], "step_no", [*CALL_KEY, "after", "moves"]
    )
    run_concurrently(
        change.spark,
        lambda: _REVISIONS.upsert(
            change, history_updates.withColumns(revision), premerged=True
        ),
        lambda: _RATE_STATES.upsert(
            change, new_states.withColumns(revision), premerged=True
        ),
    )
    change.define_view(CURRENT_HISTORY.name, _REVISION_STEPS_VIEW)
