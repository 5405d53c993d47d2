"""Ordered state transitions and change detection between snapshots."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.keys import add_group_row_numbers
from tallyloom.sources.scratch import snapshot

STEPS_PER_PASS = 200_000
_STEPS_PER_CHUNK = 64

StateTransition = Callable[[str, str], str]
"""Builds the SQL for the next state from SQL expressions for the current state and one operand."""


def apply_in_order(
    states_df: DataFrame,
    steps_df: DataFrame,
    key: str,
    order_by: Sequence[str],
    transition: StateTransition,
    steps_per_pass: int = STEPS_PER_PASS,
) -> DataFrame:
    """Apply each key's steps to its ``state`` in order, for recurrences that window functions cannot express.

    ``states_df`` has one row per key, with a ``state`` column. ``steps_df`` has the key, the non-null ``order_by``
    columns and an ``operand``. Returns one row per step whose key is in ``states_df``, with its 1-based ``step_no``,
    the state ``before`` and ``after`` it, and ``moves``, the running count of steps that changed the state.

    A key's steps must be applied sequentially. To bound task memory, they are ordered by a distributed sort and
    applied at most ``steps_per_pass`` at a time; only keys with more steps need additional passes.
    ``steps_df`` is scanned twice, so it should be read directly from a materialized table.
    """
    steps_df = steps_df.select(key, *order_by, "operand")
    states_df = states_df.selectExpr(key, "state", "0L AS moves")
    max_steps = steps_df.groupBy(key).count().agg(F.max("count")).first()[0] or 0
    if max_steps <= steps_per_pass:
        return _apply_pass(states_df, steps_df, key, order_by, transition, 0)

    numbered_df = snapshot(
        add_group_row_numbers(steps_df, [key], order_by, "_number", steps_per_pass),
        "numbered-steps",
    )
    pass_dfs = []
    for offset in range(0, max_steps, steps_per_pass):
        batch_df = numbered_df.filter(
            f"_number > {offset} AND _number <= {offset + steps_per_pass}"
        )
        pass_dfs.append(
            snapshot(
                _apply_pass(states_df, batch_df, key, order_by, transition, offset),
                "applied-steps",
            )
        )
        states_df = (
            pass_dfs[-1]
            .filter(f"step_no = {offset + steps_per_pass}")
            .selectExpr(key, "after AS state", "moves")
        )
        if states_df.isEmpty():
            break
    return reduce(DataFrame.union, pass_dfs)


def _apply_pass(
    states_df: DataFrame,
    steps_df: DataFrame,
    key: str,
    order_by: Sequence[str],
    transition: StateTransition,
    offset: int,
) -> DataFrame:
    grouped_df = steps_df.groupBy(key).agg(
        F.expr(
            f"sort_array(collect_list(struct({', '.join(order_by)}, operand))) AS steps"
        )
    )
    trace_df = grouped_df.join(states_df, key).selectExpr(
        key,
        f"posexplode(arrays_zip(steps, {_state_trace_sql(transition)})) AS (index, pair)",
    )
    return trace_df.selectExpr(
        key, "pair.steps.*", f"{offset + 1}L + index AS step_no", "pair.`1`.*"
    )


def _state_trace_sql(transition: StateTransition) -> str:
    """Build the SQL for ``(before, after, moves)`` at each of a row's ``steps``, given its ``state`` and ``moves``.

    Appending to an array copies it, so building the trace as one array would take quadratic time. Instead the steps
    are split into small chunks: a first scan computes each chunk's initial state, and a second computes its trace.
    """

    def build_next_entry_sql(previous: str) -> str:
        after_sql = transition(f"{previous}.after", "steps[i].operand")
        change_count_sql = (
            f"{previous}.moves + int(NOT {after_sql} <=> {previous}.after)"
        )
        return f"struct({previous}.after AS before, {after_sql} AS after, {change_count_sql} AS moves)"

    chunk_size = _STEPS_PER_CHUNK
    chunk_indices = (
        f"sequence(n * {chunk_size}, least((n + 1) * {chunk_size}, size(steps)) - 1)"
    )
    last_chunk = f"int((size(steps) - 1) div {chunk_size})"
    end_state = f"aggregate({chunk_indices}, element_at(starts, -1), (entry, i) -> {build_next_entry_sql('entry')})"
    start_states = f"""aggregate(sequence(0, {last_chunk}), array(struct(state AS before, state AS after, moves)),
        (starts, n) -> IF(n = {last_chunk}, starts, array_append(starts, {end_state})))"""
    chunk_trace = f"aggregate({chunk_indices}, array(start), (seen, i) -> array_append(seen, {build_next_entry_sql('element_at(seen, -1)')}))"
    return f"flatten(transform({start_states}, (start, n) -> slice({chunk_trace}, 2, {chunk_size})))"


def find_changed_values(
    before_df: DataFrame, after_df: DataFrame, key: str, value: str
) -> DataFrame:
    """Return the keys in ``after_df`` whose ``value`` differs from ``before_df``, using null-safe comparison.

    A missing key counts as null. Outputs ``old_<value>``, ``new_<value>`` and ``change_kind`` (``insert``/``update``).
    """
    old_df = before_df.selectExpr(
        key, f"{value} AS old_{value}", "'update' AS change_kind"
    )
    joined_df = after_df.selectExpr(key, f"{value} AS new_{value}").join(
        old_df, key, "left"
    )
    return joined_df.filter(f"old_{value} IS DISTINCT FROM new_{value}").selectExpr(
        key,
        f"old_{value}",
        f"new_{value}",
        "coalesce(change_kind, 'insert') AS change_kind",
    )
