"""Test conversation repair against a reference search over all edits. All chat turns are synthetic."""

import random
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm import conversation_repair, edit_audits
from tallyloom.llm.chat import check_turn_order
from tallyloom.llm.conversation_repair import STRETCH_ROWS, plan_repairs
from tallyloom.llm.edit_audits import Audit
from tallyloom.llm.turn_edits import (
    END,
    START,
    EditCosts,
    find_best_state_path,
    merged_summary,
)
from tests.llm.repairs import find_min_cost_repair, build_expected_report
from tests.support import collect_sorted_rows, table

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

edits = st.text("DIKR", max_size=40)
cost_strategy = st.integers(0, 4)


@settings(deadline=None, max_examples=300)
@given(edits, edits, edits, edits, st.sampled_from([1, 3, edit_audits.HASH_MODULUS]))
def test_audits_sort_lexicographically_despite_hash_collisions(
    prefix, common_edits, left, right, modulus
):
    with patch.object(edit_audits, "HASH_MODULUS", modulus):
        prefix_audit = Audit().extended(prefix)
        left_audit = prefix_audit.extended(common_edits + left)
        right_audit = prefix_audit.extended(common_edits + right)
    assert (left_audit < right_audit, right_audit < left_audit) == (
        left < right,
        right < left,
    )
    assert (
        str(left_audit) == prefix + common_edits + left
        and left_audit.prefix(len(prefix)) is prefix_audit
    )


@settings(deadline=None, max_examples=500)
@given(
    st.text("suaoSUAOx", max_size=10),
    st.builds(
        EditCosts, cost_strategy, cost_strategy, st.integers(1, 4), cost_strategy
    ),
)
def test_repair_minimizes_cost_and_breaks_ties_lexicographically(turn_codes, costs):
    rows = [
        (
            code.lower(),
            "",
            "blank" if code == "x" else "truncated" if code.isupper() else None,
        )
        for code in turn_codes
    ]
    assert (
        costs.repairs(turn_codes, START)[END] == find_min_cost_repair(rows, costs)[:2]
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.text("suaoSUAOx", min_size=1, max_size=3), min_size=1, max_size=4),
        min_size=1,
        max_size=4,
    ),
    st.builds(
        EditCosts, cost_strategy, cost_strategy, st.integers(1, 4), cost_strategy
    ),
)
def test_hierarchical_summary_merge_matches_single_pass_audit(chunk_groups, costs):
    summaries = [
        [costs.summary(turn_codes) for turn_codes in group] for group in chunk_groups
    ]
    audit = ""
    for group, group_summaries, boundary_states in zip(
        chunk_groups,
        summaries,
        find_best_state_path(list(map(merged_summary, summaries)), START, END),
    ):
        for turn_codes, (start_state, end_state) in zip(
            group, find_best_state_path(group_summaries, *boundary_states)
        ):
            audit += costs.repairs(turn_codes, start_state)[end_state][1]
    assert audit == costs.repairs("".join(map("".join, chunk_groups)), START)[END][1]


def test_summaries_per_task_are_bounded_for_long_conversation(spark, monkeypatch):
    original_store = conversation_repair.store
    max_group_sizes = []

    def spy_store(df, label):
        stored_df = original_store(df, label)
        if label == "bundles":
            max_group_sizes.append(stored_df.selectExpr("max(size(parts))").first()[0])
        return stored_df

    monkeypatch.setattr(conversation_repair, "store", spy_store)
    turns_df = spark.range(200).selectExpr(
        "0L AS conv_id", "id AS turn", "'user' AS role", "concat(id, '.') AS text"
    )
    assert collect_sorted_rows(
        plan_repairs(turns_df, stretch_rows=5).findings(), "audit"
    ) == [("KR" * 100,)]
    assert max_group_sizes == [5, 5, 2]


@pytest.mark.parametrize(
    ("costs", "stretch_rows"),
    [(EditCosts(), STRETCH_ROWS), (EditCosts(), 3), (EditCosts(3, 3, 1, 1), 4)],
)
def test_report_is_independent_of_chunk_size(spark, costs, stretch_rows):
    rng, rows = random.Random(1), []
    for conv_id in [None, *range(60)]:
        for _ in range(rng.randrange(30)):
            role = rng.choice(
                ["user", "assistant"] * 4 + ["system", "agent", "tool", "", None]
            )
            text = rng.choice(
                [f"Line {rng.randrange(20)}."] * 6
                + ["cut off", "Why?\n ", "no. ", " ", None]
            )
            rows.append((conv_id, rng.choice([None, *range(-3, 30)]), role, text))
    conv_ids = [None, *range(62)]
    repairs = plan_repairs(
        table(spark, TURNS_SCHEMA, rows).repartition(3), costs, stretch_rows
    )
    assert collect_sorted_rows(
        repairs.report(table(spark, "conv_id bigint", zip(conv_ids)))
    ) == build_expected_report(rows, conv_ids, costs)


def test_lists_all_edits_and_produces_valid_conversation(spark):
    long_text = "word " * 500_000 + "end."
    messages = [
        ("system", "Be brief."),
        ("user", "Hello?"),
        ("user", "Hello?"),
        ("user", long_text),
        ("user", "And th"),
    ]
    rows = [(1, turn, *message) for turn, message in zip([0, 1, 1, 4, 5], messages)]
    repairs = plan_repairs(
        table(spark, TURNS_SCHEMA, rows).selectExpr(
            "*", "1 AS number", "2 AS fault", "3 AS digest"
        )
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            repairs.edits(), "step", "edit", "turn", "fault", "new_role"
        )
    ] == [
        ("K", 0, None, None),
        ("K", 1, None, None),
        ("D", 1, "duplicate", None),
        ("R", 4, None, "assistant"),
        ("D", 5, "truncated", None),
    ]
    assert [row[2:] for row in collect_sorted_rows(repairs.turns())] == [
        *messages[:2],
        ("assistant", long_text),
    ]
    assert collect_sorted_rows(
        check_turn_order(repairs.turns()), "valid", "complete"
    ) == [(True, True)]


def test_repairs_conversation_exceeding_single_window(spark):
    num_turns = 210_000
    role_expr = "IF(id % 2 = 0 OR id % 1000 = 1, 'user', 'assistant') AS role"
    turns_df = spark.range(num_turns).selectExpr(
        "0L AS conv_id", "id AS turn", role_expr, "concat(id, '.') AS text"
    )
    (result,) = plan_repairs(turns_df).findings().collect()
    assert (result.cost, result.illegal, result.audit) == (
        210,
        420,
        ("KR" + "K" * 998) * 210,
    )


def test_handles_empty_input(spark):
    empty_df = table(spark, TURNS_SCHEMA, [])
    repairs = plan_repairs(empty_df)
    assert repairs.turns().isEmpty() and repairs.report(empty_df).isEmpty()
