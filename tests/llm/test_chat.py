"""Test that chat formatting round-trips and turn-order validation matches a reference loop. All turns are synthetic."""

import random
from hashlib import sha256

import pytest

from tallyloom.llm import chat
from tallyloom.llm.chat import (
    INSTRUCT,
    ChatTemplate,
    Role,
    audit_examples,
    check_turn_order,
    format_conversations,
)
from tests.llm.support import assert_no_python
from tests.support import sort_rows, get_physical_plan, collect_sorted_rows, table

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def get_sorted_turns(rows, target_conv_id):
    turns = [
        (turn, role or "", text or "")
        for conv_id, turn, role, text in rows
        if conv_id == target_conv_id
    ]
    return sorted(turns, key=lambda row: (row[0] is None, row[0] or 0, *row[1:]))


def test_applies_chat_template_with_loss_on_assistant_turns_only(spark):
    turns_df = table(
        spark,
        TURNS_SCHEMA,
        [
            (1, 2, "assistant", "</s>"),
            (1, 0, "system", "Be brief"),
            (1, 1, "user", "[INST]?"),
        ],
    )
    (example,) = format_conversations(
        turns_df.selectExpr("*", "1 AS segments", "2 AS count", "3 AS part")
    ).collect()
    assert (
        example.text == r"<s>[SYS]Be brief[/SYS][INST][\INST]?[/INST][REPLY]<\/s></s>"
    )
    assert [segment.text for segment in example.segments if segment.loss] == [r"<\/s>"]
    assert example.valid and example.complete


def test_arbitrary_text_and_roles_round_trip(spark):
    rng = random.Random(4)
    fragments = [
        *sorted(INSTRUCT.markers),
        "\\",
        "\\\\",
        "[",
        "<",
        "/s>",
        "\n",
        "😀",
        "$1",
        " ok ",
    ]
    roles = ["user", "assistant", "assistant", "system", None, "[SAYS]\\"]
    rows = [
        (
            conv_id,
            turn,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(6))) or None,
        )
        for conv_id in [None, *range(60)]
        for turn in [None, *range(rng.randrange(5))]
    ]
    rows += [rows[-1], (99, 0, "assistant", "long \\" * 200_000)]

    def compute_expected_audit(conv_id):
        turns = get_sorted_turns(rows, conv_id)
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        assistant_text = "".join(text for _, role, text in turns if role == "assistant")
        return (
            len(turns),
            sha256(transcript.encode()).hexdigest(),
            len(assistant_text),
            sha256(assistant_text.encode()).hexdigest(),
        )

    audit_df = audit_examples(format_conversations(table(spark, TURNS_SCHEMA, rows)))
    expected = sort_rows(
        (conv_id, *compute_expected_audit(conv_id))
        for conv_id in {row[0] for row in rows}
    )
    assert collect_sorted_rows(audit_df, *audit_df.columns[:5]) == expected
    assert_no_python([get_physical_plan(audit_df)])


def test_validates_turn_order_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(chat, "TURNS_PER_PART", 2)
    rng = random.Random(5)
    rows = [
        (
            conv_id,
            turn,
            rng.choice(
                [["user", "assistant"][turn % 2]] * 12 + ["system", "tool", None]
            ),
            "",
        )
        for conv_id in range(80)
        for turn in range(-2, rng.randrange(6))
    ]
    rows += rng.sample(rows, 15)

    def compute_expected_result(conv_id):
        previous_role, invalid_turns = None, []
        for turn, role, _ in get_sorted_turns(rows, conv_id):
            if (
                role not in INSTRUCT.roles
                or previous_role not in INSTRUCT.roles[role].follows
            ):
                invalid_turns.append(turn)
            previous_role = role
        return (
            conv_id,
            len(invalid_turns),
            min(invalid_turns, default=None),
            not invalid_turns,
            previous_role == "assistant",
        )

    assert collect_sorted_rows(
        check_turn_order(table(spark, TURNS_SCHEMA, rows))
    ) == list(map(compute_expected_result, range(80)))


@pytest.mark.parametrize("opening", ["#", "[A]", "[A]]", "\\B"])
def test_rejects_ambiguous_markers(opening):
    with pytest.raises(ValueError, match="marker"):
        ChatTemplate("<s>", {"a": Role("[A]", "</s>"), "b": Role(opening, "</s>")})


def test_handles_empty_input(spark):
    assert audit_examples(
        format_conversations(table(spark, TURNS_SCHEMA, []))
    ).isEmpty()
