"""Format conversations for training, using a chat template defined as a finite-state machine over roles.

The current state is the role of the previous turn. Entering a state emits that role's segments, each with a loss mask
flag. An invalid transition is counted as a violation and processing continues from the new role, so an invalid
conversation is still formatted in full and the caller decides how to handle it.
"""

import re
from collections.abc import Iterable, Mapping, Set
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START = None
"""The initial state, before the first turn."""

TURNS_PER_PART = 1024


@dataclass(frozen=True)
class Role:
    """A state of the chat template, with its opening and closing markers.

    ``follows`` holds the allowed previous states, ``trained`` includes the role's text in the loss, and ``final``
    allows the role to end a conversation.
    """

    opening: str
    closing: str
    follows: Set[str | None] = frozenset()
    trained: bool = False
    final: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Role definitions keyed by name. Unknown roles use ``other``, with their name and ``name_end`` before the text."""

    begin: str
    roles: Mapping[str, Role]
    other: Role = Role("[ROLE]", "[/ROLE]")
    name_end: str = "[SAYS]"

    def __post_init__(self) -> None:
        if any(len(marker) < 2 or "\\" in marker for marker in self.markers):
            raise ValueError("a marker needs two characters or more, and no backslash")
        if len(set(self._openings)) <= len(self.roles) or any(
            a in b for a, b in permutations(self.markers, 2)
        ):
            raise ValueError(
                "each role needs its own opening, and no marker may contain another"
            )

    @property
    def markers(self) -> set[str]:
        """All control markers used by the template."""
        closings = (role.closing for role in (*self.roles.values(), self.other))
        return {self.begin, self.name_end, *self._openings, *closings}

    @property
    def _openings(self) -> list[str]:
        return [role.opening for role in (*self.roles.values(), self.other)]

    def escape(self, text: Column) -> Column:
        """Double every backslash, then escape each marker by inserting a backslash after its first character."""
        backslashes_escaped = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        return F.regexp_replace(
            backslashes_escaped,
            f"(?s)(?={_build_marker_pattern(self.markers)}).",
            r"$0\\",
        )

    def unescape(self, text: Column) -> Column:
        """Reverse the escaping applied by ``escape``."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def allows(self, prev_role: Column, role: Column) -> Column:
        """Check whether ``role`` may follow ``prev_role``, which is null for the first turn."""
        allowed = F.lit(False)
        for name, spec in self.roles.items():
            for predecessor in spec.follows:
                allowed |= prev_role.eqNullSafe(predecessor) & (role == name)
        return allowed

    def segments(self, role: Column, text: Column) -> Column:
        """Return a turn's segments as ``(text, loss)`` structs. Markers are always excluded from the loss."""

        def build_segments(spec: Role, opening: Column) -> Column:
            parts = [
                (opening, False),
                (self.escape(text), spec.trained),
                (F.lit(spec.closing), False),
            ]
            return F.array(*(_make_segment(part, loss) for part, loss in parts))

        role_cases = (
            F.when(role == name, build_segments(spec, F.lit(spec.opening)))
            for name, spec in self.roles.items()
        )
        fallback_opening = F.concat(
            F.lit(self.other.opening), self.escape(role), F.lit(self.name_end)
        )
        return F.coalesce(*role_cases, build_segments(self.other, fallback_opening))

    def read_back(self, formatted: Column) -> Column:
        """Parse a formatted conversation back into an array of ``(role, text)`` structs, one per turn."""

        def make_turn(role: Column, text: Column) -> Column:
            return F.struct(role.alias("role"), self.unescape(text).alias("text"))

        def strip_markers(raw_turn: Column, spec: Role) -> Column:
            inner_length = F.length(raw_turn) - len(spec.opening + spec.closing)
            return F.substring(raw_turn, len(spec.opening) + 1, inner_length)

        def parse_turn(raw_turn: Column) -> Column:
            role_cases = (
                F.when(
                    raw_turn.startswith(spec.opening),
                    make_turn(F.lit(name), strip_markers(raw_turn, spec)),
                )
                for name, spec in self.roles.items()
            )
            role_and_text = F.split(
                strip_markers(raw_turn, self.other), re.escape(self.name_end)
            )
            return F.coalesce(
                *role_cases,
                make_turn(self.unescape(role_and_text[0]), F.get(role_and_text, 1)),
            )

        raw_turns = F.split(
            F.substr(formatted, F.lit(len(self.begin) + 1)),
            f"(?={_build_marker_pattern(self._openings)})",
        )
        return F.transform(F.array_remove(raw_turns, ""), parse_turn)


INSTRUCT = ChatTemplate(
    begin="<s>",
    roles={
        "system": Role("[SYS]", "[/SYS]", follows={START}),
        "user": Role("[INST]", "[/INST]", follows={START, "system", "assistant"}),
        "assistant": Role(
            "[REPLY]", "</s>", follows={"user", "tool"}, trained=True, final=True
        ),
        "tool": Role("[TOOL]", "[/TOOL]", follows={"assistant", "tool"}),
    },
)


def format_turns(turns: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """Compute ``segments`` for each row of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) without a shuffle.

    A null role or text is treated as an empty string. Other columns are ignored.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    filled_df = turns.select("conv_id", "turn", role, text)
    return filled_df.select(
        "conv_id",
        "turn",
        "role",
        template.segments(F.col("role"), F.col("text")).alias("segments"),
    )


def check_turn_order(turns: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """Validate the role transitions of each conversation against the template.

    Returns the number of ``violations``, the turn number of the ``first_violation``, a ``valid`` flag (no violations)
    and a ``complete`` flag (the last role may end a conversation).

    Turns are ordered by turn number, nulls last, with ties broken by role. To support conversations of any length, each
    is split into chunks that are validated independently, leaving only the chunk boundaries to check.
    """
    role = F.col("role")
    steps_df = turns.groupBy(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role")
    ).count()
    steps_df = steps_df.withColumns(
        {"part": F.floor(F.col("turn") / TURNS_PER_PART), "step": _turn_sort_key()}
    )
    prev_role = F.lag("role").over(
        Window.partitionBy("conv_id", "part").orderBy("step")
    )
    entry_violations = (prev_role.isNotNull() & ~template.allows(prev_role, role)).cast(
        "int"
    )
    repeat_violations = F.when(template.allows(role, role), 0).otherwise(
        F.col("count") - 1
    )
    chunks = steps_df.withColumn(
        "faults", entry_violations + repeat_violations
    ).groupBy("conv_id", "part")
    chunks = chunks.agg(
        F.min("step").alias("first"),
        F.max("step").alias("last"),
        F.sum("faults").alias("faults"),
        F.expr("min(IF(faults > 0, turn, NULL)) AS first_fault"),
    )

    prev_role = F.lag("last.role").over(Window.partitionBy("conv_id").orderBy("first"))
    by_conversation = chunks.withColumn(
        "torn", ~template.allows(prev_role, F.col("first.role"))
    ).groupBy("conv_id")
    return by_conversation.agg(
        F.expr("sum(faults + int(torn)) AS violations"),
        F.expr("min(IF(torn, first.turn, first_fault)) AS first_violation"),
        F.expr("sum(faults + int(torn)) = 0 AS valid"),
        F.max("last")["role"]
        .isin([name for name, role in template.roles.items() if role.final])
        .alias("complete"),
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = INSTRUCT
) -> DataFrame:
    """Build one training example per ``conv_id``, with its ``segments``, concatenated ``text`` and validation results.

    Every row is a turn, including duplicates. Turns with the same number and role are ordered by their escaped text.
    Rows with a null id form one conversation. Each example is a single value and must fit in a task's memory. For
    larger conversations, use ``format_turns`` and ``check_turn_order``, which never collect a whole conversation. Other
    columns are ignored, and empty input produces empty output.
    """
    turn_segments_df = format_turns(turns, template).select(
        "conv_id", F.struct(_turn_sort_key(), "segments").alias("emitted")
    )
    examples = turn_segments_df.groupBy(F.struct("conv_id").alias("conversation"))
    examples = examples.agg(
        F.flatten(F.sort_array(F.collect_list("emitted"))["segments"]).alias("segments")
    )
    examples = examples.withColumn(
        "segments",
        F.concat(F.array(_make_segment(F.lit(template.begin), False)), "segments"),
    )
    validation_df = check_turn_order(turns, template).withColumn(
        "conversation", F.struct("conv_id")
    )
    # Wrapping the join key in a struct makes the join null-safe without shuffling the examples again.
    joined_df = validation_df.join(examples, "conversation").drop("conversation")
    return joined_df.withColumn("text", F.array_join("segments.text", ""))


def audit_examples(examples: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """Compute completeness checksums of the turns parsed back from ``text`` and of all text included in the loss."""
    loss_texts = F.filter("segments", lambda segment: segment["loss"])["text"]
    parsed_df = examples.withColumns(
        {
            "turns": template.read_back(F.col("text")),
            "trained": template.unescape(F.array_join(loss_texts, "")),
        }
    )
    transcript = F.expr(
        r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
    )
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(transcript, 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("text").cast("bigint").alias("formatted_chars"),
        "valid",
        "complete",
    )


def _turn_sort_key() -> Column:
    return F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", "role")


def _make_segment(text: Column, loss: bool) -> Column:
    return F.struct(text.alias("text"), F.lit(loss).alias("loss"))


def _build_marker_pattern(markers: Iterable[str]) -> str:
    return "|".join(map(re.escape, sorted(markers)))
