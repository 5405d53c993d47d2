"""Detect conversation faults and apply minimum-cost structural repairs, with an audit trail of every edit.

Rows are grouped into bounded-size chunks (``stretches``), and most conversations fit in one. For longer conversations,
each chunk is first summarised as the minimum transition cost between each pair of states. These summaries determine the
states at the chunk boundaries, so each chunk can then be repaired independently. Summaries are merged hierarchically to
bound the number held by any task. The result is identical to a single search over all rows.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.corpus import store
from tallyloom.llm.edit_audits import Transition
from tallyloom.llm.expressions import NON_SPACE, SPACE
from tallyloom.llm.turn_edits import (
    DELETE,
    END,
    START,
    EditCosts,
    find_best_state_path,
    merged_summary,
    replay_edits,
)
from tallyloom.llm.words import SLICE_ROWS, split_batches
from tallyloom.operators.joins import join_aggregate
from tallyloom.operators.keys import add_group_row_numbers

STRETCH_ROWS = 256

FAULTS = ("blank", "duplicate", "truncated")
LEGAL_INITIALS = ("su", "ua", "au")

_STRETCH = ["conv_id", "first_row"]
_MOVES = "array<struct<before: int, edits: string, cost: bigint, after: int>>"


@dataclass(frozen=True)
class RepairPlan:
    """Result of ``plan_repairs``. ``stretches`` has one row per chunk, with its ``rows``, ``edits`` and ``cost``."""

    stretches: DataFrame

    def edits(self) -> DataFrame:
        """Return one row per edit, with the original ``turn``, ``role``, ``text`` and ``fault``, plus ``new_role``.

        ``step`` orders the edits within a conversation but is not contiguous. Original values are null for insertions.
        """
        edits_expr = """transform(edits, (one, at) -> struct(
            3 * first_row + at AS step, one.edit, get(rows, one.row) AS old, one.new_role))"""
        exploded = self.stretches.selectExpr("conv_id", f"inline({edits_expr})")
        return exploded.select(
            "conv_id",
            "step",
            "edit",
            "old.turn",
            "old.role",
            "old.text",
            "old.fault",
            "new_role",
        )

    def turns(self) -> DataFrame:
        """Return the repaired turns (``conv_id``, ``turn``, ``role``, ``text``). Turn numbers are not contiguous."""
        retained = self.edits().filter(F.col("edit") != DELETE)
        return retained.selectExpr(
            "conv_id",
            "step AS turn",
            "nvl(new_role, role) AS role",
            "nvl(text, '') AS text",
        )

    def findings(self) -> DataFrame:
        """Return one row per conversation with its fault counts, repair ``cost`` and ``audit``.

        ``gaps`` counts missing turn numbers, and ``illegal`` counts invalid role transitions between adjacent rows.
        ``audit`` contains the first letter of each edit.
        """

        def count_missing_turns(previous: Column, current: Column) -> Column:
            return F.greatest(current["turn"] - previous["turn"] - 1, F.lit(0))

        def flag_illegal_transition(previous: Column, current: Column) -> Column:
            initials = F.concat_ws(
                "",
                F.left(previous["role"], F.lit(1)),
                F.left(current["role"], F.lit(1)),
            )
            return (previous.isNotNull() & ~initials.isin(*LEGAL_INITIALS)).cast(
                "bigint"
            )

        def sum_within_chunk(pair_metric: Callable[[Column, Column], Column]) -> Column:
            values = F.transform(
                "rows", lambda row, i: pair_metric(F.get("rows", i - 1), row)
            )
            return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)

        chunk_stats = self.stretches.select(
            "conv_id",
            "cost",
            F.struct("first_row", F.array_join("edits.edit", "").alias("edits")).alias(
                "audit"
            ),
            F.element_at("rows", 1).dropFields("text").alias("first"),
            F.element_at("rows", -1).dropFields("text").alias("last"),
            sum_within_chunk(count_missing_turns).alias("gaps"),
            sum_within_chunk(flag_illegal_transition).alias("illegal"),
            *(
                F.expr(f"size(filter(rows, row -> row.fault = '{fault}')) AS {fault}")
                for fault in FAULTS
            ),
        )
        with_previous = chunk_stats.withColumn(
            "before", F.lag("last").over(Window.partitionBy("conv_id").orderBy("audit"))
        )
        return with_previous.groupBy("conv_id").agg(
            F.sum(
                F.col("gaps") + count_missing_turns(F.col("before"), F.col("first"))
            ).alias("gaps"),
            *(F.sum(fault).alias(fault) for fault in FAULTS),
            F.sum(
                F.col("illegal")
                + flag_illegal_transition(F.col("before"), F.col("first"))
            ).alias("illegal"),
            F.sum("cost").alias("cost"),
            F.array_join(F.sort_array(F.collect_list("audit"))["edits"], "").alias(
                "audit"
            ),
        )

    def report(self, conversations: DataFrame) -> DataFrame:
        """Return the ``findings`` for each ``conv_id`` in ``conversations``, with zeros for those without rows.

        ``repaired_sha256`` hashes the repaired turns, formatted as ``role:text`` and joined by newlines. SHA-256 is
        sequential, so this is the only step that streams a whole conversation through a single task.
        """
        lines = self.turns().selectExpr(
            "conv_id", "turn", "binary(concat(role, ':', text)) AS line"
        )
        sorted_lines = lines.repartition("conv_id").sortWithinPartitions(
            "conv_id", "turn"
        )
        result = conversations.select(F.col("conv_id").cast("bigint")).distinct()
        for aggregate in (
            self.findings(),
            sorted_lines.mapInArrow(
                _compute_digests, "conv_id bigint, repaired_sha256 string"
            ),
        ):
            result = join_aggregate(result, aggregate, ["conv_id"], "left")
        defaults = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
        return result.fillna(
            dict.fromkeys(["gaps", *FAULTS, "illegal", "cost"], 0) | defaults
        )


def plan_repairs(
    turns: DataFrame, costs: EditCosts = EditCosts(), stretch_rows: int = STRETCH_ROWS
) -> RepairPlan:
    """Find the minimum-cost repair for each conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A valid conversation is either empty or an optional system turn followed by user/assistant pairs. Roles are
    identified by their first letter. Each row is kept, assigned a new role or deleted, and empty turns may be inserted.
    Cost ties are broken by the lexicographically smallest audit.

    Each row gets the first matching fault: *blank* if it has no words (including null text), *duplicate* if an earlier
    row has the same role and text (including exact duplicate rows), or *truncated* if it does not end in a full stop,
    exclamation mark or question mark. Blank and duplicate rows are always deleted.

    Rows are ordered by turn, role and text, nulls first. A null role is never valid, and rows with a null id form one
    conversation. Texts and conversations have no length limit, extra columns are ignored, and empty input produces no
    rows.
    """
    if stretch_rows < 2:
        raise ValueError(f"stretch_rows must be at least 2, not {stretch_rows}")
    chunks = store(
        _split_into_chunks(_diagnose_turns(turns), stretch_rows), "stretches"
    )
    resolved, partial_chunks = _split_complete_and_partial(
        chunks, f"length(shape) < {stretch_rows}"
    )

    @F.udf(_MOVES, useArrow=True)
    def summarise_chunk(shape: str) -> list[tuple]:
        return costs.summary(shape)

    if not partial_chunks.isEmpty():
        boundary_states = _resolve_boundary_states(
            partial_chunks.select(*_STRETCH, summarise_chunk("shape").alias("moves")),
            stretch_rows,
            stretch_rows,
        )
        resolved = resolved.unionByName(
            join_aggregate(partial_chunks, boundary_states, _STRETCH)
        )

    @F.arrow_udf(
        "struct<cost: bigint, edits: array<struct<edit: string, row: int, new_role: string>>>"
    )
    def repair_chunks(*columns: pa.Array) -> pa.Array:
        @cache
        def find_best_repair(shape: str, start_state: int, end_state: int) -> tuple:
            cost, audit = costs.repairs(shape, start_state)[end_state]
            return cost, list(replay_edits(shape, audit, start_state))

        edit_type = pa.struct(
            {"edit": pa.string(), "row": pa.int32(), "new_role": pa.string()}
        )
        repairs = map(find_best_repair, *(column.to_pylist() for column in columns))
        return pa.array(
            repairs, pa.struct({"cost": pa.int64(), "edits": pa.list_(edit_type)})
        )

    repaired = resolved.withColumn("repair", repair_chunks("shape", "before", "after"))
    return RepairPlan(repaired.select("conv_id", "first_row", "rows", "repair.*"))


def _diagnose_turns(turns: DataFrame) -> DataFrame:
    """Add each row's 1-based ``number`` within its conversation and its ``fault``."""
    hashed = turns.selectExpr(
        "bigint(conv_id)",
        "bigint(turn)",
        "role",
        "text",
        "unhex(sha2(text, 256)) AS digest",
    )
    numbered = add_group_row_numbers(
        hashed, ["conv_id"], ["turn", "role", "text"], "number"
    )
    with_occurrence = add_group_row_numbers(
        numbered, ["conv_id", "role", "digest"], ["number"], "occurrence"
    )
    text = F.coalesce("text", F.lit(""))
    conditions = (
        ~text.rlike(NON_SPACE),
        F.col("occurrence") > 1,
        ~text.rlike(rf"[.!?]{SPACE}*+\z"),
    )
    return with_occurrence.withColumn(
        "fault",
        F.coalesce(
            *(F.when(condition, fault) for condition, fault in zip(conditions, FAULTS))
        ),
    )


def _split_into_chunks(diagnosed_turns: DataFrame, size: int) -> DataFrame:
    role_expr = "IF(left(row.role, 1) IN ('s', 'u', 'a'), left(row.role, 1), 'o')"
    symbol_expr = f"CASE WHEN row.fault IS NULL THEN {role_expr} WHEN row.fault = 'truncated' THEN upper({role_expr}) ELSE 'x' END"
    sorted_rows = F.expr(
        "sort_array(collect_list(struct(number, turn, role, text, fault))) AS rows"
    )
    chunks = diagnosed_turns.groupBy(
        "conv_id", F.expr(_chunk_start_expr("number", size))
    ).agg(sorted_rows)
    return chunks.withColumn(
        "shape", F.expr(f"array_join(transform(rows, row -> {symbol_expr}), '')")
    )


def _resolve_boundary_states(summaries: DataFrame, rows: int, fan_in: int) -> DataFrame:
    """Resolve the ``before`` and ``after`` states of each summary, whose ``moves`` cover up to ``rows`` rows.

    Summaries are processed in groups of at most ``fan_in``. If a conversation has more, its groups are first merged and
    resolved recursively, so even a trillion rows need only a few levels.
    """
    rows *= fan_in
    keyed = summaries.selectExpr(
        "conv_id",
        _chunk_start_expr("first_row", rows),
        "struct(first_row, moves) AS part",
    )
    groups = keyed.groupBy(*_STRETCH).agg(
        F.sort_array(F.collect_list("part")).alias("parts")
    )
    resolved, partial_groups = _split_complete_and_partial(
        store(groups, "bundles"), f"size(parts) < {fan_in}"
    )

    @F.udf(_MOVES, useArrow=True)
    def merge_summaries(parts: list) -> list[tuple]:
        return merged_summary(_parse_transitions(parts))

    @F.udf("array<struct<first_row: bigint, before: int, after: int>>", useArrow=True)
    def assign_states(parts: list, start_state: int, end_state: int) -> list[tuple]:
        return [
            (first_row, *states)
            for (first_row, _), states in zip(
                parts,
                find_best_state_path(_parse_transitions(parts), start_state, end_state),
            )
        ]

    if not partial_groups.isEmpty():
        group_states = _resolve_boundary_states(
            partial_groups.select(*_STRETCH, merge_summaries("parts").alias("moves")),
            rows,
            fan_in,
        )
        resolved = resolved.unionByName(
            join_aggregate(partial_groups, group_states, _STRETCH)
        )
    return store(
        resolved.select("conv_id", F.inline(assign_states("parts", "before", "after"))),
        "routes",
    )


def _chunk_start_expr(row_number_col: str, rows: int) -> str:
    return f"{row_number_col} - ({row_number_col} - 1) % {rows} AS first_row"


def _split_complete_and_partial(
    chunks: DataFrame, not_full_expr: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``chunks`` into complete conversations, assigned the ``START`` and ``END`` states, and the rest."""
    is_complete = F.expr(f"first_row = 1 AND {not_full_expr}")
    return chunks.filter(is_complete).withColumns(
        {"before": F.lit(START), "after": F.lit(END)}
    ), chunks.filter(~is_complete)


def _parse_transitions(parts: list) -> list[list[Transition]]:
    return [[Transition(*fields) for fields in transitions] for _, transitions in parts]


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_turns(turns: Iterator[dict]) -> str:
        hasher = hashlib.sha256(next(turns)["line"])
        for turn in turns:
            hasher.update(b"\n" + turn["line"])
        return hasher.hexdigest()

    rows = (
        row for batch in split_batches(batches, "line") for row in batch.to_pylist()
    )
    digests = (
        (conv_id, hash_turns(turns))
        for conv_id, turns in groupby(rows, itemgetter("conv_id"))
    )
    for digest_batch in batched(digests, SLICE_ROWS):
        conv_ids, hex_digests = zip(*digest_batch)
        yield pa.record_batch(
            {
                "conv_id": pa.array(conv_ids, pa.int64()),
                "repaired_sha256": pa.array(hex_digests),
            }
        )
