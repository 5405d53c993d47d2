"""Minimum-cost edits that make a conversation well formed: an optional system turn, then user/assistant turn pairs.

A *shape* encodes each row as one letter: ``s``, ``u`` or ``a`` for its role and ``o`` for any other role, in upper
case if the text is truncated, or ``x`` if the row must be deleted. This code runs on executors.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

from tallyloom.llm.edit_audits import Audit, Transition, find_min_cost_paths

KEEP, REROLE, DELETE, INSERT = "KRDI"

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = range(5)

# Maps each state to (expected role, next state, number of turns needed to complete the conversation).
_STATE_TRANSITIONS = {
    START: ("user", AFTER_USER, 0),
    AFTER_SYSTEM: ("user", AFTER_USER, 2),
    AFTER_USER: ("assistant", AFTER_ASSISTANT, 1),
    AFTER_ASSISTANT: ("user", AFTER_USER, 0),
}


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit. Keeping a row is free, but a truncated row adds ``truncated`` unless it is deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if self.insert < 1 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                "no cost may be negative, and inserting must cost something"
            )

    def repairs(self, shape: str, start_state: int) -> dict[int, tuple[int, str]]:
        """Return the minimum cost and its edit sequence for each state ``shape`` can reach from ``start_state``."""
        paths = find_min_cost_paths(
            (self._moves[role_code] for role_code in shape), start_state
        )
        best = {state: (cost, str(edits)) for state, (cost, edits) in paths.items()}
        endings = (
            (cost, edits, _STATE_TRANSITIONS[state][2])
            for state, (cost, edits) in best.items()
        )
        return best | {
            END: min(
                (cost + missing * self.insert, edits + missing * INSERT)
                for cost, edits, missing in endings
            )
        }

    def summary(self, shape: str) -> list[Transition]:
        """Collapse ``shape`` into one step, replacing each transition's edits with an order-preserving rank digit."""
        return _collapse_paths(lambda start_state: self.repairs(shape, start_state))

    @cached_property
    def _moves(self) -> dict[str, list[Transition]]:
        return {
            code: [
                move
                for state in _STATE_TRANSITIONS
                for move in self._moves_from(state, code)
            ]
            for code in "suaoSUAOx"
        }

    def _moves_from(self, state: int, role_code: str) -> Iterator[Transition]:
        """Yield the transitions from ``state`` that consume one row.

        Consecutive insertions never help, and an insertion before a deletion can be moved after it, so both are omitted.
        """
        yield Transition(state, DELETE, self.delete, state)
        if role_code == "x":
            return
        for insertions, current_state in (
            ("", state),
            (INSERT, _STATE_TRANSITIONS[state][1]),
        ):
            expected_role, next_state, _ = _STATE_TRANSITIONS[current_state]
            cost = len(insertions) * self.insert + role_code.isupper() * self.truncated
            if role_code.lower() == expected_role[0]:
                yield Transition(state, insertions + KEEP, cost, next_state)
            else:
                yield Transition(
                    state, insertions + REROLE, cost + self.rerole, next_state
                )
            if role_code.lower() == "s" and current_state == START:
                yield Transition(state, KEEP, cost, AFTER_SYSTEM)


def merged_summary(summaries: Sequence[Sequence[Transition]]) -> list[Transition]:
    """Merge consecutive ``summaries`` into one with the same size bound as a single summary."""
    return _collapse_paths(
        lambda start_state: find_min_cost_paths(summaries, start_state)
    )


def find_best_state_path(
    summaries: Sequence[Sequence[Transition]], start_state: int, end_state: int
) -> list[tuple[int, int]]:
    """Return the entry and exit states of consecutive ``summaries`` on the minimum-cost path between two states."""
    path, state = [], start_state
    for transitions, rank in zip(
        summaries, str(find_min_cost_paths(summaries, start_state)[end_state][1])
    ):
        path.append(
            (
                state,
                next(
                    move.after
                    for move in transitions
                    if (move.before, move.edits) == (state, rank)
                ),
            )
        )
        state = path[-1][1]
    return path


def replay_edits(
    shape: str, edits: Iterable[str], state: int
) -> Iterator[tuple[str, int | None, str | None]]:
    """Yield each edit with the index of the row it consumes and the role it assigns, or None where not applicable."""
    rows = enumerate(shape.lower())
    for edit in edits:
        row_index, role_code = (None, None) if edit == INSERT else next(rows)
        expected_role, next_state, _ = _STATE_TRANSITIONS[state]
        yield edit, row_index, expected_role if edit in (REROLE, INSERT) else None
        if edit != DELETE:
            state = AFTER_SYSTEM if (edit, role_code) == (KEEP, "s") else next_state


def _collapse_paths(
    find_paths: Callable[[int], dict[int, tuple[int, Audit | str]]],
) -> list[Transition]:
    transitions = []
    for source in _STATE_TRANSITIONS:
        paths = sorted(
            (str(edits), cost, target)
            for target, (cost, edits) in find_paths(source).items()
        )
        transitions += [
            Transition(source, str(rank), cost, target)
            for rank, (_, cost, target) in enumerate(paths)
        ]
    return transitions
