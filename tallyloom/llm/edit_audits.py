"""Minimum-cost paths through a state machine, with ties broken by the lexicographically smallest edit sequence.

Copying each candidate's edits would take O(n^2) time for a path of length n. Instead, candidates share prefixes as
linked nodes, and ties are resolved in O(log n) time using binary lifting. This code runs on executors.
"""

from collections.abc import Iterable
from typing import NamedTuple

HASH_BASE = 1_000_003
HASH_MODULUS = 2**61 - 1


class Audit:
    """An immutable sequence of single-letter edits. ``ancestors[k]`` is the audit without its last 2**k edits."""

    __slots__ = ("ancestors", "edit", "hash", "length")

    def __init__(self, before: "Audit | None" = None, edit: str = "") -> None:
        self.edit = edit
        self.length = 0
        self.hash = 0
        self.ancestors = []
        if before:
            self.length = before.length + 1
            self.hash = (before.hash * HASH_BASE + ord(edit)) % HASH_MODULUS
            self.ancestors.append(before)
            for level in range(self.length.bit_length() - 1):
                self.ancestors.append(self.ancestors[level].ancestors[level])

    def extended(self, edits: str) -> "Audit":
        """Return an audit with ``edits`` appended."""
        audit = self
        for edit in edits:
            audit = Audit(audit, edit)
        return audit

    def prefix(self, length: int) -> "Audit":
        """Return the audit containing the first ``length`` edits."""
        audit = self
        while audit.length > length:
            audit = audit.ancestors[(audit.length - length).bit_length() - 1]
        return audit

    def __lt__(self, other: "Audit") -> bool:
        """Compare lexicographically, using binary search to find the longest common prefix.

        Different hashes guarantee a mismatch within the prefix. Equal hashes may be a collision, so the edits are then
        compared directly, back to a shared node. Without a collision, this takes only one or two steps.
        """
        left = self.prefix(other.length)
        right = other.prefix(self.length)
        for level in reversed(range(len(left.ancestors))):
            if (
                level < len(left.ancestors)
                and left.ancestors[level].hash != right.ancestors[level].hash
            ):
                left = left.ancestors[level]
                right = right.ancestors[level]
        is_less = self.length < other.length
        while left.length and left is not right:
            if left.edit != right.edit:
                is_less = left.edit < right.edit
            left = left.ancestors[0]
            right = right.ancestors[0]
        return is_less

    def __str__(self) -> str:
        edits, audit = [], self
        while audit.length:
            edits.append(audit.edit)
            audit = audit.ancestors[0]
        return "".join(reversed(edits))


class Transition(NamedTuple):
    """A transition from state ``before`` to state ``after``, with its edits and cost."""

    before: int
    edits: str
    cost: int
    after: int


def find_min_cost_paths(
    steps: Iterable[Iterable[Transition]], start: int
) -> dict[int, tuple[int, Audit]]:
    """Return the minimum ``(cost, audit)`` for each state reachable from ``start`` with one transition per step.

    If two paths reach a state at equal cost, neither audit may be a proper prefix of the other. This ensures that
    appending further edits preserves their order.
    """
    best_paths = {start: (0, Audit())}
    for transitions in steps:
        previous_paths, best_paths = best_paths, {}
        for before, edits, cost, after in transitions:
            if before in previous_paths:
                path_cost, audit = previous_paths[before]
                if after not in best_paths or path_cost + cost <= best_paths[after][0]:
                    candidate = path_cost + cost, audit.extended(edits)
                    best_paths[after] = min(best_paths.get(after, candidate), candidate)
    return best_paths
