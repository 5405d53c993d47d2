"""Conversation repair by plain search, to hold the operator against."""

import heapq
import re
from collections import defaultdict
from hashlib import sha256
from itertools import pairwise

from tallyloom.llm.turn_edits import EditCosts
from tests.support import sort_rows

ROLES = ("user", "assistant")


def detect_fault(role, text, earlier):
    ending = (text or "").rstrip(" \t\n\v\f\r")[-1:]
    if not ending:
        return "blank"
    return (
        "duplicate"
        if (role, text) in earlier
        else None if ending in ".!?" else "truncated"
    )


def find_min_cost_repair(rows, costs):
    """Try all edits of ``(role, text, fault)`` rows in the order of cost and audit, until the turns are valid."""
    queue, seen = [(0, "", 0, ())], set()
    while True:
        cost, audit, done, turns = heapq.heappop(queue)
        initials = "".join(role[:1] or "-" for role, _ in turns)
        if done == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, turns
        if not re.fullmatch("s?(ua)*u?", initials) or (done, initials[-1:]) in seen:
            continue
        seen.add((done, initials[-1:]))
        edits = [(costs.insert, "I", 0, ((role, ""),)) for role in ROLES]
        for role, text, fault in rows[done : done + 1]:
            edits.append((costs.delete, "D", 1, ()))
            if fault in (None, "truncated"):
                extra = costs.truncated if fault else 0
                edits.append((extra, "K", 1, ((role or "", text),)))
                edits += [
                    (extra + costs.rerole, "R", 1, ((other, text),)) for other in ROLES
                ]
        for price, edit, taken, added in edits:
            heapq.heappush(
                queue, (cost + price, audit + edit, done + taken, turns + added)
            )


def build_expected_report(turns, ids, costs=EditCosts()):
    """The report for ``(conv_id, turn, role, text)`` rows and the conversations named in ``ids``."""
    conversations, report = defaultdict(list), []
    for conv_id, *row in sort_rows(turns):
        conversations[conv_id].append(row)
    for conv_id in set(ids):
        numbers = {turn for turn, _, _ in conversations[conv_id]} - {None}
        said = [(role, text) for _, role, text in conversations[conv_id]]
        faults = [
            detect_fault(role, text, said[:at]) for at, (role, text) in enumerate(said)
        ]
        initials = [(role or "")[:1] for role, _ in said]
        cost, audit, repaired = find_min_cost_repair(
            [(*row, fault) for row, fault in zip(said, faults)], costs
        )
        report.append(
            (
                conv_id,
                max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                *map(faults.count, ("blank", "duplicate", "truncated")),
                sum(a + b not in ("su", "ua", "au") for a, b in pairwise(initials)),
                cost,
                audit,
                sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
            )
        )
    return sort_rows(report)
