"""Page layout alignment by simple tree matching (Yang, 1991). All steps are iterative, so depth is not limited."""

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from operator import itemgetter
from zlib import crc32

from tallyloom.llm.html_pages import Element

Layout = Sequence[tuple[str, int]]
"""A tree stored as one (label, parent index) pair per node. The root is node 0, and parents precede their children."""


def build_layout(elements: Sequence[Element]) -> tuple[Layout, dict[Element, int]]:
    """Return a page's layout and element-to-node mapping. Siblings with the same structure collapse into one node."""
    signature_ids, element_to_signature_id = {}, {}
    for element in reversed(elements):
        signature = element.label, *dict.fromkeys(
            element_to_signature_id[child] for child in element.children
        )
        element_to_signature_id[element] = signature_ids.setdefault(
            signature, len(signature_ids)
        )
    layout, node_ids, element_to_node = [], {}, {}
    for element in elements:
        parent = element_to_node.get(element.parent, -1)
        element_to_node[element] = node_ids.setdefault(
            (parent, element_to_signature_id[element]), len(node_ids)
        )
        if len(layout) < len(node_ids):
            layout.append((element.label, parent))
    return layout, element_to_node


def match(left: Layout, right: Layout) -> dict[int, int]:
    """Return the maximum matching of nodes with equal labels that preserves parent links and sibling order."""
    left_children = defaultdict(list)
    right_children = defaultdict(list)
    for node, (_, parent) in enumerate(left):
        left_children[parent].append(node)
    for node, (label, parent) in reversed(list(enumerate(right))):
        right_children[parent, label].append(node)

    pairs, child_pairs = [(0, 0)], {}
    for i, j in pairs:
        child_pairs[i, j] = [
            (child, other)
            for child in left_children[i]
            for other in right_children[j, left[child][0]]
        ]
        pairs += child_pairs[i, j]
    sizes = {}
    for pair in reversed(pairs):
        child_pairs[pair] = _max_weight_increasing_chain(
            (candidate, sizes[candidate]) for candidate in child_pairs[pair]
        )
        sizes[pair] = 1 + sum(sizes[child_pair] for child_pair in child_pairs[pair])
    matched = [(0, 0)]
    for pair in matched:
        matched += child_pairs[pair]
    return dict(matched)


def assign_slots(layout: Layout, base: Layout) -> list[int]:
    """Return each node's slot id: its match in ``base``, or a negative hash of its position and label if unmatched."""
    matched = match(layout, base)
    slot_ids = []
    unmatched_counts = Counter()
    for node, (label, parent) in enumerate(layout):
        if node in matched:
            slot_ids.append(matched[node])
        else:
            unmatched_counts[parent, label] += 1
            slot_ids.append(
                -1
                - crc32(
                    f"{slot_ids[parent]} {label} {unmatched_counts[parent, label]}".encode()
                )
            )
    return slot_ids


def _max_weight_increasing_chain(
    weighted_pairs: Iterable[tuple[tuple[int, int], int]],
) -> list[tuple[int, int]]:
    """Return the maximum-weight chain of pairs that increases in both indices.

    The input must be sorted by first index ascending, then second index descending. ``frontier`` holds the best chain
    ending at each second index where the weight improves, so the running time depends only on the pairs present.
    """
    frontier = [(-1, 0, None)]
    for pair, weight in weighted_pairs:
        start = end = bisect_left(frontier, pair[1], key=itemgetter(0))
        _, prefix_weight, chain = frontier[start - 1]
        while end < len(frontier) and frontier[end][1] < prefix_weight + weight:
            end += 1
        if end == len(frontier) or frontier[end][0] != pair[1]:
            frontier[start:end] = [(pair[1], prefix_weight + weight, (pair, chain))]
    selected_pairs, chain = [], frontier[-1][2]
    while chain:
        pair, chain = chain
        selected_pairs.append(pair)
    return selected_pairs
