"""Synthetic document generators and brute-force reference implementations of the operators."""

import random
from itertools import combinations

from tests.support import table

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "key doc row group node size start words lines kept keep position payload tokens host score".split()


def generate_text(seed, num_words):
    """Generate deterministic random text. Texts from different seeds have almost no words in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(4, 8)))
        for _ in range(num_words)
    )


def replace_random_words(text, seed, num_edits):
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for i, word in zip(
        random.Random(seed).sample(range(len(words)), num_edits),
        generate_text(f"edit {seed}", num_edits).split(),
    ):
        words[i] = word
    return " ".join(words)


def documents(spark, rows):
    """Build a DataFrame from ``(doc_id, text[, source])`` rows, with extra columns to expose name collisions."""
    docs_df = table(spark, DOCUMENTS_SCHEMA, [(*row, "web")[:3] for row in rows])
    return docs_df.selectExpr(
        "*",
        "map(1, 2) AS `odd.name`",
        *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES),
    )


def find_connected_components(nodes, has_edge):
    """Return the connected components of ``nodes`` as sorted lists, using pairwise ``has_edge`` checks."""
    components = {node: {node} for node in nodes}
    for a, b in combinations(nodes, 2):
        if components[a] is not components[b] and has_edge(a, b):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return sorted(map(sorted, set(map(frozenset, components.values()))))


def assert_no_python(plans):
    """Assert that ``plans`` is non-empty and that no plan starts a Python worker or scans an RDD."""
    assert plans and not [
        plan
        for plan in plans
        if any(keyword in plan for keyword in ("Python", "Arrow", "Pandas", "RDD"))
    ]
