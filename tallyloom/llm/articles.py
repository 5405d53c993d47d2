"""Per-page steps of wrapper induction: feature extraction, and article extraction with the learned wrapper."""

import json
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from hashlib import blake2b
from typing import NamedTuple

from tallyloom.llm.html_hints import Hint
from tallyloom.llm.html_pages import Block, Element, Page, parse_page
from tallyloom.llm.tree_matching import build_layout

# Content score weights for text under each boilerplate hint, and for text inside an article or under a headline.
_HINT_WEIGHTS = {Hint.NONE: 1, Hint.FAINT: 0.5, Hint.NAMED: 0.05, Hint.DECLARED: 0}
_ARTICLE_WEIGHT = 4
_HEADING_WEIGHT = 0.01
_LINK_DENSITY_THRESHOLD = 0.6
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 dt caption summary".split())


class SlotRule(NamedTuple):
    """Statistics for a template slot, aggregated over all pages of a host.

    ``variety`` is the slot's content score per page for text not found on other pages. ``recurring`` is true if most of
    its text also appears on other pages, as with rotating ads. ``constants`` holds the hashes of texts that appear in
    the slot on nearly every page.
    """

    variety: float = 0
    recurring: bool = False
    constants: frozenset[int] = frozenset()


def outline(
    html: str | None, host: str
) -> tuple[str, list[tuple[int, int, int, float, bool]]]:
    """Return the page layout as JSON, and each text's node, hash, length, content score and first-in-node flag."""
    page = parse_page(html or "", host)
    layout, node_by_element = build_layout(page.elements)
    scored_blocks = list(_score_blocks(page, _resolve_hints(page)))
    area_scores = Counter()
    for block, score in scored_blocks:
        area_scores[block.area] += score
    # Count only each node's highest-scoring element, so that many short comments cannot outweigh one article.
    best_area_by_node = {
        node_by_element[area]: area for area, _ in reversed(area_scores.most_common())
    }
    text_scores = defaultdict(Counter)
    for block, score in scored_blocks:
        node = node_by_element[block.area]
        text_scores[node][block.text] += (
            score if block.area is best_area_by_node[node] else 0.0
        )
    entries = [
        (node, *entry)
        for node, scores in text_scores.items()
        for entry in enumerate(scores.items())
    ]
    return json.dumps(layout), [
        (node, _hash_text(text), len(text), score, not i)
        for node, i, (text, score) in entries
    ]


def article(
    html: str | None,
    host: str,
    wrapper: Sequence[tuple[int, float, bool, list[int]]] | None,
) -> str:
    """Extract a page's article text. ``wrapper`` lists each layout node with its ``SlotRule`` fields."""
    page = parse_page(html or "", host)
    node_rules = {
        node: SlotRule(variety, recurring, frozenset(hashes))
        for node, variety, recurring, hashes in wrapper or ()
    }
    rules = {
        element: node_rules.get(node, SlotRule())
        for element, node in build_layout(page.elements)[1].items()
    }
    constant_blocks = {
        block
        for block in page.blocks
        if _hash_text(block.text) in rules[block.area].constants
    }
    hints = _resolve_hints(page)
    area_scores = Counter()
    for block, score in _score_blocks(page, hints):
        area_scores[block.area] += 0 if block in constant_blocks else score
    main_element = max(
        page.elements,
        key=lambda element: (rules[element].variety, area_scores[element]),
    )

    main_path = set(main_element.lineage())
    boilerplate = _find_boilerplate_elements(page, hints, rules, main_path)
    blocks = list(
        _remove_link_lists(
            _select_article_blocks(main_element, page, boilerplate), main_path
        )
    )
    template_blocks = constant_blocks | {
        block
        for block in blocks
        if rules[block.area].recurring and block.area not in main_path
    }
    if rules[main_element].recurring:
        # Most of this host's articles have duplicates, so recurrence is a weak signal.
        # A duplicated article body is never treated as template text.
        net_variable_chars = sum(
            len(block.text) * (-1 if block in constant_blocks else 1)
            for block in blocks
            if block.area is main_element
        )
        template_blocks = constant_blocks if net_variable_chars > 0 else set()
    return "\n".join(
        block.text
        for block in _remove_template_blocks(blocks, template_blocks, main_path)
    )


def _resolve_hints(page: Page) -> dict[Element, Hint]:
    """Return each element's boilerplate hint, adjusted for its context in the DOM."""
    content_containers = {
        element for element in page.elements if element.tag in ("article", "main")
    }
    for element in reversed(page.elements):
        if element in content_containers or (
            element.has_headline and element.tag != "header"
        ):
            content_containers |= {element, element.parent}

    def resolve_hint(element: Element) -> Hint:
        parent_article = element.parent and element.parent.article
        # Per the HTML standard, treat a nested article that follows text in the outer article as a comment on it.
        if (
            element.tag == "article"
            and parent_article
            and parent_article.first < element.first
        ):
            return Hint.NAMED
        # A heading, or a header containing one, is part of its article regardless of its label.
        has_heading = element.tag in _HEADINGS or any(
            child.tag in _HEADINGS for child in element.children
        )
        if (
            has_heading
            and "header" in element.label
            and (parent_article or element.tag in _HEADINGS)
        ):
            return Hint.NONE
        return (
            min(element.hint, Hint.NAMED)
            if element in content_containers
            else element.hint
        )

    return {element: resolve_hint(element) for element in page.elements}


def _score_blocks(
    page: Page, hints: Mapping[Element, Hint]
) -> Iterator[tuple[Block, float]]:
    """Yield each block with its content score, the evidence that its area is the article. Link text is excluded."""
    hint_weights = {None: 1.0}
    for element in page.elements:
        hint_weights[element] = (
            hint_weights[element.parent] * _HINT_WEIGHTS[hints[element]]
        )
    for block in page.blocks:
        weight = (
            _ARTICLE_WEIGHT
            if block.element.article or block.element.in_main or block.area.has_headline
            else 1
        )
        weight *= _HEADING_WEIGHT if block.element.tag in _HEADINGS else 1
        yield block, weight * hint_weights[block.element] * (
            len(block.text) - block.linked
        )


def _find_boilerplate_elements(
    page: Page,
    hints: Mapping[Element, Hint],
    rules: Mapping[Element, SlotRule],
    main_path: set[Element],
) -> set[Element]:
    """Return the elements with a boilerplate hint, along with their descendants.

    The main element and its ancestors (``main_path``) are exempt, and ``FAINT`` hints on non-recurring prose are
    ignored.
    """
    boilerplate = set()
    for element in page.elements:
        hint = hints[element]
        if hint == Hint.FAINT and not rules[element.area].recurring:
            is_prose = element.tag != "div" or any(
                child.tag == "p" for child in element.children
            )
            hint = Hint.NONE if is_prose else hint
        if element.parent in boilerplate or (hint and element not in main_path):
            boilerplate.add(element)
    return boilerplate


def _select_article_blocks(
    main_element: Element, page: Page, boilerplate: set[Element]
) -> list[Block]:
    """Return the non-boilerplate blocks of the article element enclosing ``main_element``.

    If there is no such element, select from the headline through the last similar sibling section.
    """

    def get_content_blocks(start: int, end: int) -> list[Block]:
        return [
            block
            for block in page.blocks[start:end]
            if block.element not in boilerplate
        ]

    container = main_element.article or main_element
    if main_element.article or not main_element.parent or main_element.has_headline:
        return get_content_blocks(container.first, container.end)
    is_section = main_element.tag == "section" or main_element.label != main_element.tag
    similar_siblings = (
        other
        for other in main_element.parent.children
        if other.label == main_element.label
        or other.tag == main_element.tag == "section"
    )
    sections = list(similar_siblings) if is_section else [main_element]
    body = get_content_blocks(sections[0].first, sections[-1].end)
    for ancestor, tag in [
        (main_element.parent, "h1"),
        (main_element.parent, "h2"),
        (main_element.parent.parent or main_element.parent, "h1"),
    ]:
        preceding = get_content_blocks(ancestor.first, sections[0].first)
        if headline_indices := [
            i
            for i, block in enumerate(preceding)
            if block.element.tag == tag and not block.linked
        ]:
            return preceding[headline_indices[-1] :] + body
    return body


def _remove_link_lists(
    blocks: Sequence[Block], main_path: set[Element]
) -> Iterator[Block]:
    """Drop containers and lists with high link density, except lists preceded by text in the same area."""
    areas_with_text = set()
    for block in blocks:
        is_side_container = block.area not in main_path and block.area.tag not in (
            "section",
            "td",
            "th",
        )
        is_menu = block.element.tag == "li" and block.area not in areas_with_text
        containers = [block.area] * is_side_container + [block.element.parent] * is_menu
        if block.element.tag == "h1" or all(
            container.linked < _LINK_DENSITY_THRESHOLD * container.chars
            for container in containers
        ):
            areas_with_text.add(block.area)
            yield block


def _remove_template_blocks(
    blocks: Sequence[Block], template_blocks: set[Block], main_path: set[Element]
) -> list[Block]:
    """Drop template blocks, except for data table cells and the headings of retained blocks."""
    retained_blocks, keep_block = [], False
    for block in reversed(blocks):
        is_data_cell = block.area.tag in ("td", "th") and block.area not in main_path
        if (
            keep_block := block not in template_blocks
            or is_data_cell
            or (keep_block and block.element.tag in _HEADINGS)
        ):
            retained_blocks.append(block)
    return retained_blocks[::-1]


def _hash_text(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), signed=True)
