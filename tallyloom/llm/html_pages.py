"""Parse HTML into a tree of block elements and a list of text blocks, dropping inline markup and hidden content."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import batched

from tallyloom.llm.html_hints import (
    Attributes,
    Hint,
    get_boilerplate_hint,
    is_advert,
    is_hidden,
)

# Flow tags hold body text; container tags divide the page into sections.
FLOW_TAGS = frozenset(
    "h1 h2 h3 h4 h5 h6 p ul ol li dl dt dd blockquote pre figure figcaption caption address summary".split()
)
CONTAINER_TAGS = frozenset(
    "div section article main header footer nav aside menu form fieldset dialog details center table tr td th".split()
)

_INVISIBLE_TAGS = frozenset(
    "title script style noscript template iframe svg object video audio canvas".split()
)
_CONTROL_TAGS = frozenset("button select textarea label".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Matches a comment, raw text element, tag or declaration. Unclosed markup extends to the end of the input.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea)(?=[\s>])[^>]*+(?<!/)>.*?(?:</\1\s*+>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_LINK_HOST_PATTERN = re.compile(r"(?:https?:)?//(?:www\.)?([^/?#:]*)", re.IGNORECASE)
_SERIAL_NUMBER_PATTERN = re.compile("[-_][0-9]+|[0-9]{3,}")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False, repr=False)
class Element:
    """A block-level element spanning ``page.blocks[first:end]``.

    ``chars`` counts the characters in those blocks, and ``linked`` counts those inside links. ``area`` is the nearest
    container and ``article`` is the nearest article element; either may be this element itself.
    """

    tag: str
    label: str
    hint: Hint = Hint.NONE
    parent: "Element | None" = None
    first: int = 0
    end: int = 0
    chars: int = 0
    linked: int = 0
    has_headline: bool = False
    has_paragraphs: bool = False
    children: list["Element"] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.area: Element = self.parent.area if self.tag in FLOW_TAGS else self
        self.article: Element | None = (
            self if self.tag == "article" else self.parent and self.parent.article
        )
        self.in_main: bool = self.tag == "main" or bool(
            self.parent and self.parent.in_main
        )

    def lineage(self) -> Iterator["Element"]:
        """Yield this element and its ancestors, innermost first."""
        element = self
        while element:
            yield element
            element = element.parent


@dataclass(frozen=True, eq=False)
class Block:
    """Text between two block boundaries. ``linked`` counts link characters, excluding external links in list items."""

    text: str
    linked: int
    element: Element

    @property
    def area(self) -> Element:
        """The container of this block. A leaf div with one text block and no sibling <p> is treated as a paragraph."""
        element = self.element
        is_paragraph = (
            element.tag == "div"
            and not element.children
            and element.end - element.first == 1
        )
        return (
            element.parent.area
            if is_paragraph and not element.parent.has_paragraphs
            else element.area
        )


@dataclass(frozen=True)
class Page:
    """A parsed page, with its ``elements`` (root first) and text ``blocks`` in document order."""

    elements: list[Element]
    blocks: list[Block]


def parse_page(html: str, host: str) -> Page:
    """Parse a page served from ``host``, tolerating malformed and deeply nested HTML."""
    builder = _PageBuilder(host)
    leading_text, *tokens = _MARKUP_PATTERN.split(
        _OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html)
    )
    builder.add_text(leading_text)
    for _, closing_slash, tag, raw_attrs, text in batched(tokens, 5):
        if closing_slash:
            builder.end_tag(tag.lower())
        elif tag:
            builder.start_tag(tag.lower(), raw_attrs)
        if text:
            builder.add_text(text)
    builder.end_elements(0)
    return builder.page


class _PageBuilder:
    def __init__(self, host: str) -> None:
        self._host = host
        self._open_tags = Counter(["body"])
        self._open = [Element("body", "body")]
        self.page = Page(self._open.copy(), [])
        self._pieces: list[str] = []
        self._linked = 0
        self._in_link = False
        self._unseen: list[str] = []

    def start_tag(self, tag: str, raw_attrs: str) -> None:
        is_block = tag in FLOW_TAGS or tag in CONTAINER_TAGS
        attributes = (
            {
                name.lower(): value.strip("\"'")
                for name, value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
            }
            if raw_attrs
            else {}
        )
        if tag in _INVISIBLE_TAGS and raw_attrs.endswith("/"):
            return
        if self._unseen and (self._unseen[0] in _INVISIBLE_TAGS or not is_block):
            self._unseen += [tag] * (tag == self._unseen[0])
        elif is_block:
            self._start_element(tag, attributes)
        elif tag in ("br", "hr"):
            self._end_block()
        elif (
            tag in _INVISIBLE_TAGS
            or tag in _CONTROL_TAGS
            or (tag not in _VOID_TAGS and _is_hidden_or_advert(attributes))
        ):
            self._unseen.append(tag)
        elif tag == "a":
            self._in_link = "href" in attributes and not self._is_citation(
                attributes["href"]
            )

    def end_tag(self, tag: str) -> None:
        if self._unseen and tag == self._unseen[0]:
            self._unseen.pop()
        elif tag == "a":
            self._in_link = False
        elif (tag in FLOW_TAGS or tag in CONTAINER_TAGS) and not (
            self._unseen and self._unseen[0] in _INVISIBLE_TAGS
        ):
            depth = len(self._open) - bool(self._open_tags[tag])
            while self._open_tags[tag] and self._open[depth].tag != tag:
                depth -= 1
            self.end_elements(depth)
            self._in_link = False

    def add_text(self, raw_text: str) -> None:
        if not self._unseen:
            self._pieces.append(unescape(raw_text))
            self._linked += len(self._pieces[-1].strip()) if self._in_link else 0

    def end_elements(self, depth: int) -> None:
        """Flush the current text block and close all open elements at ``depth`` or deeper."""
        if self._pieces:
            self._end_block()
        self._unseen.clear()
        while len(self._open) > depth:
            element = self._open.pop()
            element.end = len(self.page.blocks)
            self._open_tags[element.tag] -= 1
            if element.parent:
                element.parent.chars += element.chars
                element.parent.linked += element.linked

    def _is_citation(self, href: str) -> bool:
        host_match = _LINK_HOST_PATTERN.match(href)
        return (
            self._open[-1].tag == "li"
            and bool(host_match)
            and host_match[1].lower() != self._host
        )

    def _start_element(self, tag: str, attributes: Attributes) -> None:
        depth = len(self._open)
        auto_closed_tags = ["p", *_IMPLIED_END_TAGS.get(tag, "").split()]
        while self._open[depth - 1].tag in auto_closed_tags:
            depth -= 1
        self.end_elements(depth)
        parent = self._open[-1]
        hint = get_boilerplate_hint(tag, attributes)
        element = Element(
            tag,
            _build_match_label(tag, attributes, hint),
            hint,
            parent,
            len(self.page.blocks),
        )
        for element_list in (parent.children, self.page.elements, self._open):
            element_list.append(element)
        self._open_tags[tag] += 1
        parent.has_headline |= tag == "h1"
        parent.has_paragraphs |= tag == "p"

    def _end_block(self) -> None:
        text = "".join(self._pieces)
        if text and not text.isspace():
            # HTML collapses only ASCII whitespace, so use bytes.split() rather than str.split().
            text = b" ".join(text.encode().split()).decode()
            element = self._open[-1]
            self.page.blocks.append(Block(text, min(self._linked, len(text)), element))
            element.chars += len(text)
            element.linked += self.page.blocks[-1].linked
        self._pieces, self._linked = [], 0


def _build_match_label(tag: str, attributes: Attributes, hint: Hint) -> str:
    """Build an element's match key from its tag, its first class, id or role (without serial numbers) and its hint."""
    if not attributes:
        return tag
    names = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    return (
        _SERIAL_NUMBER_PATTERN.sub("", ".".join([tag, *names.split()[:1]])) + "!" * hint
    )


def _is_hidden_or_advert(attributes: Attributes) -> bool:
    return not attributes.keys() <= {"href"} and (
        is_hidden(attributes) or is_advert(attributes)
    )
