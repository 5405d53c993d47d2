"""Heuristics for detecting boilerplate elements from HTML tags and attributes."""

import re
from collections.abc import Mapping
from enum import IntEnum

# Tags, ARIA roles and class/id tokens that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("header footer nav aside menu dialog".split())
_BOILERPLATE_ROLES = frozenset(
    "banner navigation menu complementary contentinfo search alert dialog".split()
)
_ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS.union(
    """banner nav navbar navigation menu breadcrumb breadcrumbs pagination pager header masthead footer sidebar widget
    related share social cookie cookies consent notice alert popup modal dialog newsletter subscribe search comment
    comments replies""".split()
)
# Generic tokens that only describe container type or position, and prefixes that mark a name as a property.
_LAYOUT_WORDS = frozenset(
    """area articles bar block body bottom box button buttons container content form icons inline inner item items left
    link links list main panel posts primary right secondary section slot stories text top unit wrap wrapper""".split()
)
_PROPERTY_WORDS = frozenset(
    "has with without no not is show hide category tag topic".split()
)

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")

Attributes = Mapping[str, str]


class Hint(IntEnum):
    """Boilerplate signal strength: a weak name match ("related-work"), a strong one ("adBox"), or explicit markup."""

    NONE = 0
    FAINT = 1
    NAMED = 2
    DECLARED = 3


def get_boilerplate_hint(tag: str, attributes: Attributes) -> Hint:
    """Return the hint for a block element. Forms only count as ``NAMED``, as some sites wrap the whole page in one."""
    if (
        tag in _BOILERPLATE_TAGS
        or attributes.get("role") in _BOILERPLATE_ROLES
        or is_hidden(attributes)
    ):
        return Hint.DECLARED
    return (
        Hint.NAMED if tag == "form" else _get_name_hint(attributes, _BOILERPLATE_WORDS)
    )


def is_hidden(attributes: Attributes) -> bool:
    """Return whether the element is hidden by its ``hidden`` attribute or inline style."""
    return "hidden" in attributes or (
        "style" in attributes
        and bool(_HIDDEN_STYLE_PATTERN.search(attributes["style"]))
    )


def is_advert(attributes: Attributes) -> bool:
    """Return whether an inline element's class or id marks it as an advert.

    Other boilerplate names are unreliable for inline elements, such as "comment" in a code listing.
    """
    return _get_name_hint(attributes, _ADVERT_WORDS) == Hint.NAMED


def _get_name_hint(attributes: Attributes, keywords: frozenset[str]) -> Hint:
    """Match class and id names against ``keywords``. Only a match on the last non-layout token counts as ``NAMED``."""
    hint = Hint.NONE
    for name in attributes.get("class", "").split() + attributes.get("id", "").split():
        tokens = [
            token
            for token in map(str.lower, _NAME_PART_PATTERN.findall(name))
            if token not in _LAYOUT_WORDS
        ]
        if not keywords.isdisjoint(tokens) and tokens[0] not in _PROPERTY_WORDS:
            hint = max(hint, Hint.NAMED if tokens[-1] in keywords else Hint.FAINT)
    return hint
