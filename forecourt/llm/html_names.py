"""Heuristics for classifying HTML elements by tag, ARIA role and class name."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

# Tag categories, based on the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset("article center div form main section td".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | BOILERPLATE_TAGS
    | frozenset(
        "address blockquote caption dd details dl dt fieldset figcaption figure hgroup hr legend"
        " li ol p pre summary table tbody tfoot th thead tr ul".split()
    )
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)

# ARIA roles and class/id keywords that indicate boilerplate.
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation"
    " search".split()
)
BOILERPLATE_WORDS = (
    "ad advert advertisement advertising banner breadcrumb comment consent cookie copyright"
    " disclaimer discussion foot footer gdpr header login masthead menu modal nav navigation"
    " newsletter notice pager pagination popup promo recommended related replies reply share"
    " sharing side signup social sponsor sponsored subscribe toolbar topbar widget"
).split()
CONTENT_WORDS = frozenset("article body content entry main post story text".split())

# Affixes often concatenated with boilerplate words, as in "topnav" or "commentlist".
_NAME_PREFIXES = "left|main|page|right|side|site|sub|top"
_NAME_SUFFIXES = "area|bar|block|box|links|list|s|slot|unit|wrap|wrapper"
_BOILERPLATE_NAME_PATTERN = re.compile(
    f"(?:{_NAME_PREFIXES})?({'|'.join(BOILERPLATE_WORDS)})(?:{_NAME_SUFFIXES})?"
)

# A class that starts with one of these describes a state or topic, as in "has-sidebar".
_MODIFIERS = frozenset("category has is no tag with without".split())

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def tokenize_names(names: Iterable[str]) -> set[str]:
    """Split class names or ids into lowercase words, skipping names that start with a modifier."""
    tokenized_names = (
        [word.lower() for word in _NAME_WORD_PATTERN.findall(name)] for name in names
    )
    return {
        word
        for words in tokenized_names
        if words and words[0] not in _MODIFIERS
        for word in words
    }


def find_boilerplate_words(words: Iterable[str]) -> set[str]:
    return {
        match[1] for match in map(_BOILERPLATE_NAME_PATTERN.fullmatch, words) if match
    }


def is_hidden(attrs: Mapping[str, str]) -> bool:
    style_match = _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    return (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or style_match is not None
    )
