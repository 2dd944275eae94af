"""Parse an HTML page into text blocks and nested containers scored for main-content extraction."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass, field
from html import unescape
from itertools import groupby

from forecourt.llm.html_names import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    CONTENT_WORDS,
    BOILERPLATE_TAGS,
    BOILERPLATE_ROLES,
    HEADING_TAGS,
    NON_TEXT_TAGS,
    VOID_TAGS,
    find_boilerplate_words,
    is_hidden,
    tokenize_names,
)

# Maximum nesting depth. Text in deeper elements is attributed to their ancestor at this depth.
MAX_DEPTH = 256

# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, BLOCK_TAGS),
}

# Fraction of a container's score propagated to its parent, followed by the score multipliers.
_PARENT_SHARE_THRESHOLD = 1 / 3
_ARTICLE_BONUS = 8.0
_NAME_BONUS = 2.0
_HEADLINE_BONUS = 10.0

# A block is a link block if more than this fraction of its word characters is link text.
_LINK_DENSITY_THRESHOLD = 0.8

# Matches all markup: comments, declarations, raw-text elements and tags. A single regex is faster
# than the standard library's parser and tolerates malformed input.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z) | [!?][^>]*>?
           | (script|style|textarea|title)(?=[\s>])(?![^>]*/>) .*? (?:</\1[^>]*>?|\Z)
           | (/?) ([a-z][^\s/>]*) ((?: [^>=]++ | =\s*"[^"]*" | =\s*'[^']*' | = )*+) >? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NON_WORD_PATTERN = re.compile(r"\W+")
_NUMBER_PATTERN = re.compile(r"\d+")


@dataclass(eq=False)
class Container:
    """A candidate element for the main content, spanning the block range ``[first, end)``.

    Attributes:
        path: Normalized DOM path, stable across pages that share a layout.
        is_article: Whether the markup declares the element an article.
        bonus: Score multiplier for tags, classes and ids that suggest content.
        score: Length of the non-link text in its direct blocks, plus a fraction of that in its
            descendants.
        has_headline: Whether it has an ``h1`` outside any nested container.
        has_prose: Whether it has a direct block that is neither a heading nor a link block.
        has_furniture: Whether it contains boilerplate: a link block or a dropped child.
        is_marked_up: Whether it contains block elements. If not, it may be just a paragraph.
    """

    parent: Container | None
    path: str
    first: int
    is_article: bool = False
    bonus: float = 1.0
    end: int | None = None
    score: float = 0.0
    has_headline: bool = False
    has_prose: bool = False
    has_furniture: bool = False
    is_marked_up: bool = False
    _spellings: dict[str, dict] = field(default_factory=dict)

    def credit(self, points: float) -> None:
        container = self
        while container:
            container.score += points
            container = container.parent
            points = points * _PARENT_SHARE_THRESHOLD

    def merit(self) -> float:
        is_titled = self.has_headline and self.has_prose and self.parent
        return self.score * self.bonus * (_HEADLINE_BONUS if is_titled else 1)

    def path_of_child(self, tag: str, classes: Collection[str]) -> str:
        """Build a child's path from its tag and classes, masking numbers, which vary across pages.

        Siblings with the same masked segment are indexed in order. Those with identical unmasked
        selectors are treated as parts of one text and share an index, except for a ``div`` or
        ``td`` without a class.
        """
        selector = ".".join(
            [tag, *sorted(name for name in classes if tokenize_names([name]))]
        )
        segment = _NUMBER_PATTERN.sub("*", selector)
        seen = self._spellings.setdefault(segment, {})
        index = seen.setdefault(
            len(seen) if segment in ("div", "td") else selector, len(seen) + 1
        )
        return (
            f"{self.path}/{segment}"
            if index == 1
            else f"{self.path}/{segment}[{index}]"
        )

    def enclosing_article(self) -> Container | None:
        container = self
        while container and not container.is_article:
            container = container.parent
        return container


@dataclass(slots=True)
class Block:
    """A block of text. ``links`` is the link count for a link block, and 0 otherwise."""

    text: str
    is_heading: bool
    links: int
    container: Container


@dataclass(slots=True)
class _Element:
    """An open element and the state it inherits from its ancestors."""

    tag: str
    position: int
    container: Container
    dropped: bool = False
    headings_only: bool = False
    in_heading: bool = False
    in_link: bool = False


class Page:
    """The blocks and containers of a page, excluding elements marked up as boilerplate."""

    def __init__(self, html: str) -> None:
        parser = _BlockParser(html)
        if wrappers := parser.misjudged_wrappers():
            parser = _BlockParser(html, wrappers)
        self.blocks = parser.blocks
        self.containers = parser.containers

    def best_container(self) -> Container | None:
        """Return the main-content container based on this page alone, or None if it has no text."""
        best = max(self.containers, key=Container.merit)
        return (
            (best.enclosing_article() or self._with_headline(best))
            if best.score
            else None
        )

    def text_under(self, paths: Sequence[str]) -> tuple[str, str | None]:
        """Return ``(text, path)`` for the first of ``paths`` that is an article or has text.

        Falls back to the best container's path if none qualifies.
        """
        best = self.best_container()
        for path in [*paths, best.path] if best else paths:
            matches = [
                container for container in self.containers if container.path == path
            ]
            if any(container.score or container.is_article for container in matches):
                # Containers sharing a path form one text, unless they are separate articles.
                matches = (
                    [max(matches, key=Container.merit)]
                    if matches[0].is_article
                    else matches
                )
                blocks = (
                    block for match in matches for block in self._without_menus(match)
                )
                return "\n".join(block.text for block in blocks), path
        return "", None

    def _with_headline(self, body: Container) -> Container:
        """Expand ``body`` to the nearest ancestor that adds a heading but no prose, if any."""
        ancestor = None if body.has_headline else body.parent
        while ancestor:
            before = self.blocks[ancestor.first : body.first]
            after = self.blocks[body.end : ancestor.end] if body.end is not None else []
            if not all(block.is_heading or block.links for block in before + after):
                break
            if any(block.is_heading for block in before):
                return ancestor
            ancestor = ancestor.parent
        return body

    def _without_menus(self, root: Container) -> Iterator[Block]:
        """Yield the blocks of ``root``, skipping link lists and residual boilerplate."""

        def is_content(block: Block) -> bool:
            owner = block.container
            return (
                owner is root
                or owner.has_prose
                or owner.has_headline
                or not owner.has_furniture
            )

        blocks = filter(is_content, self.blocks[root.first : root.end])
        for _, group in groupby(blocks, lambda block: block.links > 0):
            run = list(group)
            if sum(block.links for block in run) < 2:
                yield from run


class _BlockParser:
    """Splits a page into blocks. Elements at ``trusted_positions`` bypass name-based filtering."""

    def __init__(self, html: str, trusted_positions: Collection[int] = ()) -> None:
        self.blocks: list[Block] = []
        self.containers = [Container(None, "", 0)]
        self._trusted = trusted_positions
        self._open = [_Element("", -1, self.containers[0])]
        self._open_tags: Counter[str] = Counter()
        self._around_lost_headline: list[_Element] = []
        self._pending: list[str] = []
        self._linked: list[str] = []
        self._links = 0
        self._read(html.removeprefix("\N{BYTE ORDER MARK}"))

    def misjudged_wrappers(self) -> list[int]:
        """Return the positions of dropped headline ancestors that appear to contain the article.

        Some sites wrap the whole page in a form, or in a class such as "content-sidebar-wrap".
        """
        ancestors = list(self._around_lost_headline)
        if any(container.has_headline for container in self.containers):
            return []
        while (
            self.containers[0].score
            and ancestors
            and ancestors[-1].tag not in ("article", "main")
        ):
            ancestors.pop()
        return [element.position for element in ancestors if element.dropped]

    def _read(self, html: str) -> None:
        text_start = 0
        for markup in _MARKUP_PATTERN.finditer(html):
            start, end = markup.span()
            if start > text_start:
                self._add_text(html[text_start:start])
            text_start = end
            _, slash, tag, attributes = markup.groups()
            if slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes, start)
        self._add_text(html[text_start:])
        self._end_block()

    def _start_tag(self, tag: str, attributes: str, position: int) -> None:
        is_block_boundary = tag in BLOCK_TAGS or tag == "br"
        if is_block_boundary:
            self._end_block()
        if tag in BLOCK_TAGS and self._open_tags["p"]:
            self._close({"p"}, NON_TEXT_TAGS)
        if tag in _IMPLICIT_CLOSE_RULES:
            self._close(*_IMPLICIT_CLOSE_RULES[tag])

        parent = self._open[-1]
        if not parent.dropped:
            parent.container.is_marked_up |= is_block_boundary
            parent.container.has_headline |= tag == "h1"
        elif tag == "h1":
            self._around_lost_headline = list(self._open)
        is_too_deep = len(self._open) > MAX_DEPTH and (
            parent.dropped or tag not in NON_TEXT_TAGS
        )
        is_empty = (
            tag in VOID_TAGS
            or attributes == "/"
            or attributes.endswith((" /", '"/', "'/"))
        )
        if not (is_empty or is_too_deep or tag in ("html", "head", "body")):
            self._enter(tag, attributes, position, parent)

    def _end_tag(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._close(
                {tag},
                (
                    ()
                    if tag in BLOCK_TAGS or tag in NON_TEXT_TAGS or tag == "a"
                    else BLOCK_TAGS
                ),
            )
        elif tag in ("p", "br"):
            self._end_block()

    def _add_text(self, data: str) -> None:
        element = self._open[-1]
        if not element.dropped and (element.in_heading or not element.headings_only):
            data = unescape(data)
            self._pending.append(data)
            if element.in_link:
                self._linked.append(data)

    def _enter(
        self, tag: str, attributes: str, position: int, parent: _Element
    ) -> None:
        pairs = (
            _ATTRIBUTE_PATTERN.findall(attributes)
            if attributes and not parent.dropped
            else ()
        )
        attrs = {name.lower(): value.strip("\"'") for name, value in pairs}
        is_link = tag == "a" and "href" in attrs
        element = _Element(
            tag,
            position,
            parent.container,
            parent.dropped or tag in NON_TEXT_TAGS,
            parent.headings_only,
            parent.in_heading or tag in HEADING_TAGS,
            parent.in_link or is_link,
        )
        if not element.dropped and (
            attrs or tag in CONTAINER_TAGS or tag in BOILERPLATE_TAGS
        ):
            self._classify(element, attrs)
        self._links += is_link and not element.dropped
        self._open.append(element)
        self._open_tags[tag] += 1

    def _classify(self, element: _Element, attrs: dict[str, str]) -> None:
        """Drop the element if it is boilerplate, or open a container if it has a container tag."""
        tag = element.tag
        parent = element.container
        classes = attrs.get("class", "").split()
        words = tokenize_names(
            [*classes, attrs.get("id", "") if tag not in HEADING_TAGS else ""]
        )
        boilerplate_hints = {tag} & BOILERPLATE_TAGS | {
            attrs.get("role")
        } & BOILERPLATE_ROLES
        if element.position not in self._trusted:
            boilerplate_hints |= find_boilerplate_words(words) | {tag} & {"form"}
        article = parent.enclosing_article()
        is_comment = (
            tag == "article" and article and article.has_headline and article.has_prose
        )

        if boilerplate_hints == {"header"} and (
            article or words & CONTENT_WORDS - {"main"}
        ):
            element.headings_only = True
        elif boilerplate_hints or is_comment or is_hidden(attrs):
            element.dropped = True
            parent.has_furniture |= tag in BLOCK_TAGS
        elif tag in CONTAINER_TAGS:
            is_article = (
                tag == "article"
                or attrs.get("itemprop") == "articleBody"
                and not article
            )
            has_content_hint = tag == "main" or bool(words & CONTENT_WORDS)
            bonus = max(
                parent.bonus,
                _ARTICLE_BONUS * is_article,
                _NAME_BONUS * has_content_hint,
            )
            path = parent.path_of_child(tag, classes)
            element.container = Container(
                parent, path, len(self.blocks), is_article, bonus
            )
            self.containers.append(element.container)

    def _close(self, tags: Collection[str], boundary_tags: Collection[str]) -> None:
        """Close the innermost of ``tags`` and its descendants, unless a boundary tag intervenes."""
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                break
            if self._open[depth].tag in boundary_tags:
                return
        else:
            return
        while len(self._open) > depth:
            self._leave()

    def _leave(self) -> None:
        element = self._open[-1]
        if element.tag in BLOCK_TAGS:
            self._end_block()
        self._open.pop()
        self._open_tags[element.tag] -= 1
        if (container := element.container) is not self._open[-1].container:
            container.end = len(self.blocks)
            if element.tag == "div" and not container.is_marked_up:
                container.parent.credit(container.score * (1 - _PARENT_SHARE_THRESHOLD))
                container.parent.has_prose |= container.has_prose

    def _end_block(self) -> None:
        if not self._pending:
            return
        if text := " ".join("".join(self._pending).split()):
            element = self._open[-1]
            link_text = "".join(self._linked)
            is_link = bool(link_text) and _count_word_chars(
                link_text
            ) > _LINK_DENSITY_THRESHOLD * _count_word_chars(text)
            link_count = (
                max(self._links, 1) if is_link and not element.in_heading else 0
            )
            self.blocks.append(
                Block(text, element.in_heading, link_count, element.container)
            )
            element.container.credit(
                0 if is_link else max(len(text) - len(link_text), 1)
            )
            element.container.has_prose |= not (is_link or element.in_heading)
            element.container.has_furniture |= link_count > 0
        self._pending, self._linked, self._links = [], [], 0


def _count_word_chars(text: str) -> int:
    return len(_NON_WORD_PATTERN.sub("", text))
