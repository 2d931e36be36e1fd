"""Parses an HTML page into lines of text in a single pass that tolerates malformed markup.

All visible text is retained. Tags and attributes that suggest boilerplate only lower its weight.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from functools import lru_cache
from html import unescape
from itertools import accumulate
from typing import NamedTuple

# Elements whose content is not markup.
RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript iframe noembed noframes".split()
)
# Elements that have no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Controls and media, whose content is not rendered as text.
NON_TEXT_TAGS = frozenset(
    "button select label template svg canvas object video audio".split()
)
# Elements that start a new line within body text.
PARAGRAPH_TAGS = frozenset(
    "p br hr h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd blockquote pre figure figcaption address "
    "caption thead tbody tfoot tr th td details summary".split()
)
# Elements that define the page layout.
LAYOUT_TAGS = frozenset(
    "html body div section article main table center fieldset nav menu header footer aside form "
    "dialog".split()
)
ROOT_TAGS = frozenset({"html", "body"})
SUBHEADING_TAGS = frozenset("h2 h3 h4 h5 h6".split())
# Elements that are boilerplate by definition.
BOILERPLATE_TAGS = frozenset("nav menu footer aside dialog".split())
# Words in a class, id or role that indicate reader comments, in several languages.
COMMENT_NAMES = frozenset(
    "comment comments replies disqus kommentar kommentare commentaire commentaires comentario "
    "comentarios".split()
)
# One of these or a count distinguishes a comment section heading from a heading about comments.
COMMENT_QUALIFIERS = frozenset("reader readers user your".split())
# Words that indicate boilerplate regardless of the rest of the class name.
BOILERPLATE_NAMES = COMMENT_NAMES | frozenset(
    "navbar menubar breadcrumb breadcrumbs pagination pager toolbar topbar masthead footer "
    "contentinfo sidebar cookie cookies consent gdpr popup ad ads advert adverts advertisement "
    "advertising sponsor sponsored promo newsletter subscribe signup".split()
)
# Words that suggest boilerplate but are also common in unrelated names.
AMBIGUOUS_NAMES = frozenset(
    "nav navigation menu header banner copyright aside complementary widget related recommended "
    "notice alert alertdialog modal dialog login search share sharing social".split()
)
# Words that only describe position or structure.
NEUTRAL_NAMES = frozenset(
    "site page main primary secondary top bottom left right inline bar box block area section list "
    "links buttons icons item items post posts articles stories user reader wrap wrapper "
    "container".split()
)
# Names containing these words describe a state or topic, e.g. "nav-open" or "tag-social".
MODIFIER_NAMES = frozenset(
    "has with without no open closed enabled tag category".split()
)

BOILERPLATE_WEIGHT = 0.002
AMBIGUOUS_WEIGHT = 0.5
# An element with a headline and this fraction of the page's text is a wrapper regardless of name.
WRAPPER_SHARE = 0.8

# Maps an open element to the start tags that implicitly close it.
IMPLICITLY_CLOSED_BY = {
    "p": PARAGRAPH_TAGS - {"br"} | LAYOUT_TAGS,
    "a": {"a"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Counted toward each link's length, so that a row of delimited links has no non-link text.
LINK_SEPARATOR = " | "

MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
    r"|!--(?:-?>|.*?(?:-->|\Z))|[!?/][^>]*>?)",
    re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*>?|\Z", re.IGNORECASE) for name in RAW_TEXT_TAGS
}
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|(?<!-)visibility\s*:\s*hidden", re.IGNORECASE
)
OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class Element:
    """An HTML element spanning the lines from ``start`` up to, but excluding, ``stop``.

    ``name`` is the effective tag name, usually the same as ``tag``. ``outer`` is the nearest
    ancestor that is a layout element or table cell, and ``article`` is the nearest article,
    including the element itself. Siblings with the same name and classes share a ``kind``.
    """

    def __init__(
        self,
        tag: str,
        name: str,
        hints: AttributeHints,
        parent: Element | None,
        start: int,
    ):
        self.tag = tag
        self.name = name
        self.looks = hints
        self.parent = parent
        self.weight = 1.0
        self.start = self.stop = start
        parent_is_container = parent and (
            parent.name in LAYOUT_TAGS or parent.name == "td"
        )
        self.outer = parent if parent_is_container else parent and parent.outer
        self.block = (
            self if name in LAYOUT_TAGS or name in PARAGRAPH_TAGS else parent.block
        )
        self.article = self if name == "article" else parent and parent.article
        self.kind = self.outer, name, hints.classes

    def holds(self, other: Element) -> bool:
        return self.start <= other.start and other.stop <= self.stop


class AttributeHints(NamedTuple):
    """Classification hints derived from an element's attributes."""

    classes: str = ""
    role: str = ""
    weight: float = 1.0
    is_comment: bool = False
    is_header: bool = False
    is_hidden: bool = False


class Line(NamedTuple):
    """A block of text with its non-link character count. ``heading`` is 2 for h1, 1 for h2."""

    text: str
    own_chars: int
    links: int
    heading: int
    block: Element

    @property
    def box(self) -> Element:
        return self.block if self.block.name in LAYOUT_TAGS else self.block.outer

    @property
    def mass(self) -> float:
        return self.own_chars * self.block.weight


def extract_lines(html: str) -> list[Line]:
    """Return all blocks of visible text in document order."""
    parser, position = _LineParser(), 0
    while match := MARKUP_PATTERN.search(html, position):
        parser.text(html[position : match.start()])
        position = match.end()
        closing_slash, name, attributes = match.groups("")
        name = name.lower()
        if closing_slash:
            parser.close(name)
        elif name in RAW_TEXT_TAGS and not attributes.endswith("/"):
            position = RAW_TEXT_END_PATTERNS[name].search(html, position).end()
        elif name:
            parser.open(name, attributes)
    parser.text(html[position:])
    return parser.finish()


class _LineParser:
    def __init__(self):
        self._lines: list[Line] = []
        self._open = [Element("html", "html", AttributeHints(), None, 0)]
        self._elements = list(self._open)
        self._depth: Counter[str] = Counter()
        self._looks_of = lru_cache(256)(_looks_of)
        self._hidden_by: Element | None = None
        self._pieces: list[str] = []
        self._link_chars = self._links = self._open_links = 0

    def text(self, raw: str) -> None:
        if raw and not self._hidden_by and (self._pieces or not raw.isspace()):
            text = (
                unescape(OVERSIZED_CHAR_REF_PATTERN.sub("�", raw))
                if "&" in raw
                else raw
            )
            self._pieces.append(text)
            if self._open_links and not self._depth["h1"]:
                self._link_chars += len(text.strip()) + len(LINK_SEPARATOR)

    def open(self, tag: str, attributes: str) -> None:
        while tag in IMPLICITLY_CLOSED_BY.get(self._open[-1].tag, ()):
            self.close(self._open[-1].tag)
        if tag in VOID_TAGS or (
            tag in ("svg", "a") and attributes.endswith(("'/", '"/', " /"))
        ):
            self._boundary(tag)
            return
        hints = self._looks_of(tag, attributes)
        name = self._acts_as(tag, hints)
        self._boundary(name)
        element = Element(tag, name, hints, self._open[-1], len(self._lines))
        if not self._hidden_by and (tag in NON_TEXT_TAGS or hints.is_hidden):
            self._hidden_by = element
        self._open.append(element)
        self._elements.append(element)
        self._depth[tag] += 1
        self._links += name == "a"
        self._open_links += name == "a"

    def close(self, tag: str) -> None:
        self._boundary(tag)
        depth = self._depth[tag]
        while depth and self._depth[tag] == depth:
            self._close_innermost()

    def finish(self) -> list[Line]:
        while self._open:
            self._close_innermost()
        _assign_weights(self._elements, self._lines)
        return self._lines

    def _acts_as(self, tag: str, hints: AttributeHints) -> str:
        """Return the effective tag name of an element.

        A footer in a quotation or figure is an attribution, so it is treated as a paragraph.
        Inline boilerplate between blocks is treated as a block.
        """
        if hints.role in ("main", "article", "span"):
            return hints.role
        enclosing_tag = self._open[-1].block.name
        if tag == "footer" and enclosing_tag in ("blockquote", "figure"):
            return "p"
        if (
            hints.weight > BOILERPLATE_WEIGHT
            or tag in LAYOUT_TAGS
            or tag in PARAGRAPH_TAGS
        ):
            return tag
        is_in_text = self._pieces or self._depth["pre"] or self._depth["code"]
        return "div" if enclosing_tag in LAYOUT_TAGS and not is_in_text else tag

    def _close_innermost(self) -> None:
        self._boundary(self._open[-1].name)
        element = self._open.pop()
        element.stop = len(self._lines)
        self._depth[element.tag] -= 1
        self._open_links -= element.name == "a"
        if element is self._hidden_by:
            self._hidden_by = None

    def _boundary(self, name: str) -> None:
        if (
            self._pieces
            and not self._hidden_by
            and (name in PARAGRAPH_TAGS or name in LAYOUT_TAGS)
        ):
            if text := " ".join("".join(self._pieces).split()):
                non_link_chars = max(0, len(text) - self._link_chars)
                heading = 2 if self._depth["h1"] else min(1, self._depth["h2"])
                block = self._open[-1].block
                self._lines.append(
                    Line(text, non_link_chars, self._links, heading, block)
                )
            self._pieces, self._link_chars, self._links = [], 0, 0


def _assign_weights(elements: list[Element], lines: list[Line]) -> None:
    """Set each element's weight, top-down, to the product of its base weight and its parent's weight.

    This takes two passes, because wrappers are detected by how little non-boilerplate text lies
    outside them.
    """
    char_counts = _PrefixSums(line.own_chars for line in lines)
    headline_counts, title_counts = (
        _PrefixSums(line.heading >= rank for line in lines) for rank in (1, 2)
    )
    main = next(
        (elem for elem in elements if elem.name == "main" and elem.stop > elem.start),
        None,
    )
    comment_starts = _find_comment_sections(lines)

    def is_content_header(header: Element) -> bool:
        if header.article or (main and main.holds(header)):
            return True
        next_lines = lines[header.stop : min(header.stop + 1, header.outer.stop)]
        precedes_paragraph = any(
            line.own_chars and line.block.name == "p" for line in next_lines
        )
        return (
            title_counts.within(header)
            and precedes_paragraph
            and header.outer.name not in ROOT_TAGS
        )

    def get_base_weight(element: Element) -> float:
        if element.start >= comment_starts.get(
            element, comment_starts.get(element.outer, len(lines))
        ):
            return 0.0
        if element.name == "header" or element.looks.is_header:
            return 1.0 if is_content_header(element) else BOILERPLATE_WEIGHT
        if element.name in BOILERPLATE_TAGS:
            return 0.0
        return BOILERPLATE_WEIGHT if element.name == "form" else element.looks.weight

    base_weights = {element: get_base_weight(element) for element in elements[1:]}
    for element, weight in base_weights.items():
        element.weight = element.parent.weight * weight
    weighted_lengths = _PrefixSums(line.mass for line in lines)

    def is_wrapper(element: Element) -> bool:
        has_title = title_counts.within(element) and element.name != "header"
        inside = char_counts.within(element)
        outside = (weighted_lengths if has_title else char_counts).outside(element)
        has_headline = headline_counts.within(element) and not element.looks.is_comment
        has_most_text = inside >= WRAPPER_SHARE * (inside + outside)
        return (has_most_text and has_headline) or (main and element.holds(main))

    for element, weight in base_weights.items():
        skip_penalty = 0 < weight < 1 and is_wrapper(element)
        element.weight = element.parent.weight * (1.0 if skip_penalty else weight)


class _PrefixSums:
    """Prefix sums of a per-line value, for range queries by element."""

    def __init__(self, values: Iterable[float]):
        self._before = [0, *accumulate(values)]

    def within(self, element: Element) -> float:
        return self._before[element.stop] - self._before[element.start]

    def outside(self, element: Element) -> float:
        return self._before[-1] - self.within(element)


def _find_comment_sections(lines: list[Line]) -> dict[Element, int]:
    """Map each layout element with a heading such as "3 comments" to that heading's line index."""
    starts = {}
    for index, line in enumerate(lines):
        if line.block.name not in SUBHEADING_TAGS:
            continue
        words = set(re.findall(r"\w+", line.text.lower()))
        other_words = words - COMMENT_NAMES
        if words > other_words > set() and all(
            word.isdigit() or word in COMMENT_QUALIFIERS for word in other_words
        ):
            container = line.box
            while container.outer and container.stop - container.start == 1:
                container = container.outer
            starts.setdefault(container, index)
    return starts


def _looks_of(tag: str, attributes: str) -> AttributeHints:
    attrs = {
        key.lower(): value.strip("\"'")
        for key, value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    # Treat a custom element's tag as a class name. Ids and labels often just repeat heading text.
    names = f"{attrs.get('class', '')} {attrs.get('role', '')} {tag if '-' in tag else ''}".split()
    label_keys = (
        ()
        if tag == "h1" or tag in SUBHEADING_TAGS
        else ("id", "itemprop", "aria-label")
    )
    labels = [attrs[key] for key in label_keys if key in attrs]
    weight, matched_words = 1.0, set()
    for index, label in enumerate(names + labels):
        words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", label)}
        other_words = words - BOILERPLATE_NAMES - AMBIGUOUS_NAMES
        if other_words != words and not words & MODIFIER_NAMES:
            is_boilerplate = other_words <= NEUTRAL_NAMES or (
                words & BOILERPLATE_NAMES and index < len(names)
            )
            weight = min(
                weight, BOILERPLATE_WEIGHT if is_boilerplate else AMBIGUOUS_WEIGHT
            )
            matched_words |= words - other_words
    is_named_anchor = tag == "a" and "name" in attrs and "href" not in attrs
    return AttributeHints(
        classes=attrs.get("class", ""),
        role="span" if is_named_anchor else attrs.get("role", ""),
        weight=weight,
        is_comment=bool(matched_words & COMMENT_NAMES),
        is_header=matched_words == {"header"} and weight == BOILERPLATE_WEIGHT,
        is_hidden="hidden" in attrs
        or bool(HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))),
    )
