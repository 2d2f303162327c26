"""Parse HTML, including malformed markup, into elements and text blocks."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

# HTML element categories: void (no content), raw text (content is not page text), and
# block-level (starts a new line).
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style template textarea title".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
# Open block elements that each start tag implicitly closes, in addition to `<p>`.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*>?",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?:[\s/][^>]*)?>", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
# Numeric references too long for a valid code point, which may exceed Python's `int` digit limit.
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    attributes: str
    parent: Element | None
    in_link: bool = False
    # The element itself if it is block-level, otherwise its nearest block-level ancestor.
    box: Element | None = None


@dataclass(slots=True)
class Block:
    """Text between two line breaks, stored as (containing element, text) fragments."""

    box: Element
    fragments: list[tuple[Element, str]]


def parse(page: str) -> tuple[list[Element], list[Block]]:
    """Return a page's elements in pre-order from a synthetic root, and its text blocks in order.

    Missing end tags are inferred and unmatched ones ignored. Parsing is iterative, so any depth is safe.
    """
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP.search(page, position):
        if markup.start() > position:
            builder.add_text(page[position : markup.start()])
        position = markup.end()
        is_end_tag, tag, attributes = markup.groups("")
        tag = tag.lower()
        if is_end_tag:
            builder.close(tag)
        elif tag in RAW_TEXT_TAGS and not attributes.endswith("/"):
            end_match = _RAW_TEXT_END_PATTERNS[tag].search(page, position)
            position = end_match.end() if end_match else len(page)
        elif tag:
            builder.open(tag, attributes)
    builder.add_text(page[position:])
    return builder.elements, builder.blocks


class _TreeBuilder:
    def __init__(self) -> None:
        self.current = Element("", "", None)
        self.current.box = self.current
        self.elements = [self.current]
        self.blocks: list[Block] = []
        self._open_tags: Counter[str] = Counter()
        self._line_ended = True

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(
                _OVERSIZED_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text)
            )
        if not self._line_ended:
            self.blocks[-1].fragments.append((self.current, text))
        elif text and not text.isspace():
            self.blocks.append(Block(self.current.box, [(self.current, text)]))
            self._line_ended = False

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in BLOCK_TAGS
        self._line_ended |= is_block
        if tag in VOID_TAGS or (
            attributes.endswith("/") and not is_block and tag != "a"
        ):
            return
        if is_block:
            while (
                enclosing_tag := self.current.box.tag
            ) == "p" or enclosing_tag in IMPLIED_END_TAGS.get(tag, ()):
                self.close(enclosing_tag)
        elif tag == "a" and self.current.tag == "a":
            self.close(tag)
        element = Element(
            tag, attributes, self.current, tag == "a" or self.current.in_link
        )
        element.box = element if is_block else self.current.box
        self.elements.append(element)
        self._open_tags[tag] += 1
        self.current = element

    def close(self, tag: str) -> None:
        self._line_ended |= tag in BLOCK_TAGS
        if tag in HEADING_TAGS and self.current.box.tag in HEADING_TAGS:
            tag = self.current.box.tag
        remaining = self._open_tags[tag] - 1
        while 0 <= remaining < self._open_tags[tag]:
            self._open_tags[self.current.tag] -= 1
            self._line_ended |= self.current.box is self.current
            self.current = self.current.parent
