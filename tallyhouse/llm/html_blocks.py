"""Splits a web page into text blocks, each linked to its ancestor elements.

Real pages have unclosed tags, unmatched end tags and truncated markup. Like a browser, this parser
accepts all of them without raising an error, and it runs in linear time.
"""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

from tallyhouse.llm.html_elements import Element

# HTML element categories. Unlisted tags are treated as inline and do not end a text block.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre search section
    summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed img input link meta source track wbr".split()
)
_CODE_TAGS = frozenset("script style".split())
_NON_CONTENT_TAGS = _CODE_TAGS | frozenset(
    """audio button canvas iframe noframes noscript object select svg template textarea title
    video""".split()
)

# Open elements that each start tag closes. Any block also closes an open paragraph or heading.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*) ((?: [^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | = )*) (?:>|\Z)
           | !--.*?(?:-->|\Z) | [!?/][^>]*(?:>|\Z) )""",
    re.DOTALL | re.VERBOSE,
)
_RELEVANT_ATTRIBUTE_PATTERN = re.compile(
    r"\b(?:class|hidden|id|role|style)\b", re.IGNORECASE
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE) for tag in _NON_CONTENT_TAGS
}
# Python's int() rejects thousands of digits; references this long are treated as out of range.
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{64,};?")


class Block(NamedTuple):
    """A text block, the index of its containing element, and its count of link characters."""

    text: str
    element: int
    link_chars: int


class _InlineElementTracker:
    """Tracks the nesting depth of an inline element's tag to find its matching end tag."""

    def __init__(self, tag: str = ""):
        self.tag, self.depth = tag, int(bool(tag))

    def meet(self, tag: str, closing_slash: str) -> None:
        if self.depth and tag == self.tag:
            self.depth += -1 if closing_slash else 1


class Page:
    """A parsed page: block-level ``elements``, parents first, and text ``blocks`` in order.

    Text in hidden inline elements is dropped. Inline elements marked as boilerplate are dropped if
    they make up a whole block, but kept if they are part of a sentence.
    """

    def __init__(self, html: str):
        self.elements = [Element("body", 0)]
        self.blocks: list[Block] = []
        self._current, self._open_tags = 0, Counter()
        self._pieces: list[str] = []
        self._in_link, self._link_chars = False, 0
        self._hidden = _InlineElementTracker()
        self._furniture = _InlineElementTracker()
        self._has_prose = False
        for text, closing_slash, tag, attributes in _tokenize(
            _OVERSIZED_CHAR_REF_PATTERN.sub("�", html)
        ):
            if text and not self._hidden.depth:
                self._add_text(unescape(text))
            if tag in _BLOCK_TAGS or ("-" in tag and Element.parse(tag, "", 0).signs):
                self._end_block()
                if closing_slash:
                    self._close(tag)
                elif tag in _BLOCK_TAGS or not attributes.endswith("/"):
                    self._open(tag, attributes)
            elif tag == "br":
                self._pieces.append(" ")
            elif tag not in _VOID_TAGS and tag not in _NON_CONTENT_TAGS:
                self._pass_inline(tag, closing_slash, attributes)
        self._end_block()

    def _add_text(self, text: str) -> None:
        self._pieces.append(text)
        self._has_prose |= not (self._furniture.depth or text.isspace())
        self._link_chars += len(" ".join(text.split())) if self._in_link else 0

    def _pass_inline(self, tag: str, closing_slash: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = not closing_slash and "href" in attributes.lower()
        self._hidden.meet(tag, closing_slash)
        self._furniture.meet(tag, closing_slash)
        if (
            not closing_slash
            and _RELEVANT_ATTRIBUTE_PATTERN.search(attributes)
            and not attributes.endswith("/")
        ):
            element = Element.parse(tag, attributes, self._current)
            if element.hidden and not self._hidden.depth:
                self._hidden = _InlineElementTracker(tag)
            if element.signs and not self._furniture.depth:
                self._furniture = _InlineElementTracker(tag)

    def _end_block(self) -> None:
        # Reset inline state so that an unclosed element does not affect the rest of the page.
        if text := " ".join("".join(self._pieces).split()):
            if self._has_prose:
                self.blocks.append(Block(text, self._current, self._link_chars))
            self._in_link = False
        self._hidden.depth = self._furniture.depth = 0
        self._pieces, self._link_chars, self._has_prose = [], 0, False

    def _open(self, tag: str, attributes: str) -> None:
        tags_to_close = _IMPLICITLY_CLOSED_BY.get(tag, ())
        while (
            (current_tag := self.elements[self._current].tag) == "p"
            or current_tag in HEADING_TAGS
            or current_tag in tags_to_close
        ):
            self._leave()
        if tag != "hr":
            self.elements.append(Element.parse(tag, attributes, self._current))
            self._current = len(self.elements) - 1
            self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        target_depth = max(self._open_tags[tag] - 1, 0)
        while self._open_tags[tag] > target_depth:
            self._leave()

    def _leave(self) -> None:
        element = self.elements[self._current]
        self._open_tags[element.tag] -= 1
        self._current = element.parent


def _tokenize(html: str) -> Iterator[tuple[str, str, str, str]]:
    """Yield each text span with the closing slash, name and attributes of the next tag, if any.

    The contents of non-content elements are skipped.
    """
    position, unclosed_tags = 0, set()
    while match := _MARKUP_PATTERN.search(html, position):
        closing_slash, tag, attributes = match.groups("")
        tag = tag.lower()
        yield html[position : match.start()], closing_slash, tag, attributes
        position = match.end()
        if tag in _NON_CONTENT_TAGS and not (
            closing_slash or attributes.endswith("/") or tag in unclosed_tags
        ):
            if end_match := _END_TAG_PATTERNS[tag].search(html, position):
                position = end_match.end()
            elif tag in _CODE_TAGS or not _MARKUP_PATTERN.search(html, position):
                return
            else:
                unclosed_tags.add(tag)
    yield html[position:].removesuffix("<"), "", "", ""
