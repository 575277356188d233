"""The leaf blocks of a web page: its runs of visible text between block-level tags, for use inside tasks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Tags that do not end a block, tags without content, and tags whose content is never shown as text.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt ruby s samp small span strike"
    " strong sub sup time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)

# The open elements that a start tag closes, besides a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}, "body": {"head"}}
_MARKUP_START_RE = re.compile(r"<[A-Za-z/!?]")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class Element:
    """A block-level element. ``names`` joins its class, id and role; ``parent`` is a position, -1 for the root."""

    tag: str
    names: str
    parent: int


@dataclass(slots=True)
class Block:
    """Text with references decoded and white space collapsed, the position of its element, and its linked part."""

    text: str
    element: int
    link_chars: int


@dataclass
class Page:
    """Elements and blocks in page order. A parent comes before its children."""

    title: str
    elements: list[Element]
    blocks: list[Block]


def parse_page(html: str) -> Page:
    """Read any text as a page. Stray end tags are ignored, and missing ones are implied."""
    reader = _PageParser()
    reader.feed(html)
    reader.close()
    return reader.page


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.page = Page("", [Element("", "", -1)], [])
        self.path, self.n_open = [0], Counter()
        self.pieces, self.link_chars = [], 0
        self.link_depth = self.unseen_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _INLINE_TAGS:
            if tag == "a" and any(name == "href" for name, _ in attrs):
                self.link_depth = len(self.path)
        elif tag == "br":
            self.pieces.append(" ")
        elif tag == "hr":
            self._end_block()
        elif tag not in _VOID_TAGS:
            self._open(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link_depth = 0
        elif self.n_open[tag]:
            while self._close() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self.unseen_depth:
            self.pieces.append(data)
            self.link_chars += len(data.strip()) if self.link_depth else 0
        elif self._innermost() == "title" and not self.page.title:
            self.page.title = " ".join(data.split())

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Browsers read ``<![...>`` as a comment, whereas the base class may fail on it."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        """A tag or comment that the page cuts off is not text."""
        if not _MARKUP_START_RE.match(self.rawdata):
            super().close()
        self._end_block()

    def _end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self.page.blocks.append(
                    Block(text, self.path[-1], min(self.link_chars, len(text)))
                )
            self.pieces, self.link_chars = [], 0

    def _innermost(self) -> str:
        return self.page.elements[self.path[-1]].tag

    def _open(self, tag: str, attributes: dict[str, str]) -> None:
        is_unseen = (
            tag in _INVISIBLE_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE_RE.search(attributes.get("style", ""))
        )
        if tag not in _INVISIBLE_TAGS:
            while (
                innermost := self._innermost()
            ) == "p" or innermost in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
        if not is_unseen and not self.unseen_depth:
            self._end_block()
        names = " ".join(
            [
                attributes[name]
                for name in ("class", "id", "role", "itemprop")
                if name in attributes
            ]
        )
        self.page.elements.append(Element(tag, names, self.path[-1]))
        self.path.append(len(self.page.elements) - 1)
        self.n_open[tag] += 1
        if is_unseen and not self.unseen_depth:
            self.unseen_depth = len(self.path)

    def _close(self) -> str:
        if not self.unseen_depth:
            self._end_block()
        tag = self.page.elements[self.path.pop()].tag
        self.n_open[tag] -= 1
        if len(self.path) < self.unseen_depth:
            self.unseen_depth = 0
        if len(self.path) < self.link_depth:
            self.link_depth = 0
        return tag
