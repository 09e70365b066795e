"""Split an HTML page into a sequence of text blocks, each with its path of ancestor tags."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Inline elements don't end a block, void elements have no content, and hidden ones are skipped.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q ruby s samp
    small span strike strong sub sup time tt u var""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "iframe noscript script select style svg template textarea title".split()
)

# Maps a start tag to the open elements it implicitly closes, as their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_PART_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Modifier classes such as "has-sidebar" or "tag-news" don't identify the element's own role.
_MODIFIER_CLASS_RE = re.compile(r"\S*\b(?:category|has|no|tag|with)[-_]\S+")

# Stop extending a path once it has this many names, to bound its size on deeply nested pages.
_MAX_NAMES = 128


@dataclass(slots=True, eq=False)
class Element:
    """An open HTML element.

    ``path`` holds the tags and dot-prefixed attribute tokens of the element and its ancestors.
    """

    tag: str
    path: frozenset[str]
    is_unseen: bool
    chars: int = 0


@dataclass(slots=True)
class Block:
    """Text between block boundaries, with whitespace collapsed and HTML entities decoded."""

    text: str
    path: frozenset[str]
    link_chars: int
    container: Element


def extract_text_blocks(html: str) -> list[Block]:
    """Return a page's visible text blocks in document order. Malformed HTML is tolerated."""
    parser = _BlockParser()
    # Disable marked sections: they have no meaning in HTML, and the parser rejects unknown ones.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._stack = [Element("", frozenset(), False)]
        self._boxes = self._stack * 2
        self._open = Counter()
        self._texts: list[str] = []
        self._path: frozenset[str] | None = None
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr") and not self._stack[-1].is_unseen:
                self._texts.append(" ")
            return
        is_block = (
            tag not in _INLINE_TAGS
            and tag not in _HIDDEN_TAGS
            and not self._is_in_raw_element()
        )
        if is_block:
            self.end_block()
            while (
                open_tag := self._boxes[-1].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        elif tag == "a" and self._stack[-1].tag == "a":
            self.handle_endtag("a")
        parent = self._stack[-1]
        names = [tag]
        is_hidden = tag in _HIDDEN_TAGS
        for name, value in attrs:
            if name in ("class", "id", "role", "itemprop") and value:
                names += [
                    "." + part.lower()
                    for part in _NAME_PART_RE.findall(_MODIFIER_CLASS_RE.sub("", value))
                ]
            is_hidden |= name == "hidden" or bool(
                name == "style" and _HIDDEN_STYLE_RE.search(value or "")
            )
        path = (
            parent.path.union(names) if len(parent.path) < _MAX_NAMES else parent.path
        )
        self._stack.append(Element(tag, path, is_hidden or parent.is_unseen))
        self._open[tag] += 1
        if is_block:
            self._boxes.append(self._stack[-1])

    def handle_endtag(self, tag: str) -> None:
        if not self._open.get(tag):
            if tag in ("p", "br"):
                self._texts.append(" ")
            return
        while True:
            closed = self._stack.pop()
            self._open[closed.tag] -= 1
            if closed is self._boxes[-1]:
                self.end_block()
                self._boxes.pop()
                self._boxes[-1].chars += closed.chars
            if closed.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if element.is_unseen:
            return
        self._texts.append(data)
        if data and not data.isspace():
            self._path = (
                element.path if self._path is None else self._path & element.path
            )
            self._link_chars += len(data.strip()) * ("a" in element.path)

    def close(self) -> None:
        super().close()
        while len(self._stack) > 1:
            self.handle_endtag(self._stack[-1].tag)

    def end_block(self) -> None:
        """Flush any text buffered since the last boundary into a new block."""
        if self._path is not None:
            text = " ".join("".join(self._texts).split())
            self._boxes[-1].chars += len(text)
            self.blocks.append(
                Block(text, self._path, self._link_chars, self._boxes[-2])
            )
        self._texts, self._path, self._link_chars = [], None, 0

    def _is_in_raw_element(self) -> bool:
        return self._stack[-1].is_unseen and any(map(self._open.get, _HIDDEN_TAGS))
