"""Parse an HTML page into the element tree and text blocks used for scoring.

Real pages have unclosed and misnested tags. The parser accepts any string, runs in linear time,
and doesn't recurse.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

# HTML tags grouped by how they are closed and whether they interrupt the flow of text.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "address caption dd dt figcaption li p pre summary".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | set(
    """article aside blockquote body center details dialog div dl fieldset figure footer form header
    hgroup hr html legend main menu nav ol section table tbody td tfoot th thead tr ul""".split()
)
# Open blocks that each start tag implicitly closes. Any block start tag closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}
_DEFAULT_IMPLIED_END_TAGS = HEADING_TAGS | {"p"}

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL,
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.I) for tag in RAW_TEXT_TAGS
}


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``block`` is the nearest enclosing block element, which may be itself."""

    tag: str
    attributes: str
    parent: "Element | None"
    block: "Element | None" = None
    in_link: bool = False


@dataclass(slots=True)
class Block:
    """Text between block boundaries, stored as fragments paired with their containing elements."""

    element: Element
    pieces: list[tuple[str, Element]] = field(default_factory=list)


class Page:
    """A parsed page, with ``elements`` (parents first) and text ``blocks`` in document order."""

    def __init__(self, source: str) -> None:
        root = Element("html", "", None)
        root.block = root
        self.elements: list[Element] = [root]
        self.blocks: list[Block] = []
        self._current = root
        self._block = None
        self._after_break = False
        # Count open inline elements per block, since their end tags only apply within that block.
        self._open: Counter[tuple[str, Element | None]] = Counter()

        position = 0
        while markup := _MARKUP.search(source, position):
            if markup.start() > position:
                self._add_text(source[position : markup.start()])
            position = markup.end()
            is_end, tag, attributes = markup.groups()
            tag = tag and tag.lower()
            if is_end:
                self._end(tag)
            elif tag in RAW_TEXT_TAGS and not attributes.endswith("/"):
                position = _RAW_TEXT_END[tag].search(source, position).end()
            elif tag and tag not in ("html", "head"):
                self._start(tag, attributes)
        self._add_text(source[position:])

    def _add_text(self, text: str) -> None:
        if text and not text.isspace():
            self._after_break = False
            if self._block is None:
                self._block = Block(self._current.block)
                self.blocks.append(self._block)
        if self._block is not None:
            self._block.pieces.append((_unescape(text), self._current))

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            # A single <br> counts as whitespace; two in a row start a new paragraph.
            self._add_text(" ")
            self._block, self._after_break = (
                None if self._after_break else self._block
            ), True
        elif tag in BLOCK_TAGS:
            self._block = None
            while self._current.block.tag in _IMPLIED_END_TAGS.get(
                tag, _DEFAULT_IMPLIED_END_TAGS
            ):
                self._end(self._current.block.tag)
        elif tag == "a":
            self._end(tag)
        if tag in VOID_TAGS or (
            tag not in BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        ):
            return
        parent = self._current
        element = Element(
            tag, attributes, parent, parent.block, parent.in_link or tag == "a"
        )
        if tag in BLOCK_TAGS:
            element.block = element
        self._open[_scope(tag, element)] += 1
        self.elements.append(element)
        self._current = element

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._block = None
        if not self._open[_scope(tag, self._current)]:
            return
        while True:
            closed, self._current = self._current, self._current.parent
            self._open[_scope(closed.tag, closed)] -= 1
            if closed.tag == tag:
                return


def _scope(tag: str, element: Element) -> tuple[str, Element | None]:
    return tag, None if tag in BLOCK_TAGS else element.block


def _unescape(text: str) -> str:
    """Decode character references, replacing overlong decimal references with U+FFFD."""
    if "&#" in text:
        text = re.sub(r"&#[1-9]\d{7,};?", "�", re.sub(r"&#0+(?=\d)", "&#", text))
    return html.unescape(text)
