"""A lenient HTML parser that produces text runs and an element tree with subtree hashes."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh64_intdigest

# HTML element categories: void (no content), raw text (content is not parsed as markup) and
# inline. Any non-inline element ends a text block.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd "
    "label mark nobr picture q rp rt ruby s samp small source span strike strong sub sup svg "
    "time tt u var wbr".split()
)

# The open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <[!?][^>]*+>?
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the page's text runs from ``first`` to ``end`` (exclusive)."""

    tag: str
    attributes: str
    parent: Element | None
    block: Element | None
    first: int
    end: int = 0
    digest: int = 0
    n_chars: int = 0
    n_link_chars: int = 0
    n_links: int = 0
    content: list[str] = field(default_factory=list)


class Page:
    """A parsed HTML page.

    ``runs`` holds decoded text, with None marking block boundaries. ``elements`` is in document
    order. An element's digest covers the tags and text of its subtree. It ignores attributes and
    whitespace, which tend to vary between instances of the same template.
    """

    def __init__(self, html: str):
        self.runs: list[str | None] = []
        self._top = Element("", "", None, None, 0)
        self.elements = [self._top]
        self._n_open: Counter[str] = Counter()
        pos = 0
        while match := _MARKUP_PATTERN.search(html, pos):
            if match.start() > pos:
                self._add_text(html[pos : match.start()])
            pos = match.end()
            closing_slash, tag, attributes = match.groups()
            if tag is None:
                continue
            tag = tag.lower()
            if closing_slash:
                self._end(tag)
            elif tag not in RAW_TEXT_TAGS:
                self._start(tag, attributes)
            elif not attributes.endswith("/"):
                pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).end()
        self._add_text(html[pos:])
        while self._top is not None:
            self._pop()

    def _add_text(self, escaped_text: str) -> None:
        text = unescape(escaped_text)
        self.runs.append(text)
        if normalized := " ".join(text.split()):
            self._top.content.append(normalized)
            self._top.n_chars += len(normalized)

    def _start(self, tag: str, attributes: str) -> None:
        if tag not in INLINE_TAGS:
            self.runs.append(None)
            tags_to_close = IMPLIED_END_TAGS.get(tag, ())
            while tag != "br" and (
                (open_tag := self._block().tag) == "p" or open_tag in tags_to_close
            ):
                self._end(open_tag)
        is_self_closing = f" {attributes[-2:]}".endswith((" /", '"/', "'/"))
        if tag in VOID_TAGS or tag == "head" or is_self_closing:
            return
        self._top = Element(tag, attributes, self._top, self._block(), len(self.runs))
        self.elements.append(self._top)
        self._n_open[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in INLINE_TAGS:
            while (
                self._n_open[tag]
                and self._top.tag in INLINE_TAGS
                and self._pop() != tag
            ):
                continue
            return
        while self._n_open[tag] and self._pop() != tag:
            continue
        self.runs.append(None)

    def _block(self) -> Element:
        """Return the innermost open element that is not inline."""
        return self._top.block if self._top.tag in INLINE_TAGS else self._top

    def _pop(self) -> str:
        element = self._top
        self._top = parent = element.parent
        self._n_open[element.tag] -= 1
        element.end = len(self.runs)
        if element.tag == "a":
            element.n_links, element.n_link_chars = 1, element.n_chars
        if parent is not None and element.n_chars:
            element.digest = (
                xxh64_intdigest("<".join((element.tag, *element.content)).encode()) >> 1
            )
            parent.content.append(str(element.digest))
            parent.n_chars += element.n_chars
            parent.n_link_chars += element.n_link_chars
            parent.n_links += element.n_links
        return element.tag
