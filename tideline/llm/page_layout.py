"""Identify a page's main content from its HTML markup.

The content is selected first, from the page structure, so surrounding boilerplate cannot cause it
to be removed later.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from enum import Enum, auto
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

from tideline.llm.html_tree import INLINE_TAGS, Element, Page

# Tags and ARIA roles that are never main content.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer menu nav object select svg template".split()
)
BOILERPLATE_ROLES = frozenset(
    "banner complementary contentinfo dialog navigation search".split()
)

# A class or id indicates boilerplate if it has a boilerplate word and otherwise only qualifiers:
# "site-footer" and "ad-slot" match, "has-sidebar" and "related-work" do not.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies share sidebar social sponsor sponsored "
    "subscribe".split()
)
QUALIFIER_WORDS = frozenset(
    "area article articles bar block body bottom box buttons container content entry form global "
    "icons inner item items left links list main media outer page panel post posts primary reader "
    "right secondary section signup site slot stories top unit user widget wrap wrapper".split()
)

# Tags that contain article text.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)

_NAMING_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
)
_HIDDEN_PATTERN = re.compile(r"""(?:^|\s)hidden(?:[\s=]|$)|display\s*:\s*none""")
_QUOTED_VALUE_PATTERN = re.compile(r"""(?<!style)=\s*("[^"]*"|'[^']*')""")


class ElementRole(Enum):
    """An element's role according to its markup. ``NAMED`` is boilerplate by class or id only."""

    MAIN = auto()
    ARTICLE = auto()
    HEADER = auto()
    FORM = auto()
    NAMED = auto()
    SURROUNDING = auto()


class TextBlock(NamedTuple):
    """A line of text, the index of its first run, and whether markup allows it as main content."""

    text: str
    first_run: int
    is_main: bool


class Subtree(NamedTuple):
    """A candidate template element spanning the page's blocks in ``[first, end)``."""

    digest: int
    is_prose: bool
    first: int
    end: int


class PageLayout:
    """A page parsed into text blocks and the subtrees that contain them.

    The main content is the page's articles, falling back to its ``main`` element or body if the
    main text is outside them. Headers and link lists count as boilerplate only outside articles
    and ``main``.
    """

    def __init__(self, html: str | None):
        self._page = Page(html or "")
        self._root, *descendants = self._page.elements
        self._elements = [element for element in descendants if element.n_chars]
        self._surroundings = self._find_surroundings()
        candidates = _exclude_subtrees(self._surroundings, self._elements)
        self._content, teasers = self._find_content(candidates)
        self._surroundings += teasers
        self.blocks = list(self._blocks())

    def subtrees(self) -> Iterator[Subtree]:
        """Yield block-level subtrees, excluding the content roots and their ancestors.

        Within the content, an element that wraps prose also counts as prose.
        """
        protected = set(_with_ancestors(self._content))
        in_content = self._runs_of(self._content)
        n_chars = sum(element.n_chars for element in self._content)
        text_elements = (
            e for e in self._elements if e.tag in PROSE_TAGS or 2 * e.n_chars > n_chars
        )
        prose = set(_with_ancestors(text_elements))
        starts = [block.first_run for block in self.blocks]
        for element in self._elements:
            if element.tag not in INLINE_TAGS and element not in protected:
                span = bisect_left(starts, element.first), bisect_left(
                    starts, element.end
                )
                yield Subtree(
                    element.digest,
                    element in prose and in_content[element.first],
                    *span,
                )

    def _find_surroundings(self) -> list[Element]:
        """Return the outermost boilerplate elements.

        Content wrappers need special handling: some sites put the whole page in a form, or name
        the layout container after its sidebar.
        """
        semantic = [
            e
            for e in self._elements
            if _element_role(e) in (ElementRole.ARTICLE, ElementRole.MAIN)
        ]
        in_semantic = self._runs_of(_outermost_elements(semantic))
        main_wrappers = set(
            _with_ancestors(e for e in semantic if _element_role(e) is ElementRole.MAIN)
        )
        content_wrappers = set(
            _with_ancestors([*semantic, *_filter_by_tag(self._elements, "h1")])
        )

        def is_boilerplate(element: Element) -> bool:
            role = _element_role(element)
            if element in main_wrappers or element.tag in ("html", "body"):
                return False
            if role is ElementRole.HEADER:
                return not in_semantic[element.first]
            if (
                role is ElementRole.FORM
                or not role
                and _is_menu(element)
                and not in_semantic[element.first]
            ):
                return element not in content_wrappers
            return role in (ElementRole.NAMED, ElementRole.SURROUNDING)

        boilerplate = list(filter(is_boilerplate, self._elements))
        if (
            sum(element.n_chars for element in _outermost_elements(boilerplate))
            == self._root.n_chars
        ):
            boilerplate = [
                e
                for e in boilerplate
                if _element_role(e) is not ElementRole.NAMED
                or e not in content_wrappers
            ]
        return list(_outermost_elements(boilerplate))

    def _find_content(
        self, candidates: list[Element]
    ) -> tuple[list[Element], list[Element]]:
        """Return the root elements of the main content, and the teasers for other pages."""
        mains = list(
            _outermost_elements(
                element
                for element in candidates
                if _element_role(element) is ElementRole.MAIN
            )
        )
        in_scope = self._runs_of(mains or [self._root])
        candidates = [element for element in candidates if in_scope[element.first]]
        articles = list(
            _outermost_elements(
                element
                for element in candidates
                if _element_role(element) is ElementRole.ARTICLE
            )
        )
        teasers = _find_teasers(articles, candidates)
        outside_articles = _exclude_subtrees(articles, candidates)
        full_articles = [article for article in articles if article not in teasers]

        n_headlines = len(_filter_by_tag(candidates, "h1"))
        has_content_outside = (
            _filter_by_tag(outside_articles, "p")
            and len(_filter_by_tag(outside_articles, "h1")) == n_headlines
        )
        if (
            not articles
            or has_content_outside
            and (mains or n_headlines or not full_articles)
        ):
            return mains or [self._root], list(teasers)
        return full_articles or articles, []

    def _blocks(self) -> Iterator[TextBlock]:
        runs = self._page.runs
        in_content = self._runs_of(self._content)
        in_boilerplate = self._runs_of(self._surroundings)
        in_inline_boilerplate = self._runs_of(
            e for e in self._surroundings if e.tag in INLINE_TAGS
        )
        for is_text, line in groupby(range(len(runs)), lambda i: runs[i] is not None):
            run_indices = (
                [i for i in line if not in_inline_boilerplate[i]] if is_text else ()
            )
            if text := " ".join("".join(runs[i] for i in run_indices).split()):
                is_main = any(
                    in_content[i] and not in_boilerplate[i] for i in run_indices
                )
                yield TextBlock(text, run_indices[0], is_main)

    def _runs_of(self, elements: Iterable[Element]) -> list[bool]:
        """Return a mask of the text runs contained in any of ``elements``."""
        mask = [False] * len(self._page.runs)
        for element in elements:
            mask[element.first : element.end] = [True] * (element.end - element.first)
        return mask


def _exclude_subtrees(roots: list[Element], elements: list[Element]) -> list[Element]:
    """Filter out ``roots`` and their descendants. ``elements`` must be in document order."""
    excluded = set(roots)
    for element in elements:
        if element.parent in excluded:
            excluded.add(element)
    return [element for element in elements if element not in excluded]


def _find_teasers(articles: list[Element], elements: list[Element]) -> set[Element]:
    """Return the articles with a fully linked h2-h6 heading and at most one paragraph."""
    linked = (
        e for e in elements if e.tag in HEADING_TAGS and e.n_link_chars == e.n_chars
    )
    heading_ancestors = set(
        _with_ancestors(heading for heading in linked if heading.tag != "h1")
    )
    para_starts = [paragraph.first for paragraph in _filter_by_tag(elements, "p")]
    return {
        article
        for article in heading_ancestors.intersection(articles)
        if bisect_left(para_starts, article.end)
        - bisect_left(para_starts, article.first)
        <= 1
    }


def _is_menu(element: Element) -> bool:
    mostly_links = element.n_links >= 3 and element.n_link_chars > 0.8 * element.n_chars
    return mostly_links and element.tag in ("div", "ol", "ul")


def _element_role(element: Element) -> ElementRole | None:
    return _declared_role(element.tag, element.attributes if element.tag != "a" else "")


@lru_cache(maxsize=4096)
def _declared_role(tag: str, attributes: str) -> ElementRole | None:
    attributes = attributes.lower()
    roles = set()
    keywords = {tag} & {"header"}
    for attribute, value in _NAMING_ATTRIBUTE_PATTERN.findall(attributes):
        for words in (set(re.findall("[a-z]+", name)) for name in value.split()):
            if attribute == "role":
                roles |= words
            elif words <= BOILERPLATE_WORDS | QUALIFIER_WORDS:
                keywords |= words - QUALIFIER_WORDS
    if tag == "main" or "main" in roles:
        return ElementRole.MAIN
    is_hidden = _HIDDEN_PATTERN.search(_QUOTED_VALUE_PATTERN.sub("", attributes))
    if tag in BOILERPLATE_TAGS or roles & BOILERPLATE_ROLES or is_hidden:
        return ElementRole.SURROUNDING
    if keywords & {"comment", "comments", "replies"}:
        return ElementRole.SURROUNDING
    if keywords:
        return ElementRole.HEADER if keywords == {"header"} else ElementRole.NAMED
    return {"article": ElementRole.ARTICLE, "form": ElementRole.FORM}.get(tag)


def _filter_by_tag(elements: Iterable[Element], tag: str) -> list[Element]:
    return [element for element in elements if element.tag == tag]


def _outermost_elements(elements: Iterable[Element]) -> Iterator[Element]:
    """Yield the elements not nested in any of the others. Input must be in document order."""
    prev_end = 0
    for element in elements:
        if element.first >= prev_end:
            prev_end = element.end
            yield element


def _with_ancestors(elements: Iterable[Element]) -> Iterator[Element]:
    seen = set()
    for element in elements:
        while element is not None and element not in seen:
            seen.add(element)
            yield element
            element = element.parent
