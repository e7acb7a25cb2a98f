"""Extract the main text of web pages by scoring the element tree.

Boilerplate is pruned first. Each remaining paragraph is scored by length and comma count, and the
score is propagated to its ancestors, whose totals are discounted by link density. The top-scoring
container is kept, along with siblings that appear to be part of the same article. Extraction runs
per page and needs no shuffle.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from enum import Enum, auto
from functools import lru_cache
from itertools import pairwise, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmmart.llm.html_tree import (
    BLOCK_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Element,
    Page,
)
from filmmart.llm.runtime import prepare_workers, spread, text_or_empty

# Fraction of a paragraph's score added to each ancestor, starting with its container.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
CONTENT_BONUS = 25
# Semantic tags that mark the main content, and the multiplier applied to their scores.
LANDMARK_TAGS = ("article", "main")
LANDMARK_WEIGHT = 3
SIBLING_SCORE_RATIO = 0.2
MENU_LINK_DENSITY = 0.75

_TEXT_CONTAINER_TAGS = frozenset("blockquote dl ol table ul".split())
# Tags that never contain the article.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas datalist dialog footer menu nav object select svg template
    video""".split()
)
# Words in a class, id or role that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    disclaimer footer gdpr masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo recommended related replies reply search share sharing sidebar signup
    social sponsor sponsored subscribe toolbar widget""".split()
)
# Words that indicate article content, and prefixes of classes that only describe a state or topic.
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())
_STATE_WORDS = frozenset("category closed has is no open tag with without".split())
# Words that indicate a layout container for the page's columns.
_LAYOUT_WORDS = frozenset("container layout page wrap wrapper".split())

_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# Headings that identify comment sections and other widgets around an article.
_COMMENTS_HEADING = re.compile(
    r"(\d+ )?((reader|user) )?comments?( \(\d+\))?:?|\d+ replies|leave a (comment|reply)",
    re.I,
)
_WIDGET_TITLE_WORDS = _BOILERPLATE_WORDS | set(
    "articles content links posts stories this".split()
)
_COMMAS = ",،、，"


class _ElementKind(Enum):
    """Classification of an element based on its markup."""

    PLAIN = auto()
    CONTENT = auto()
    HEADER = auto()
    SUSPECT = auto()
    CLUTTER = auto()


@dataclass(slots=True)
class _ElementStats:
    """Character counts and accumulated paragraph score for an element's subtree."""

    chars: int = 0
    link_chars: int = 0
    points: float = 0.0

    @property
    def link_density(self) -> float:
        return min(1.0, self.link_chars / max(self.chars, 1))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each page's full ``html``.

    Blocks are joined with newlines, and whitespace within a block is collapsed to a single space.
    The text is empty if the HTML is null or empty, or the page has no article. Null and duplicate
    ids are passed through, and extra columns are ignored.
    """
    prepare_workers(pages.sparkSession)

    @F.arrow_udf("string")
    def extract_text(html_batch: pa.Array) -> pa.Array:
        texts = [
            extract_page_text(html.decode(errors="replace"))
            for html in html_batch.to_pylist()
        ]
        return pa.array(texts, pa.string())

    html_df = spread(pages.select("page_id", "url", text_or_empty("html")), "page_id")
    return html_df.select(
        "page_id", "url", extract_text(F.col("html").cast("binary")).alias("text")
    )


def extract_page_text(html: str) -> str:
    """Extract the main text of one page. Score ties go to the first container in document order."""
    page = Page(html)
    stats: dict[Element, _ElementStats] = defaultdict(_ElementStats)
    paragraphs = _score_paragraphs(page, _find_elements_to_prune(page), stats)
    for element in reversed(page.elements[1:]):
        if element in stats:
            stats[element.parent].chars += stats[element].chars
            stats[element.parent].link_chars += stats[element].link_chars

    elements = [element for element in page.elements if element in stats]
    best = max(
        elements,
        key=lambda element: _score_element(element, stats[element]),
        default=None,
    )
    if best is None or _score_element(best, stats[best]) <= 0:
        return ""
    container = _expand_container(best, stats)
    selected = {
        container,
        *_find_article_siblings(
            container, best, [e for e in elements if stats[e].chars], stats
        ),
    }
    for element in elements:
        if element.parent in selected and not _is_menu(element, stats[element]):
            selected.add(element)
    return "\n".join(text for text, element in paragraphs if element in selected)


def _find_elements_to_prune(page: Page) -> set[Element]:
    """Return the elements whose text is boilerplate. If that would remove every paragraph and
    content container, retry with the containers' layout ancestors treated as plain elements.
    """
    kinds = _classify_elements(page)
    wrappers = _find_content_wrappers(page)
    pruned = _find_boilerplate(kinds, wrappers)
    containers = [
        element for element, kind in kinds.items() if kind is _ElementKind.CONTENT
    ]
    if pruned.issuperset(containers) and all(
        e in pruned for e in kinds if e.tag == "p"
    ):
        return _find_boilerplate(
            kinds
            | dict.fromkeys(_find_layout_ancestors(containers), _ElementKind.PLAIN),
            wrappers,
        )
    return pruned


def _classify_elements(page: Page) -> dict[Element, _ElementKind]:
    """Classify each element by its markup and position, in document order.

    Boilerplate class names are ignored inside code, where they are used for syntax highlighting,
    and on inline links. A nested article that follows the outer article's paragraphs is treated as
    a reader comment.
    """
    prose_paragraphs = {
        block.element
        for block in page.blocks
        if block.element.tag == "p"
        and any(t.strip() and not e.in_link for t, e in block.pieces)
    }
    kinds = {}
    in_code = set()
    nearest_article = {}
    started_articles = set()
    for element in page.elements[1:]:
        kind = _classify_markup(element.tag, element.attributes)
        outer_article = nearest_article.get(element.parent)
        nearest_article[element] = (
            element if element.tag == "article" else outer_article
        )
        if element.tag in ("code", "pre") or element.parent in in_code:
            in_code.add(element)
        if element in prose_paragraphs and element.parent is outer_article:
            started_articles.add(outer_article)
        is_inline_link = element.tag == "a" and element.block in prose_paragraphs
        if kind is _ElementKind.SUSPECT and (element in in_code or is_inline_link):
            kind = _ElementKind.PLAIN
        elif (
            kind is _ElementKind.CONTENT
            and element.tag == "article"
            and outer_article in started_articles
        ):
            kind = _ElementKind.SUSPECT
        kinds[element] = kind
    return kinds | dict(_classify_by_heading(page, kinds))


def _classify_by_heading(
    page: Page, kinds: dict[Element, _ElementKind]
) -> Iterator[tuple[Element, _ElementKind]]:
    """Yield classification overrides for headings and the sections they start. Comment sections
    become suspect, and anchor ids like ``binary-search`` that only repeat the heading are ignored.
    """
    first_children = {
        second for first, second in pairwise(page.elements) if second.parent is first
    }
    for block in page.blocks:
        heading = block.element
        if heading.tag not in HEADING_TAGS:
            continue
        title = " ".join("".join(text for text, _ in block.pieces).split())
        starts_section = heading in first_children and heading.parent.tag in (
            "div",
            "section",
        )
        words = _split_name(title)
        for element in (heading, heading.parent) if starts_section else (heading,):
            if _COMMENTS_HEADING.fullmatch(title):
                if (
                    starts_section
                    and heading.tag != "h1"
                    and kinds[element] is _ElementKind.PLAIN
                ):
                    yield element, _ElementKind.SUSPECT
            elif kinds[
                element
            ] is _ElementKind.SUSPECT and not _WIDGET_TITLE_WORDS.issuperset(words):
                if (
                    _split_name(_parse_attributes(element.attributes).get("id", ""))
                    == words
                ):
                    yield element, _classify_markup(
                        element.tag, element.attributes, ("class", "role")
                    )


def _find_boilerplate(
    kinds: dict[Element, _ElementKind], wrappers: set[Element]
) -> set[Element]:
    """Return clutter, suspect and header elements with their descendants. Suspect elements that
    wrap the article are excluded, as are headings in the article's own header.
    """
    pruned = set()
    in_content = set()
    in_header = set()
    for element, kind in kinds.items():
        parent = element.parent
        if kind is _ElementKind.CONTENT or parent in in_content:
            in_content.add(element)
        if parent in pruned or kind is _ElementKind.CLUTTER:
            pruned.add(element)
        elif element in wrappers or (
            parent in in_header and element.tag in HEADING_TAGS
        ):
            continue
        elif kind is _ElementKind.SUSPECT or (
            kind is _ElementKind.HEADER and parent not in in_content
        ):
            pruned.add(element)
        elif kind is _ElementKind.HEADER or parent in in_header:
            in_header.add(element)
    return pruned | in_header


def _find_layout_ancestors(containers: list[Element]) -> Iterator[Element]:
    """Yield ancestors of ``containers`` that only provide layout: a page-wide form, an unclosed
    ``nav``, or a layout wrapper named after its sidebar.
    """
    seen: set[Element] = set()
    for container in containers:
        for element in takewhile(
            lambda e: e not in seen, _iter_self_and_ancestors(container.parent)
        ):
            seen.add(element)
            words = set(_split_name(element.attributes))
            if element.tag in ("form", "nav") or (
                "sidebar" in words and words & _LAYOUT_WORDS
            ):
                yield element


def _find_content_wrappers(page: Page) -> set[Element]:
    """Return the elements that contain ``main``, or both an ``h1`` and most of the paragraphs."""
    paragraph_counts: dict[Element, int] = defaultdict(int)
    with_main, with_headline = set(), set()
    for element in reversed(page.elements[1:]):
        paragraph_counts[element.parent] += paragraph_counts[element] + (
            element.tag == "p"
        )
        if element.tag == "main" or element in with_main:
            with_main.add(element.parent)
        if element.tag == "h1" or element in with_headline:
            with_headline.add(element.parent)
    majority_threshold = max(1, paragraph_counts[page.elements[0]] / 2)
    return with_main | {
        element
        for element in with_headline
        if paragraph_counts[element] > majority_threshold
    }


def _score_paragraphs(
    page: Page, pruned: set[Element], stats: dict[Element, _ElementStats]
) -> list[tuple[str, Element]]:
    """Score each text block, updating ``stats`` in place, and return ``(text, element)`` pairs."""
    paragraphs = []
    for block in page.blocks:
        pieces = [
            (text, parent) for text, parent in block.pieces if parent not in pruned
        ]
        text = " ".join("".join([piece for piece, _ in pieces]).split())
        if not text:
            continue
        element = block.element
        paragraphs.append((text, element))
        stats[element].chars += len(text)
        stats[element].link_chars += sum(
            len(t.strip()) for t, parent in pieces if parent.in_link
        )

        score = (
            min(len(text) / 25, 1)
            + min(len(text) / 100, 3)
            + sum(map(text.count, _COMMAS))
        )
        ancestor = element.parent if element.tag in PARAGRAPH_TAGS else element
        for weight in ANCESTOR_WEIGHTS:
            if ancestor is not None:
                stats[ancestor].points += weight * score
                ancestor = ancestor.parent
    return paragraphs


def _score_element(element: Element, stats: _ElementStats) -> float:
    is_content = (
        stats.points > 0
        and _classify_markup(element.tag, element.attributes) is _ElementKind.CONTENT
    )
    weight = LANDMARK_WEIGHT if element.tag in LANDMARK_TAGS else 1
    return (weight * stats.points + CONTENT_BONUS * is_content) * (
        1 - stats.link_density
    )


def _expand_container(best: Element, stats: dict[Element, _ElementStats]) -> Element:
    """Expand ``best`` to its enclosing ``article``, if any, then to wrappers that add no text."""
    best = next(
        (
            element
            for element in _iter_self_and_ancestors(best)
            if element.tag == "article"
        ),
        best,
    )
    while best.parent is not None and stats[best.parent].chars == stats[best].chars:
        best = best.parent
    return best


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element is not None:
        yield element
        element = element.parent


def _find_article_siblings(
    container: Element,
    best: Element,
    elements: list[Element],
    stats: dict[Element, _ElementStats],
) -> Iterator[Element]:
    """Yield the siblings that belong to the same article. A landmark is assumed to be complete, so
    only its headline and high-scoring siblings with the same tag and attributes qualify.
    """
    is_landmark = any(
        e.tag in LANDMARK_TAGS and stats[e].chars == stats[container].chars
        for e in _iter_self_and_ancestors(best)
    )
    container_index = elements.index(container)
    min_score = max(10, SIBLING_SCORE_RATIO * stats[best].points)
    has_headline = any(element.tag == "h1" for element in elements[container_index:])
    for index, sibling in enumerate(elements):
        sibling_stats = stats[sibling]
        if sibling.parent is not container.parent or sibling_stats.link_density >= 0.25:
            continue
        has_same_markup = (sibling.tag, sibling.attributes) == (
            container.tag,
            container.attributes,
        )
        if sibling.tag in HEADING_TAGS:
            in_article = (
                not has_headline if index < container_index else not is_landmark
            )
        elif is_landmark:
            in_article = has_same_markup and sibling_stats.points >= min_score
        elif sibling.tag in PARAGRAPH_TAGS or sibling.tag in _TEXT_CONTAINER_TAGS:
            in_article = sibling_stats.chars > 80 or sibling.parent.tag not in (
                "body",
                "html",
            )
        else:
            has_specific_markup = sibling.attributes or sibling.tag == "section"
            in_article = (
                has_same_markup and has_specific_markup
            ) or sibling_stats.points >= min_score
        if in_article:
            yield sibling


def _is_menu(element: Element, stats: _ElementStats) -> bool:
    """Return whether a container is mostly links. Paragraphs, table rows and cells are exempt."""
    is_container = element.tag in BLOCK_TAGS and element.tag not in PARAGRAPH_TAGS
    is_container = is_container and element.tag not in ("td", "th", "tr")
    return is_container and stats.link_density >= MENU_LINK_DENSITY


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }


def _split_name(name: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD.findall(name)]


@lru_cache(maxsize=4096)
def _classify_markup(
    tag: str,
    attributes: str,
    name_attributes: tuple[str, ...] = ("class", "id", "role"),
) -> _ElementKind:
    values = _parse_attributes(attributes)
    if tag == "body":
        return _ElementKind.PLAIN
    is_hidden = "hidden" in values or values.get("aria-hidden") == "true"
    if (
        tag in _BOILERPLATE_TAGS
        or is_hidden
        or _HIDDEN_STYLE.search(values.get("style", ""))
    ):
        return _ElementKind.CLUTTER

    words = set()
    for name in " ".join(values.get(key, "") for key in name_attributes).split():
        parts = _split_name(name)
        if _STATE_WORDS.isdisjoint(parts):
            words.update(parts)
    if tag == "form" or (tag != "main" and words & _BOILERPLATE_WORDS):
        return _ElementKind.SUSPECT
    if tag == "header" or ("header" in words and tag in ("div", "section")):
        return _ElementKind.HEADER
    return (
        _ElementKind.CONTENT
        if tag in LANDMARK_TAGS or words & _CONTENT_WORDS
        else _ElementKind.PLAIN
    )
