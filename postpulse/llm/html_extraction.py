"""Extract the main text of web pages using composite text density.

See Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (SIGIR 2011).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame

from postpulse.llm.columns import with_text_columns
from postpulse.llm.dom import BLOCK_TAGS, HEADING_TAGS, Element, parse
from postpulse.llm.furniture import is_furniture

_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote dl figure header ol p pre ul".split()
)
_LINK_LIST_TAGS = frozenset("div dl ol section table ul".split())
_LINK_DENSITY_THRESHOLD = 0.75
_MIN_RATIO_TO_BEST = 0.3
_TITLE_BONUS = 3


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add or replace ``text`` (each page's ``main_text``) and ``n_chars`` (its code point count).

    Null, empty and boilerplate-only pages yield an empty string. Pages are parsed in full
    regardless of length, nesting depth or malformed markup, and density ties go to the first
    subtree. Rows are processed independently without a shuffle, so duplicate rows get identical
    results and empty input yields an empty result.
    """

    def extract_text_and_length(html: str) -> tuple[str, int]:
        text = main_text(html)
        return text, len(text)

    return with_text_columns(
        pages, html_col, "text STRING, n_chars BIGINT", lambda: extract_text_and_length
    )


def main_text(html: str) -> str:
    """Return a page's main text, one line per block, with whitespace collapsed in each block."""
    page = _ParsedPage(parse(html))
    blocks = (" ".join(block.split()) for block in page.blocks(page.content()))
    return "\n".join(filter(None, blocks))


@dataclass
class _Measure:
    """Statistics for a subtree. Boilerplate counts as link text, like buttons in the paper."""

    chars: int = 0
    link_chars: int = 0
    furniture_chars: int = 0
    tags: int = 0
    links: int = 0
    has_title: bool = False
    has_article: bool = False
    is_block: bool = False
    is_furniture: bool = False
    density: float = 0.0
    density_sum: float = 0.0

    def include(self, child: "_Measure") -> None:
        """Add the statistics of a child element and its descendants."""
        self.chars += child.chars
        self.link_chars += child.link_chars
        self.furniture_chars += child.furniture_chars
        self.tags += child.tags + 1
        self.links += child.links
        self.is_block |= child.is_block
        self.has_title |= child.has_title and not child.is_furniture
        self.has_article |= child.has_article and not child.is_furniture

    def composite_density(self, page_link_density: float) -> float:
        """Return characters per tag, weighted to favor low link density relative to the page."""
        if self.chars == self.link_chars:
            return 0.0
        tags = max(self.tags, 1)
        link_chars = max(self.link_chars, 1)
        link_penalty = self.chars * link_chars / (self.chars - self.link_chars)
        base = math.log(link_penalty + page_link_density * self.chars + math.e)
        text_to_link_ratio = max(self.chars / link_chars * tags / max(self.links, 1), 1)
        return self.chars / tags * math.log(text_to_link_ratio, base)


class _ParsedPage:
    """A parsed page with text density statistics for every element."""

    def __init__(self, elements: list[Element]):
        self._body = elements[0]
        self._landmark: dict[Element | None, Element | None] = {None: None}
        for element in elements:
            is_landmark = element.tag in ("article", "main")
            self._landmark[element] = (
                element if is_landmark else self._landmark[element.parent]
            )
        self._of: dict[Element, _Measure] = {}
        for element in reversed(elements):
            self._of[element] = self._count(element)
        self._best_below: dict[Element, Element] = {}
        page_stats = self._of[self._body]
        for element in reversed(elements):
            if not self._of[element].is_furniture:
                self._weigh(element, page_stats.link_chars / max(page_stats.chars, 1))

    def _count(self, element: Element) -> _Measure:
        tag = element.tag
        stats = _Measure(has_title=tag in ("h1", "main"), has_article=tag == "article")
        stats.is_block = tag in BLOCK_TAGS and tag != "br"
        for node in element.content:
            if isinstance(node, str):
                stats.chars += len(node.strip())
            else:
                stats.include(self._of[node])
        if is_furniture(
            element, stats.has_title, stats.has_article, bool(self._landmark[element])
        ):
            stats.is_furniture, stats.furniture_chars = True, stats.chars
        if stats.is_furniture or (tag == "a" and "href" in element.attributes):
            stats.link_chars, stats.links = stats.chars, stats.links + 1
        return stats

    def _weigh(self, element: Element, page_link_density: float) -> None:
        """Sum the child densities, treating a container's inline text as one additional child."""
        stats = self._of[element]
        children = element.children()
        stats.density = stats.composite_density(page_link_density)
        candidates = [
            self._best_below[child] for child in children if child in self._best_below
        ]
        if element.tag in _CONTAINER_TAGS or (
            stats.is_block and element.tag not in BLOCK_TAGS
        ):
            child_stats = [
                self._of[child] for child in children if self._of[child].chars
            ]
            inline_stats = _Measure(
                chars=stats.chars - sum(child.chars for child in child_stats)
            )
            for child in child_stats:
                if child.is_block:
                    stats.density_sum += child.density
                else:
                    inline_stats.include(child)
            stats.density_sum += inline_stats.composite_density(page_link_density)
            if {"h1", "p"} <= {child.tag for child in children}:
                stats.density_sum *= _TITLE_BONUS
            candidates.insert(0, element)
        if candidates:
            self._best_below[element] = max(
                candidates, key=lambda node: self._of[node].density_sum
            )

    def content(self) -> set[Element]:
        """Return the subtree with the highest density sum and any other subtrees of the article.

        The threshold is the minimum density on the path from the best subtree to the body. For
        each element that meets it, its top-scoring subtree is included if it is structurally
        similar to the best one. If an ``<article>`` marks the content, only that is returned.
        """
        best = self._best_below[self._body]
        if article := self._marked_article(best):
            return {article}
        path = set(_iter_self_and_ancestors(best))
        threshold = min(self._of[element].density for element in path)
        selected, stack = {best}, [self._body]
        while stack:
            element = stack.pop()
            if element in selected or self._of[element].density < threshold:
                continue
            if candidate := self._best_below.get(element):
                if candidate not in path and self._belongs_with(candidate, best):
                    selected.add(candidate)
                stack += element.children()
        return selected | self._prose_around(selected, best)

    def _marked_article(self, subtree: Element) -> Element | None:
        """Return the ``<article>`` enclosing a subtree, or the single titled one it wraps, if any."""
        landmark = self._landmark[subtree]
        element = landmark if landmark and landmark.tag == "article" else subtree
        while element.tag != "article":
            child_stats = ((child, self._of[child]) for child in element.children())
            candidates = [
                child
                for child, stats in child_stats
                if stats.has_article and stats.has_title
            ]
            if len(candidates) != 1:
                return None
            element = candidates[0]
        return element

    def _belongs_with(self, candidate: Element, best: Element) -> bool:
        css_class = candidate.attributes.get("class")
        is_similar = (candidate.tag, css_class) == (
            best.tag,
            best.attributes.get("class"),
        )
        is_dense = (
            self._of[candidate].density_sum
            >= _MIN_RATIO_TO_BEST * self._of[best].density_sum
        )
        is_sibling = candidate.parent is best.parent and best.parent is not self._body
        return is_similar and (
            bool(css_class) or candidate.tag == "section" or (is_dense and is_sibling)
        )

    def _prose_around(self, subtrees: set[Element], best: Element) -> set[Element]:
        """Return sibling prose and the nearest title if none of the subtrees contains a title.

        Subtrees without a title are assumed to be fragments of a larger article.
        """
        if any(self._of[subtree].has_title for subtree in subtrees):
            return set()
        prose = set()
        for parent in {subtree.parent for subtree in subtrees} - {None}:
            allowed_tags = HEADING_TAGS if parent is self._body else _PROSE_TAGS
            prose.update(
                child for child in parent.children() if child.tag in allowed_tags
            )
        titles = (
            child
            for node in _iter_self_and_ancestors(best)
            for child in node.children()
            if child.tag == "h1"
        )
        return prose | {next(titles, best)}

    def blocks(self, content: set[Element]) -> Iterator[str]:
        """Yield the text blocks of ``content`` in document order, skipping nested boilerplate."""
        buffer: list[str] = []
        stack: list[tuple[Element | str | None, bool]] = [(self._body, False)]
        while stack:
            node, in_content = stack.pop()
            if isinstance(node, str):
                buffer += [node] * in_content
                continue
            if node is None or node.tag in BLOCK_TAGS:
                yield "".join(buffer)
                buffer.clear()
            if (
                node is None
                or self._of[node].is_furniture
                or (in_content and self._is_link_list(node))
            ):
                continue
            if node.tag in BLOCK_TAGS:
                stack.append((None, False))
            in_content = in_content or node in content
            stack += ((child, in_content) for child in reversed(node.content))

    def _is_link_list(self, element: Element) -> bool:
        """Return whether an element is an unmarked menu: multiple links and high link density."""
        stats = self._of[element]
        if stats.links < 2 or stats.has_title or element.tag not in _LINK_LIST_TAGS:
            return False
        content_chars = stats.chars - stats.furniture_chars
        return (
            stats.link_chars - stats.furniture_chars
            >= _LINK_DENSITY_THRESHOLD * content_chars
        )


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent
