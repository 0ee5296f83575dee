"""Parse HTML into an element tree, with browser-like tolerance for malformed markup."""

from collections import Counter
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that break the flow of text.
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)

# Elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements whose content is not parsed as markup and is excluded from the extracted text.
_RAW_TEXT_TAGS = (
    "iframe",
    "noembed",
    "noframes",
    "script",
    "style",
    "textarea",
    "title",
)

# Each rule is (open tags that a start tag implicitly closes, scope boundaries that stop the search).
_PARAGRAPH_END_RULE = ({"p"}, {"button", "table"})
_IMPLIED_END_RULES = {
    "a": ({"a"}, BLOCK_TAGS),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "li": ({"li"}, {"menu", "ol", "ul"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
_IMPLIED_TAGS = frozenset(("body", "head", "html"))


class Element:
    """An HTML element with its attributes and its text and child elements in document order."""

    def __init__(
        self, tag: str, attributes: dict[str, str | None], parent: "Element | None"
    ):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.content: list[Element | str] = []

    def children(self) -> list["Element"]:
        """Return the direct child elements, excluding text nodes."""
        return [node for node in self.content if not isinstance(node, str)]


def parse(html: str) -> list[Element]:
    """Return all elements in document order, body first. Character references are decoded."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.elements


class _TreeBuilder(HTMLParser):
    CDATA_CONTENT_ELEMENTS = _RAW_TEXT_TAGS

    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("body", {}, None)]
        self._current = self.elements[0]
        self._open: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _IMPLIED_TAGS:
            return
        if tag in BLOCK_TAGS and tag != "br" and self._open["p"]:
            self._end_implied(*_PARAGRAPH_END_RULE)
        if tag in _IMPLIED_END_RULES:
            self._end_implied(*_IMPLIED_END_RULES[tag])
        element = Element(tag, dict(attrs), self._current)
        self._current.content.append(element)
        self.elements.append(element)
        if tag not in _VOID_TAGS:
            self._current = element
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None if self._open[tag] else tag
        while closed_tag != tag:
            closed_tag, self._current = self._current.tag, self._current.parent
            self._open[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if self._current.tag not in _RAW_TEXT_TAGS:
            self._current.content.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unknown section types."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Discard a truncated trailing tag or comment so that it is not parsed as text."""
        if self.rawdata.startswith("<"):
            self.rawdata = ""
        super().close()

    def _end_implied(self, tags_to_close: set[str], boundary_tags: set[str]) -> None:
        element = (
            self._current if any(self._open[tag] for tag in tags_to_close) else None
        )
        while (
            element
            and element.tag not in tags_to_close
            and element.tag not in boundary_tags
        ):
            element = element.parent
        if element and element.tag in tags_to_close:
            self.handle_endtag(element.tag)
