"""Detect boilerplate HTML elements from their tags and attributes."""

import re

from postpulse.llm.dom import BLOCK_TAGS, HEADING_TAGS, Element

# Non-text elements, and the tags, ARIA roles and class/id keywords that indicate boilerplate.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas noscript object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_COMMENT_WORDS = frozenset(
    "comment comments discussion replies reply respond responses".split()
)
_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs consent cookie
    cookies copyright footer gdpr header masthead menu modal nav navbar navigation newsletter notice
    pager pagination popup promo related share sharing sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())

# Boilerplate that may contain its own title or its own articles, respectively.
_TITLE_CONTAINER_WORDS = frozenset("banner header masthead nav navbar topbar".split())
_ARTICLE_CONTAINER_WORDS = _COMMENT_WORDS | {
    "aside",
    "footer",
    "promo",
    "related",
    "sidebar",
    "widget",
}

_BODY_TEXT_TAGS = HEADING_TAGS | {"code", "li", "p", "pre"}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_DESCRIPTIVE_NAME_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with)-\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def is_furniture(
    element: Element, has_title: bool, has_article: bool, in_article: bool
) -> bool:
    """Return whether an element is boilerplate: hidden, or marked as a menu, ad, comment, etc.

    Wrappers around the page's title or main article are exempt even if they are named like
    boilerplate, as is an article's own header.
    """
    tag, attributes = element.tag, element.attributes
    if tag in _NON_TEXT_TAGS or _is_hidden(attributes):
        return True
    if tag in HEADING_TAGS or (
        tag not in BLOCK_TAGS and element.parent.tag in _BODY_TEXT_TAGS
    ):
        return False
    words = _extract_name_words(attributes)
    hints = (
        words & _BOILERPLATE_WORDS
        | {tag} & _BOILERPLATE_TAGS
        | {attributes.get("role")} & _BOILERPLATE_ROLES
    )
    if in_article or words & _ARTICLE_WORDS:
        hints.discard("header")
    wraps_title = has_title and not hints & _TITLE_CONTAINER_WORDS
    wraps_article = has_article and not hints & _ARTICLE_CONTAINER_WORDS
    return bool(hints) and not wraps_title and not wraps_article


def _extract_name_words(attributes: dict[str, str | None]) -> set[str]:
    if not attributes:
        return set()
    names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
    return {
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(_DESCRIPTIVE_NAME_PATTERN.sub("", names))
    }


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = attributes.get("style")
    has_hidden_style = bool(style and _HIDDEN_STYLE_PATTERN.search(style))
    return (
        has_hidden_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )
