"""Extract the entities that text cleaning removes: hashtags, mentions, links and repost markers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from postpulse.functions.expressions import ColumnOrName, as_column, bind
from postpulse.functions.text import (
    LINK_PATTERN,
    NON_BMP_LETTER,
    WORD_CHARS,
    may_have_link,
    strip_links,
)

REPOST_PREFIX = "RT @"
MAX_REPOST_LENGTH = 140

# The Unicode pictograph and dingbat blocks, excluding the five skin tone modifiers.
EMOJI_PATTERN = r"[\x{2600}-\x{27BF}\x{1F300}-\x{1F3FA}\x{1F400}-\x{1FAFF}]"

_REPOST_HEADER_PATTERN = rf"\A{REPOST_PREFIX}([{WORD_CHARS}]+): "


def _extract_prefixed_words(prefix: str, text: ColumnOrName) -> Column:
    pattern = f"{prefix}(?<![{WORD_CHARS}{NON_BMP_LETTER}]{prefix})([{WORD_CHARS}]+)"
    matches = F.regexp_extract_all(strip_links(text), F.lit(pattern), 1)
    return F.when(
        as_column(text).contains(prefix), F.transform(matches, F.lower)
    ).otherwise(F.array())


def hashtags(text: ColumnOrName) -> Column:
    """Extract lowercased hashtags outside links, without the ``#``. Duplicates are kept."""
    return _extract_prefixed_words("#", text)


def mentions(text: ColumnOrName) -> Column:
    """Extract lowercased usernames mentioned outside links. Email addresses are ignored."""
    return _extract_prefixed_words("@", text)


def explode_hashtags(text: ColumnOrName) -> Column:
    """Explode a text into one ``hashtag`` row per distinct hashtag."""
    return F.explode(F.array_distinct(hashtags(text))).alias("hashtag")


def explode_mentions(text: ColumnOrName) -> Column:
    """Explode a text into one ``name`` row per distinct mentioned username."""
    return F.explode(F.array_distinct(mentions(text))).alias("name")


def link_hosts(text: ColumnOrName) -> Column:
    """Extract the lowercased host of each link, without a leading ``www.``."""

    def extract_host(link: Column) -> Column:
        host = F.lower(F.regexp_extract(link, "^(?:https?://)?+([^/?#:]*)", 1))
        return F.regexp_replace(host, r"^www\.", "")

    hosts = F.array_remove(
        F.transform(F.regexp_extract_all(text, F.lit(LINK_PATTERN), 0), extract_host),
        "",
    )
    return F.when(may_have_link(as_column(text)), hosts).otherwise(F.array())


def emoji(text: ColumnOrName) -> Column:
    """Extract emoji as single code points, excluding skin tone modifiers and joiners."""
    return F.regexp_extract_all(text, F.lit(EMOJI_PATTERN), 0)


def is_repost(text: ColumnOrName) -> Column:
    """Check whether a text starts with the repost prefix. Returns false for null."""
    return F.coalesce(as_column(text).startswith(REPOST_PREFIX), F.lit(False))


def has_repost_source(text: ColumnOrName) -> Column:
    """Check for a complete ``RT @name: `` header. The prefix filter is pushed down to the scan."""
    text = as_column(text)
    return text.startswith(REPOST_PREFIX) & text.rlike(_REPOST_HEADER_PATTERN)


def extract_repost_source(text: ColumnOrName) -> Column:
    """Extract the lowercased username from a repost's ``RT @name: `` header."""
    return F.lower(F.regexp_extract(text, _REPOST_HEADER_PATTERN, 1))


def extract_repost_body(text: ColumnOrName) -> Column:
    """Extract the text after a repost's ``RT @name: `` header."""
    return F.substr(text, F.instr(text, ": ") + 2)


def format_repost(username: ColumnOrName, text: ColumnOrName) -> Column:
    """Format a post as a repost, applying the platform's truncation rule."""

    def truncate(repost: Column) -> Column:
        truncated = F.concat(
            F.left(repost, F.lit(MAX_REPOST_LENGTH - 1)),
            F.lit("\N{HORIZONTAL ELLIPSIS}"),
        )
        return F.when(F.length(repost) > MAX_REPOST_LENGTH, truncated).otherwise(repost)

    return bind(F.concat(F.lit(REPOST_PREFIX), username, F.lit(": "), text), truncate)
