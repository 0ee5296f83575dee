"""Text cleaning and tokenization for posts."""

from string import ascii_letters, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from postpulse.functions.expressions import ColumnOrName, as_column, bind

# Unicode character classes. Java's \w and \s are ASCII-only and would strip accented letters.
WORD_CHARS = r"\p{L}\p{N}_"
WHITESPACE_CHARS = r"\p{Z}\x09-\x0D\x1C-\x1F\x85"

# Patterns removed during cleaning, in this order, before symbols are stripped.
LINK_PATTERN = rf"(?=[hw])(?:https?://|www\.)[^{WHITESPACE_CHARS}]+"
MENTION_PATTERN = rf"@[{WORD_CHARS}]+"
HASH_MARK = "#"
REPOST_MARK_PATTERN = rf"RT[{WHITESPACE_CHARS}]+"

# Java lookbehind works on whole code points only if the pattern contains one above U+FFFF.
# This one is a letter, so adding it to a class that includes WORD_CHARS has no other effect.
NON_BMP_LETTER = "\U00010400"

# Java matches explicitly listed characters by table lookup, much faster than Unicode categories.
PLAIN_CHARS = f"{ascii_letters}{digits} "

_TRIM_CHARS = "".join(filter(str.isspace, map(chr, range(0x3001))))


def may_have_link(text: Column) -> Column:
    """Check cheaply whether a text may contain a link, with no false negatives."""
    return text.contains("://") | text.contains("www.")


def _strip_pattern_if(may_match: Column, text: Column, pattern: str) -> Column:
    return F.when(may_match, F.regexp_replace(text, pattern, "")).otherwise(text)


def strip_links(text: ColumnOrName) -> Column:
    """Remove everything from ``http://``, ``https://`` or ``www.`` to the next whitespace."""
    return bind(
        text, lambda raw: _strip_pattern_if(may_have_link(raw), raw, LINK_PATTERN)
    )


def strip_mentions(text: ColumnOrName) -> Column:
    """Remove ``@`` and the following word, including inside email addresses."""
    return bind(
        text, lambda raw: _strip_pattern_if(raw.contains("@"), raw, MENTION_PATTERN)
    )


def strip_hash_marks(text: ColumnOrName) -> Column:
    """Remove ``#`` but keep the hashtag text."""
    return F.replace(text, F.lit(HASH_MARK))


def strip_repost_marks(text: ColumnOrName) -> Column:
    """Remove ``RT`` and the following whitespace, even at the end of a word."""
    return bind(
        text,
        lambda raw: _strip_pattern_if(raw.contains("RT"), raw, REPOST_MARK_PATTERN),
    )


def strip_symbols(text: ColumnOrName) -> Column:
    """Remove everything except word characters and whitespace."""
    return F.array_join(
        F.regexp_extract_all(
            text, F.lit(f"[{WORD_CHARS}{WHITESPACE_CHARS}][{PLAIN_CHARS}]*"), 0
        ),
        "",
    )


def trim_whitespace(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(_TRIM_CHARS))


def _strip_markup(text: ColumnOrName) -> Column:
    return strip_repost_marks(strip_hash_marks(strip_mentions(strip_links(text))))


def clean_text(text: ColumnOrName) -> Column:
    """Strip links, mentions, ``#``, repost markers and symbols, keeping case and inner spacing."""
    return trim_whitespace(strip_symbols(_strip_markup(text)))


def split_words(text: ColumnOrName) -> Column:
    """Split a text into lowercased words with symbols removed. Null yields an empty array.

    A single regex pass skips symbols and emits an empty segment for each whitespace character other
    than a space. These become spaces, so Spark can do the final split without a regex.
    """
    pattern = f"([{WORD_CHARS} ][{PLAIN_CHARS}]*)|[{WHITESPACE_CHARS}]"
    segments = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 1)
    normalized = F.transform(segments, lambda x: F.when(x == "", " ").otherwise(x))
    return F.array_remove(F.split(F.lower(F.array_join(normalized, "")), " "), "")


def tokenize(text: ColumnOrName) -> Column:
    """Clean a raw text and split it into lowercased tokens. Null yields an empty array."""
    return split_words(_strip_markup(text))


def distinct_words(text: ColumnOrName) -> Column:
    """Return the distinct tokens of a raw text."""
    return F.array_distinct(tokenize(text))


def normalize_language_code(lang: ColumnOrName) -> Column:
    """Lowercase a language code, defaulting to ``und`` (undetermined) if it is null or empty."""
    return F.when(as_column(lang) != "", F.lower(lang)).otherwise("und")
