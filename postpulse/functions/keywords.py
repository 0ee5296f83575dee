"""Whole-word, case-insensitive keyword matching without a regex per keyword.

A keyword matches when it is not directly preceded or followed by a word character. Padding both
ends and every symbol with spaces reduces this to a substring check: ``" artificial intelligence "``
occurs in the padded text exactly where the keyword matches, as does ``"  # ai "``.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from postpulse.functions.expressions import ColumnOrName, bind
from postpulse.functions.text import PLAIN_CHARS, NON_BMP_LETTER, WORD_CHARS

_SYMBOL_PATTERN = f"[^{PLAIN_CHARS}](?<![{WORD_CHARS}{NON_BMP_LETTER}])"


def fold_case(text: ColumnOrName) -> Column:
    """Case-fold per character, mapping dotted I to a single ``i`` and final sigma to sigma."""
    lowered = F.lower(F.replace(text, F.lit("İ"), F.lit("i")))
    return F.replace(lowered, F.lit("ς"), F.lit("σ"))


def pad_symbols(text: ColumnOrName) -> Column:
    """Add spaces around a text and around each non-word, non-space character."""
    return F.concat(
        F.lit(" "), F.regexp_replace(text, _SYMBOL_PATTERN, " $0 "), F.lit(" ")
    )


def has_keyword(text: ColumnOrName, keywords: Iterable[str]) -> Column:
    """Check whether a text contains any of a small set of keywords. Empty keywords never match."""
    folded_keywords = F.array(
        *(fold_case(F.lit(keyword)) for keyword in keywords if keyword)
    )

    def contains_any(folded_text: Column) -> Column:
        def contains_keyword(keyword: Column) -> Column:
            return folded_text.contains(keyword) & pad_symbols(folded_text).contains(
                pad_symbols(keyword)
            )

        return F.exists(folded_keywords.cast("array<string>"), contains_keyword)

    return bind(fold_case(text), contains_any)
