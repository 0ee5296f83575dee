"""Lexicon-based sentiment scoring and labeling for batch and streaming DataFrames."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.expressions import (
    ColumnOrName,
    as_column,
    bind,
    built_once,
    singleton_array,
)
from postpulse.functions.labels import NEUTRAL_THRESHOLD, classify_polarity
from postpulse.functions.phrases import NEGATORS, mean_scores, phrases
from postpulse.functions.text import clean_text, split_words, tokenize
from postpulse.operators.frames import compute_once
from postpulse.operators.word_index import WordIndex
from postpulse.schemas import SCORE_COLUMNS

WEIGHT_COLUMNS = ("polarity", "subjectivity", "intensity")

_HAS_VALID_WEIGHTS = """
    polarity BETWEEN -1 AND 1 AND subjectivity BETWEEN 0 AND 1
    AND intensity >= 0 AND intensity < double('Infinity')"""

_tokenize = built_once(tokenize)
_clean_text = built_once(clean_text)


@built_once
def _build_score_expr(negators: tuple[str, ...]) -> Column:
    return bind("reading", lambda reading: mean_scores(reading, negators))


class Lexicon:
    """A sentiment lexicon indexed for scoring. Build it once and reuse it across DataFrames.

    ``table`` has one row per lowercase ``word`` with its ``polarity`` (-1 to 1), ``subjectivity``
    (0 to 1) and ``intensity`` (1, or the factor by which it scales the next word). Null or
    out-of-range weights and duplicate words raise ``ValueError``.
    """

    def __init__(self, table: DataFrame, negators: Iterable[str] = NEGATORS):
        self.negators = tuple(negators)
        entry = F.when(F.expr(_HAS_VALID_WEIGHTS), F.struct(*WEIGHT_COLUMNS))
        self._index = WordIndex(table.select("word", entry.alias("entry")))
        self.is_inline = self._index.is_inline

    def scores(self, text: ColumnOrName) -> Column:
        """Return the ``polarity`` and ``subjectivity`` of a text column as a struct."""
        return bind(
            self._read(tokenize(text)),
            lambda reading: mean_scores(reading, self.negators),
        )

    def with_known(self, posts: DataFrame) -> DataFrame:
        """Add ``known``, the post's ``tokens`` found in the lexicon, with their weights."""
        return self._index.with_known(posts, "tokens")

    def with_reading(self, posts: DataFrame, tokens: ColumnOrName) -> DataFrame:
        """Add ``reading``, the struct of tokens and lexicon matches used as scoring input."""
        if self.is_inline:
            return posts.withColumn("reading", self._read(tokens))
        joined = self._index.with_known(
            posts.withColumn("reading", as_column(tokens)), "reading"
        )
        reading = F.struct(F.col("reading").alias("tokens"), "known")
        return joined.withColumn("reading", reading).drop("known")

    def with_phrases(self, posts: DataFrame) -> DataFrame:
        """Add the ``phrases`` that contribute to the scores of each post's ``text``."""
        phrases_expr = bind("reading", lambda reading: phrases(reading, self.negators))
        scoring_input = self.with_reading(posts, _tokenize("text"))
        return compute_once(scoring_input, "phrases", phrases_expr).drop("reading")

    def _read(self, tokens: ColumnOrName) -> Column:
        def build_scoring_input(words: Column) -> Column:
            return F.struct(
                words.alias("tokens"), self._index.known_words(words).alias("known")
            )

        return bind(tokens, build_scoring_input)


def with_tokens(posts: DataFrame) -> DataFrame:
    """Add ``tokens``, the cleaned and lowercased words of ``text``."""
    return compute_once(posts, "tokens", _tokenize("text"))


def with_cleaned_text(posts: DataFrame) -> DataFrame:
    """Add ``cleaned_text``, the preprocessed ``text`` that is passed to scorers."""
    return compute_once(posts, "cleaned_text", _clean_text("text"))


def score(
    posts: DataFrame, lexicon: Lexicon, threshold: float = NEUTRAL_THRESHOLD
) -> DataFrame:
    """Score ``text``, adding or overwriting ``polarity``, ``subjectivity`` and ``sentiment``.

    A post with no text or no lexicon matches scores 0 and is labeled Neutral.
    """
    return score_tokens(posts, lexicon, _tokenize("text"), threshold)


def enrich(
    posts: DataFrame, lexicon: Lexicon, threshold: float = NEUTRAL_THRESHOLD
) -> DataFrame:
    """Like ``score``, but also keep the ``cleaned_text`` that was scored."""
    return score_tokens(
        with_cleaned_text(posts), lexicon, split_words("cleaned_text"), threshold
    )


def score_tokens(
    posts: DataFrame,
    lexicon: Lexicon,
    tokens: ColumnOrName,
    threshold: float = NEUTRAL_THRESHOLD,
) -> DataFrame:
    """Like ``score``, but for text that is already tokenized."""
    return score_readings(
        lexicon.with_reading(posts, tokens), lexicon.negators, threshold
    )


def score_readings(
    posts: DataFrame,
    negators: tuple[str, ...] = NEGATORS,
    threshold: float = NEUTRAL_THRESHOLD,
) -> DataFrame:
    """Replace the ``reading`` column with ``polarity``, ``subjectivity`` and ``sentiment``.

    ``reading`` is referenced once, so Spark collapses all steps from text to scores into a single
    expression. The generator then stops predicate pushdown from duplicating that expression.
    """
    return (
        posts.drop(*SCORE_COLUMNS)
        .withColumn("_scores", _build_score_expr(negators))
        .select("*", F.inline(singleton_array("_scores")))
        .withColumn("sentiment", classify_polarity("polarity", threshold))
        .drop("reading", "_scores")
    )
