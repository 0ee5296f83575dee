"""Rules for scoring a post's polarity and subjectivity from its tokens and lexicon matches.

* Each lexicon word is the head of a phrase, unless it is a modifier (intensity other than 1)
  directly before another lexicon word. Such a modifier scales the following head: "very good".
* A negator before the phrase flips and halves its polarity, even with one single-character token
  in between: "not good", "not a very good".
* A post's scores are the means of its phrase scores.

The rules belong to the family described by Taboada et al., "Lexicon-Based Methods for Sentiment
Analysis" (Computational Linguistics, 2011).

The input is an *annotated post*: a struct of ``tokens`` and ``known``, an array of lexicon matches,
each with its position (``at``), ``word`` and weights (``entry``). Most tokens are not in the
lexicon, and the rules iterate only over the matches.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from postpulse.functions.expressions import bind, clamp

NEGATORS = ("no", "not", "never")
NEGATION_FACTOR = -0.5
SCORE_DECIMALS = 6


def phrases(annotated_post: Column, negators: Sequence[str] = NEGATORS) -> Column:
    """Extract a post's phrases, each with ``word``, ``modified``, ``negated`` and both scores."""

    def build_phrase(head: Column) -> Column:
        negated = _is_negated(head, annotated_post.tokens, negators)
        return F.struct(
            F.get(annotated_post.tokens, head.at).alias("word"),
            (head.scale != 1).alias("modified"),
            F.coalesce(negated, F.lit(False)).alias("negated"),
            _phrase_polarity(head, negated).alias("polarity"),
            _phrase_subjectivity(head).alias("subjectivity"),
        )

    return F.transform(_find_phrase_heads(annotated_post.known), build_phrase)


def mean_scores(annotated_post: Column, negators: Sequence[str] = NEGATORS) -> Column:
    """Return a struct of mean ``polarity`` and ``subjectivity``, both 0 if there are no phrases.

    The means are rounded so that floating-point error cannot push a post across a label threshold.
    """

    def score_polarity(head: Column) -> Column:
        return _phrase_polarity(
            head, _is_negated(head, annotated_post.tokens, negators)
        )

    def compute_means(heads: Column) -> Column:
        scorers = {"polarity": score_polarity, "subjectivity": _phrase_subjectivity}
        return F.struct(
            *(
                _mean_phrase_score(heads, scorer).alias(name)
                for name, scorer in scorers.items()
            )
        )

    return bind(_find_phrase_heads(annotated_post.known), compute_means)


def _find_phrase_heads(lexicon_matches: Column) -> Column:
    """Return the matches that are phrase heads, each with the ``scale`` set by its modifier."""

    def to_head(word: Column, index: Column) -> Column:
        prev_word = F.get(lexicon_matches, index - 1)
        next_word = F.get(lexicon_matches, index + 1)
        is_head = (word.entry.intensity == 1) | ~F.equal_null(next_word.at, word.at + 1)
        scale = F.when(
            prev_word.at == word.at - 1, prev_word.entry.intensity
        ).otherwise(1.0)
        head = F.struct(
            word.at.alias("at"), word.entry.alias("entry"), scale.alias("scale")
        )
        return F.when(is_head, head)

    return F.filter(F.transform(lexicon_matches, to_head), F.isnotnull)


def _is_negated(head: Column, tokens: Column, negators: Sequence[str]) -> Column:
    prev_index = head.at - F.when(head.scale == 1, 1).otherwise(2)
    prev_token = F.get(tokens, prev_index)
    second_prev_token = F.get(tokens, prev_index - 1)
    return prev_token.isin(*negators) | (
        second_prev_token.isin(*negators) & (F.length(prev_token) == 1)
    )


def _phrase_polarity(head: Column, negated: Column) -> Column:
    negation_factor = F.when(negated, NEGATION_FACTOR).otherwise(1.0)
    return clamp(head.entry.polarity * head.scale, -1.0, 1.0) * negation_factor


def _phrase_subjectivity(head: Column) -> Column:
    return clamp(head.entry.subjectivity * head.scale, 0.0, 1.0)


def _mean_phrase_score(heads: Column, scorer: Callable[[Column], Column]) -> Column:
    total = F.aggregate(heads, F.lit(0.0), lambda acc, head: acc + scorer(head))
    return F.when(
        F.size(heads) > 0, F.round(total / F.size(heads), SCORE_DECIMALS)
    ).otherwise(0.0)
