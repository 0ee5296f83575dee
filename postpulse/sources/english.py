"""The built-in English lexicon, used for scoring when no other lexicon is supplied."""

import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from postpulse import schemas
from postpulse.operators.scoring import Lexicon
from postpulse.sources import english_words

# Inflection rules as (suffix pattern, replacement) pairs. The first matching rule applies.
_PLURAL_RULES = (("(?<![aeiou])y", "ies"), ("(s|x|ch|sh|ro)", r"\1es"), ("", "s"))
_PAST_RULES = (("(?<![aeiou])y", "ied"), ("e?", "ed"))
_PARTICIPLE_RULES = (("ee", "eeing"), ("e?", "ing"))
_ADVERB_RULES = (
    ("(?<![aeiou])le", "ly"),
    ("y", "ily"),
    ("ic", "ically"),
    ("ll", "lly"),
    ("", "ly"),
)
_COMPARATIVE_RULES = (("y", "ier"), ("e?", "er"))
_SUPERLATIVE_RULES = (("y", "iest"), ("e?", "est"))

_MAX_GRADABLE_WORD_LENGTH = 6
_MODIFIER_WEIGHTS = (0.0, 0.3)


def _inflect(word: str, rules: tuple[tuple[str, str], ...]) -> str:
    forms = (
        re.subn(f"{suffix}$", replacement, word, count=1)
        for suffix, replacement in rules
    )
    return next(form for form, matched in forms if matched)


def _build_entries() -> dict[str, tuple[float, float, float]]:
    """Map each word form to its weights. Explicit entries take precedence over derived forms."""
    explicit, derived = {}, {}
    for words_by_weights, inflections in (
        (english_words.NOUNS, (_PLURAL_RULES,)),
        (english_words.VERBS, (_PLURAL_RULES, _PAST_RULES, _PARTICIPLE_RULES)),
        (
            english_words.ADJECTIVES,
            (_ADVERB_RULES, _COMPARATIVE_RULES, _SUPERLATIVE_RULES),
        ),
    ):
        for weights, words in words_by_weights.items():
            for word in words.split():
                explicit[word] = (*weights, 1.0)
                is_gradable = len(word) <= _MAX_GRADABLE_WORD_LENGTH
                for rules in inflections:
                    if is_gradable or rules not in (
                        _COMPARATIVE_RULES,
                        _SUPERLATIVE_RULES,
                    ):
                        derived[_inflect(word, rules)] = explicit[word]
    for intensity, words in english_words.MODIFIERS.items():
        explicit |= dict.fromkeys(words.split(), (*_MODIFIER_WEIGHTS, intensity))
    for word in english_words.NEUTRAL_FORMS.split():
        del derived[word]
    return derived | explicit


def english_table(spark: SparkSession) -> DataFrame:
    """Return the built-in lexicon as a DataFrame, for example to extend or edit it."""
    rows = [(word, *weights) for word, weights in _build_entries().items()]
    columns = dict(zip(schemas.column_names(schemas.LEXICON), zip(*rows)))
    return spark.createDataFrame(pa.table(columns))


def english_lexicon(spark: SparkSession) -> Lexicon:
    """Return the built-in ``Lexicon``, whose negators include contractions such as "don't"."""
    return Lexicon(english_table(spark), english_words.NEGATIONS.split())


def strongest_word_scorer() -> Callable[[str], tuple[float, float]]:
    """Return an example external scorer that uses the word with the highest absolute polarity.

    Scores come from the built-in lexicon. Like many real scorers, it raises on text with no words.
    """
    weights = {word: entry[:2] for word, entry in _build_entries().items()}

    def score_text(text: str) -> tuple[float, float]:
        scores = (weights.get(word, (0.0, 0.0)) for word in text.lower().split())
        return max(scores, key=lambda score: abs(score[0]))

    return score_text
