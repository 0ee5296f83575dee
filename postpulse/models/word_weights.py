"""Word polarities, including slang, learned from hand-labeled posts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions import aggregates as agg
from postpulse.functions.labels import COUNT_COLUMNS
from postpulse.reports.words import count_words_by_label

# Smoothing: this pseudo-count of neutral posts per word shrinks rare words' polarity toward 0.
_PRIOR_POSTS = 2.0


def learn_weights(labeled_posts: DataFrame, min_posts: int = 5) -> DataFrame:
    """Compute each word's ``learned_polarity``: its posts' mean label, encoded as +1, 0 and -1.

    Posts are weighted to balance the three classes. Otherwise a mostly negative dataset would
    give every common word a negative polarity.
    """
    examples = labeled_posts.select("text", F.col("hand_label").alias("sentiment"))
    totals = examples.agg(agg.count(), *agg.label_counts()).first()
    balanced_count = totals.posts / len(COUNT_COLUMNS)
    positive, neutral, negative = (
        F.col(name) * (balanced_count / max(totals[name], 1)) for name in COUNT_COLUMNS
    )
    mean_label = (positive - negative) / (positive + neutral + negative + _PRIOR_POSTS)
    word_counts = count_words_by_label(examples).filter(F.col("posts") >= min_posts)
    return word_counts.select("word", "posts", mean_label.alias("learned_polarity"))


def build_learned_lexicon(weights: DataFrame, min_strength: float = 0.3) -> DataFrame:
    """Build a lexicon from learned weights, dropping near-neutral words that dilute scores."""
    strength = F.abs("learned_polarity")
    return weights.filter(strength >= min_strength).select(
        "word",
        F.col("learned_polarity").alias("polarity"),
        strength.alias("subjectivity"),
        F.lit(1.0).alias("intensity"),
    )


def extend_lexicon(
    lexicon: DataFrame, weights: DataFrame, min_strength: float = 0.5
) -> DataFrame:
    """Extend a lexicon with strongly polar learned words that it does not already contain."""
    additions = build_learned_lexicon(weights, min_strength)
    return lexicon.select(additions.columns).union(
        additions.join(lexicon, "word", "left_anti")
    )
