"""Jobs for text cleaning, sentiment scoring and lexicon maintenance."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators.lexicon_edits import rejected_edits, revise_lexicon
from postpulse.operators.outside_scorer import Scorer, score_with
from postpulse.operators.scoring import Lexicon, score, with_cleaned_text
from postpulse.plans.inputs import Inputs
from postpulse.reports import evaluation, words
from postpulse.schemas import SCORE_COLUMNS
from postpulse.sources.english import english_lexicon, strongest_word_scorer
from postpulse.sources.versions import store_and_read
from postpulse.sources.workspace import new_scratch_path


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip links, mentions, hash signs, repost markers and symbols from each search result."""
    search_results = Inputs(spark, data_dir).texts("search_results")
    return with_cleaned_text(search_results).select(
        "post_id", "fetched_at", "cleaned_text"
    )


def score_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the polarity, subjectivity and sentiment label of each search result."""
    inputs = Inputs(spark, data_dir)
    scored = score(inputs.texts("search_results"), inputs.lexicon())
    return scored.select("post_id", "fetched_at", *SCORE_COLUMNS)


def score_with_default_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score labeled posts with the built-in English lexicon, keeping hand labels for comparison."""
    scored = score(
        Inputs(spark, data_dir).texts("labeled_posts"), english_lexicon(spark)
    )
    return scored.select("post_id", "lang", "hand_label", *SCORE_COLUMNS)


def score_with_outside_scorer(
    spark: SparkSession, data_dir: str, load_scorer: Callable[[], Scorer] | None = None
) -> DataFrame:
    """Score each search result with a Python function, falling back to 0 and Neutral on failure."""
    default_scorer = strongest_word_scorer()
    search_results = Inputs(spark, data_dir).texts("search_results")
    texts = search_results.select("post_id", "fetched_at", "text")
    return score_with(texts, load_scorer or (lambda: default_scorer)).drop("text")


def apply_lexicon_edits(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Write the revised lexicon and the rejected edits, and return the lexicon."""
    inputs = Inputs(spark, data_dir)
    folder = folder or new_scratch_path(spark, "lexicon")
    edits = inputs.table("lexicon_edits")
    store_and_read(rejected_edits(edits), f"{folder}/rejected_edits.parquet")
    revised = revise_lexicon(inputs.table("lexicon"), edits)
    return store_and_read(revised, f"{folder}/lexicon.parquet")


def rescore_with_revised_lexicon(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Rescore posts with the revised lexicon, store the scores, and count label transitions."""
    inputs = Inputs(spark, data_dir)
    revised = Lexicon(
        revise_lexicon(inputs.table("lexicon"), inputs.table("lexicon_edits"))
    )
    rescored = evaluation.rescore(
        inputs.fetched_posts("text"), inputs.lexicon(), revised
    )
    return evaluation.count_label_transitions(
        store_and_read(rescored, folder or new_scratch_path(spark, "rescored"))
    )


def compare_with_retired_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between lexicon scores and archived scores per language."""
    inputs = Inputs(spark, data_dir)
    return evaluation.compare_with_stored_scores(
        inputs.archived_posts(), inputs.lexicon()
    )


def evaluate_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix against hand labels, with recall, precision and F1 per label."""
    return evaluation.confusion_matrix(_score_labeled_posts(Inputs(spark, data_dir)))


def tune_label_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate neutral thresholds from 0 to 0.5 against hand labels and flag the most accurate."""
    return evaluation.sweep_thresholds(_score_labeled_posts(Inputs(spark, data_dir)))


def _score_labeled_posts(inputs: Inputs) -> DataFrame:
    return score(
        evaluation.filter_valid_labels(inputs.texts("labeled_posts")), inputs.lexicon()
    )


def sentiment_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lexicon word's frequency and positive and negative polarity contributions."""
    inputs = Inputs(spark, data_dir)
    return words.compute_word_contributions(
        inputs.fetched_posts("text"), inputs.lexicon()
    )


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per language that are Neutral only because no word matches the lexicon."""
    inputs = Inputs(spark, data_dir)
    return words.coverage_by_language(
        inputs.fetched_posts("text", "lang"), inputs.lexicon()
    )


def distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most distinctive words per label, excluding lexicon words."""
    inputs = Inputs(spark, data_dir)
    return words.find_distinctive_words(
        inputs.archived_posts(), inputs.table("lexicon")
    )


def grow_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest polarities for out-of-vocabulary words based on word co-occurrence."""
    inputs = Inputs(spark, data_dir)
    return words.suggest_polarities(inputs.fetched_posts("text"), inputs.lexicon())
