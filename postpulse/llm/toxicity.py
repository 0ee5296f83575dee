"""Weakly supervised toxicity scoring: labeling functions label a corpus for a linear classifier."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.expressions import null_to_zero
from postpulse.llm.characters import TextNormalizer
from postpulse.llm.columns import with_text_columns
from postpulse.llm.label_model import LabelModel
from postpulse.llm.tables import save
from postpulse.llm.toxicity_voters import (
    PATTERNS,
    SEED_TERMS,
    VOTERS,
    TermFinder,
    LabelingFunctions,
    match_patterns,
    extract_terms,
)
from postpulse.llm.training import (
    filter_binary_labels,
    sample_by_class,
    fit_logistic,
    sigmoid,
)

_MIN_G_STATISTIC = 16
_MIN_PRECISION = 0.6
_NUMERIC_FEATURES = (
    "one_word",
    "two_words",
    "three_words",
    "log_words",
    "density",
    "log_length",
)
_TERM_PENALTY, _AMOUNT_PENALTY = 1.0, 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over numeric features, patterns and ``terms``, with its label model."""

    terms: tuple[str, ...]
    slopes: np.ndarray
    intercept: float
    label_model: LabelModel


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_per_class: int = 2000,
    max_terms: int = 1000,
    seed: int = 0,
) -> ToxicityModel:
    """Train on ``docs``, of which any number, or none, have a ``label`` of 0 or 1 in ``labels``.

    1. Mine terms associated with label 1 and use them as labeling functions alongside the seed
       lexicons and patterns.
    2. Apply the labeling functions to all documents and fit the label model to the counts of each
       vote pattern. The number of patterns is bounded by the labeling functions. The label model
       maps each pattern to a probability.
    3. Train the classifier on those probabilities, or on the ground-truth label where available.
       It selects its own terms, so it can find abusive words that no labeling function covers.

    Steps 1 and 3 each sample at most ``sample_per_class`` documents per class and mine at most
    ``max_terms`` terms. Labels other than 0 and 1 are ignored; if an ID has both, 1 is used.
    """
    labels = (
        filter_binary_labels(labels)
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    gold_labels = labels.withColumn("belief", F.col("label").cast("double"))
    mined_terms = _mine_toxic_terms(
        sample_by_class(docs, gold_labels, "doc_id", sample_per_class, seed), max_terms
    )

    def build_labeler() -> Callable[[str], tuple[int]]:
        normalizer = TextNormalizer()
        labeling_functions = LabelingFunctions(mined_terms)
        return lambda text: (labeling_functions(normalizer.text(text)),)

    keyed = docs.select("doc_id", F.xxhash64("text").alias("key"), "text")
    doc_votes = with_text_columns(keyed, "text", "votes BIGINT", build_labeler).drop(
        "text"
    )
    doc_votes = save(
        doc_votes.join(labels, "doc_id", "left").select("key", "votes", "label")
    )
    label_model, weak_labels = _infer_weak_labels(doc_votes)

    sample = sample_by_class(keyed, weak_labels, "key", sample_per_class, seed)
    terms = tuple(sorted({*SEED_TERMS, *_mine_toxic_terms(sample, max_terms)}))
    return ToxicityModel(terms, *_fit_classifier(sample, terms), label_model)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``, the probability that a ``text`` is toxic.

    Null text is treated as empty and scores the same as text with no toxic matches. A model
    trained on no documents scores everything 0.5. Texts are never truncated. Rows are scored
    independently without a shuffle, so duplicates get equal scores and empty input gives empty
    output.
    """

    def build_scorer() -> Callable[[str], tuple[float]]:
        featurize = _build_featurizer(model.terms)

        def score(text: str) -> tuple[float]:
            indices, values = featurize(text)
            return (sigmoid(model.slopes[indices] @ values + model.intercept),)

        return score

    return with_text_columns(docs, "text", "score DOUBLE", build_scorer)


def _mine_toxic_terms(sample: DataFrame, max_terms: int) -> list[str]:
    """Return the terms most associated with high ``belief`` by G-test, with a minimum precision."""

    def build_term_extractor() -> Callable[[str], tuple[list[str]]]:
        normalizer = TextNormalizer()
        return lambda text: (extract_terms(normalizer.text(text)),)

    soft_label = F.col("belief")
    weight = F.col("weight")
    class_counts = [
        null_to_zero(F.sum(soft_label)).alias("toxic"),
        null_to_zero(F.sum(1 - soft_label)).alias("clean"),
    ]
    total_toxic, total_clean = sample.agg(*class_counts).first()
    if not total_toxic or not total_clean:
        return []
    toxic, clean = F.col("toxic"), F.col("clean")
    rate = (toxic + clean) / (total_toxic + total_clean)
    log_likelihood_ratio = _g_test_term(toxic, total_toxic * rate) + _g_test_term(
        clean, total_clean * rate
    )
    g_statistic = F.round(2 * log_likelihood_ratio, 6)
    term_stats = (
        with_text_columns(sample, "text", "terms ARRAY<STRING>", build_term_extractor)
        .select(F.explode("terms").alias("term"), soft_label, weight)
        .groupBy("term")
        .agg(
            *class_counts,
            (F.sum(soft_label * weight) / F.sum(weight)).alias("precision")
        )
        .filter(
            (F.round("precision", 6) >= _MIN_PRECISION)
            & (g_statistic >= _MIN_G_STATISTIC)
        )
        .filter(toxic / total_toxic > clean / total_clean)
    )
    return [
        row.term
        for row in term_stats.orderBy(-g_statistic, "term").limit(max_terms).collect()
    ]


def _g_test_term(observed: Column, expected: Column) -> Column:
    return null_to_zero(observed * F.log(observed / expected))


def _infer_weak_labels(doc_votes: DataFrame) -> tuple[LabelModel, DataFrame]:
    """Return the label model and each ``key`` with its soft label ``belief`` and hard ``label``."""
    pattern_counts = (
        doc_votes.groupBy("votes", F.coalesce("label", F.lit(-1))).count().collect()
    )
    patterns, gold_labels, counts = (
        np.array(sorted(pattern_counts), np.int64).reshape(-1, 3).T
    )
    votes = patterns[:, None] >> np.arange(len(VOTERS)) & 1
    model = LabelModel.fit(
        votes, counts, np.where(gold_labels < 0, np.nan, gold_labels)
    )

    patterns, first_indices = np.unique(patterns, return_index=True)
    posteriors = pa.table(
        {"votes": patterns, "belief": model.posterior(votes[first_indices]).round(6)}
    )
    posteriors_df = doc_votes.sparkSession.createDataFrame(posteriors)
    soft_label = F.coalesce("label", "belief")
    hard_label = (soft_label >= 0.5).cast("int").alias("label")
    weak_labels = doc_votes.join(F.broadcast(posteriors_df), "votes").select(
        "key", hard_label, soft_label.alias("belief")
    )
    return model, weak_labels


def _build_featurizer(
    terms: tuple[str, ...],
) -> Callable[[str], tuple[list[int], list[float]]]:
    """Build a function that maps a text to sparse feature indices and values."""
    normalizer = TextNormalizer()
    find_terms = TermFinder(terms)
    pattern_indices = {
        name: i for i, name in enumerate(PATTERNS, len(_NUMERIC_FEATURES))
    }
    term_indices = {
        term: i for i, term in enumerate(terms, len(_NUMERIC_FEATURES) + len(PATTERNS))
    }

    def featurize(text: str) -> tuple[list[int], list[float]]:
        normalized_text = normalizer.text(text)
        matches = find_terms(normalized_text)
        patterns = match_patterns(normalized_text)
        length = normalized_text.count(" ")
        num_matches = len(matches) + len(patterns)
        # Length discounts matches in long texts, but is not a signal on its own.
        scaled = [
            np.log1p(num_matches),
            np.sqrt(num_matches / length),
            np.log(length) * (num_matches > 0),
        ]
        numeric_values = [
            *(float(num_matches >= threshold) for threshold in (1, 2, 3)),
            *scaled,
        ]
        active_indices = {
            *map(pattern_indices.get, patterns),
            *map(term_indices.get, matches.values()),
        }
        return [
            *range(len(numeric_values)),
            *sorted(active_indices),
        ], numeric_values + [1.0] * len(active_indices)

    return featurize


def _fit_classifier(
    sample: DataFrame, terms: tuple[str, ...]
) -> tuple[np.ndarray, float]:
    feature_schema = "places ARRAY<INT>, amounts ARRAY<DOUBLE>"
    featurized = with_text_columns(
        sample, "text", feature_schema, partial(_build_featurizer, terms)
    )
    rows = sorted(featurized.select("belief", "weight", "places", "amounts").collect())
    penalty = np.full(
        len(_NUMERIC_FEATURES) + len(PATTERNS) + len(terms), _TERM_PENALTY
    )
    penalty[: len(_NUMERIC_FEATURES)] = _AMOUNT_PENALTY
    features = np.zeros((len(rows), len(penalty)))
    for feature_vector, row in zip(features, rows):
        feature_vector[row.places] = row.amounts
    soft_labels, weights = np.array([row[:2] for row in rows]).reshape(-1, 2).T
    return fit_logistic(features, soft_labels, weights, penalty)
