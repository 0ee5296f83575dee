"""Shared classifier training utilities: bounded stratified sampling and logistic regression."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.columns import sanitize_text
from postpulse.llm.tables import save
from postpulse.operators.joins import lookup_join
from postpulse.operators.ordering import top_n_per_group

_OVERSAMPLE_MARGIN = 50
_CONVERGENCE_TOLERANCE = 1e-10


def sample_by_class(
    docs: DataFrame, labels: DataFrame, key_col: str, max_per_class: int, seed: int = 0
) -> DataFrame:
    """Sample at most ``max_per_class`` rows of ``labels`` per ``label`` and join their ``text``.

    Adds each row's ``position`` in its class and a ``weight`` that restores the class proportions.
    Sampling uses only the labels and prefilters them before ranking, so no large class is fully
    sorted and only the sampled texts are shuffled. Null keys, null labels and duplicate rows are
    dropped.
    """
    labels = save(labels.dropna(subset=[key_col, "label"]).distinct())
    class_counts = save(labels.groupBy("label").agg(F.count("*").alias("population")))
    random_value = F.xxhash64(F.lit(seed), key_col) / 2.0**64 + 0.5
    candidates = lookup_join(labels, class_counts, ["label"]).filter(
        random_value * F.col("population") <= 2 * max_per_class + _OVERSAMPLE_MARGIN
    )
    sampled = (
        top_n_per_group(candidates, ["label"], [random_value, key_col], max_per_class)
        .withColumn(
            "weight", F.greatest(F.col("population") / max_per_class, F.lit(1.0))
        )
        .drop("population")
    )
    texts = docs.select(key_col, "text").join(F.broadcast(sampled), key_col)
    return save(
        texts.groupBy(sampled.columns).agg(F.min(sanitize_text("text")).alias("text"))
    )


def filter_binary_labels(labels: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and ``label`` of rows labelled 0 or 1."""
    return labels.select("doc_id", F.col("label").cast("int")).filter("label IN (0, 1)")


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray | float:
    """Convert log odds to a probability without overflowing on extreme values."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    penalty: float | np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit a ridge logistic regression on targets in [0, 1]; return its coefficients and intercept.

    Uses Newton's method with step halving until the loss converges. A small penalty on the
    intercept keeps it finite when there is only one class, and makes it 0 for empty input.
    """
    design = np.column_stack([features, np.ones(len(features))])
    l2_penalty = np.append(np.broadcast_to(penalty, features.shape[1]), 1e-3)
    weights = weights / weights.mean() if len(weights) else weights

    def loss(params: np.ndarray) -> float:
        log_odds = design @ params
        return (
            weights @ (np.logaddexp(0, log_odds) - targets * log_odds)
            + l2_penalty @ params**2 / 2
        )

    coefs = np.zeros(design.shape[1])
    while True:
        probs = sigmoid(design @ coefs)
        gradient = design.T @ (weights * (probs - targets)) + l2_penalty * coefs
        hessian = (design.T * (weights * probs * (1 - probs))) @ design + np.diag(
            l2_penalty
        )
        step = np.linalg.solve(hessian, gradient)
        prev_loss = loss(coefs)
        while loss(coefs - step) > prev_loss:
            step /= 2
        coefs -= step
        if prev_loss - loss(coefs) <= _CONVERGENCE_TOLERANCE * (1 + prev_loss):
            return coefs[:-1], float(coefs[-1])
