"""Nearest-centroid language identification, with several TF-IDF centroids per language."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.characters import TextNormalizer, iter_ngram_hashes
from postpulse.llm.columns import sanitize_text, with_text_columns
from postpulse.llm.training import sample_by_class

UNDETERMINED = "und"

_FEATURE_BITS = 16
_NUM_FEATURES = 2**_FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
_MAX_CENTROIDS = 1024
_MAX_DEVIATIONS = 4
_THRESHOLD_RATIO_RANGE = (0.15, 0.5)


@dataclass(frozen=True)
class LanguageModel:
    """Unit-norm centroids (one per column), their languages, and the rejection thresholds.

    Short texts have low cosine similarity to every centroid, so the threshold depends on the
    text's ``size`` (log2 of its distinct n-gram count) and is interpolated from ``bars``.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    sizes: tuple[float, ...] = (0.0,)
    bars: tuple[float, ...] = (0.0,)

    def classifier(self) -> Callable[[str], tuple[str, float, bool, float]]:
        """Return a function that maps a text to ``(language, score, rejected, size)``."""
        normalizer = TextNormalizer(digits=False)

        def classify(text: str) -> tuple[str, float, bool, float]:
            if not any(map(str.isalpha, text)):
                return UNDETERMINED, 0.0, True, 0.0
            if not self.languages:
                return UNDETERMINED, 0.0, False, 0.0
            features, values = _to_tfidf_vector(normalizer, text, self.idf)
            similarities = values @ self.centroids.take(features, axis=0)
            nearest = similarities.argmax()
            size = float(np.log2(len(features)))
            score = min(round(float(similarities[nearest]), 5), 1.0)
            rejected = bool(score < np.interp(size, self.sizes, self.bars))
            return self.languages[nearest], score, rejected, size

        return classify


def fit_language_model(
    examples: DataFrame,
    centroids: int = 4,
    sample_per_language: int = 1000,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, skipping examples that lack either.

    Features are hashed character n-grams of length 1 to 3. Document frequencies and rejection
    thresholds are computed over all examples. Each language's ``centroids`` come from spherical
    k-means on at most ``sample_per_language`` distinct texts. The model is shipped to every task,
    so more than 1,024 centroids in total (256 MB) raises a ``ValueError``.
    """
    examples = examples.select("lang", "text").filter(
        r"lang IS NOT NULL AND text RLIKE '\\p{L}'"
    )
    idf = _compute_idf(examples)
    keyed = examples.select(
        F.xxhash64("text").alias("key"), F.col("lang").alias("label"), "text"
    )
    sample = sample_by_class(
        keyed, keyed.drop("text"), "key", sample_per_language, seed
    )
    if sample.filter("position = 1").count() * centroids > _MAX_CENTROIDS:
        raise ValueError(f"a model holds at most {_MAX_CENTROIDS} centroids")

    def fit_centroids(group: pa.Table) -> pa.Table:
        normalizer = TextNormalizer(digits=False)
        texts = group.sort_by("position")["text"]
        vectors = [_to_tfidf_vector(normalizer, text.as_py(), idf) for text in texts]
        serialized = [
            centroid.tobytes()
            for centroid in _spherical_k_means(vectors, centroids, seed)
        ]
        return pa.table(
            {"lang": group["label"][: len(serialized)], "centroid": serialized}
        )

    clustered = sample.groupBy("label").applyInArrow(
        fit_centroids, "lang STRING, centroid BINARY"
    )
    rows = sorted(clustered.collect())
    stacked = np.frombuffer(b"".join(row.centroid for row in rows), np.float32)
    matrix = np.ascontiguousarray(stacked.reshape(len(rows), _NUM_FEATURES).T)
    return _calibrate_thresholds(
        LanguageModel(idf, matrix, tuple(row.lang for row in rows)), examples
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred``, its cosine similarity ``score``, and the ``rejected`` flag.

    A text is rejected if it is much further from its nearest centroid than training examples of
    the same size; ``lang_pred`` still holds that centroid's language. A text that is null or has
    no letters is labeled ``und``, scores 0 and is rejected. A model fitted on no examples labels
    all other texts ``und`` too, but does not reject them. Ties go to the first language in code
    point order. Texts are never truncated and rows are scored independently, so duplicate rows
    get identical results. Empty input returns an empty DataFrame.
    """

    def build_classifier() -> Callable[[str], tuple]:
        classify = model.classifier()
        return lambda text: classify(text)[:3]

    schema = "lang_pred STRING, score DOUBLE, rejected BOOLEAN"
    return with_text_columns(docs, "text", schema, build_classifier)


def _count_ngrams(
    normalizer: TextNormalizer, text: str
) -> tuple[np.ndarray, np.ndarray]:
    hashes = np.concatenate(
        [*iter_ngram_hashes(normalizer.codes(text), _MAX_NGRAM_LENGTH)]
    )
    features = np.sort((hashes >> (64 - _FEATURE_BITS)).astype(np.int32))
    run_ends = np.append(
        np.flatnonzero(features[1:] != features[:-1]), len(features) - 1
    )
    return features[run_ends], np.diff(run_ends, prepend=-1)


def _to_tfidf_vector(
    normalizer: TextNormalizer, text: str, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    features, counts = _count_ngrams(normalizer, text)
    values = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return features, values / np.sqrt(values @ values)


def _compute_idf(examples: DataFrame) -> np.ndarray:
    """Compute smoothed IDF from per-task count vectors, whose extra last slot counts documents."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        normalizer = TextNormalizer(digits=False)
        counts = np.zeros(_NUM_FEATURES + 1, np.int64)
        for batch in batches:
            counts[-1] += len(batch)
            for text in batch["text"]:
                counts[_count_ngrams(normalizer, text.as_py())[0]] += 1
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch({"feature": nonzero, "docs": counts[nonzero]})

    texts = examples.select(sanitize_text("text").alias("text"))
    totals = (
        texts.mapInArrow(count_doc_frequencies, "feature BIGINT, docs BIGINT")
        .groupBy("feature")
        .sum("docs")
    )
    counts = np.zeros(_NUM_FEATURES + 1)
    for feature, doc_count in totals.collect():
        counts[feature] = doc_count
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


def _spherical_k_means(
    vectors: list[tuple], max_clusters: int, seed: int
) -> np.ndarray:
    """Fit up to ``max_clusters`` unit-norm centroids to sparse unit vectors, until convergence."""
    features, values = (np.concatenate(arrays) for arrays in zip(*vectors))
    lengths = [len(indices) for indices, _ in vectors]
    row_indices = np.repeat(np.arange(len(vectors)), lengths)
    offsets = np.cumsum([0, *lengths[:-1]])

    def compute_centroid(member_mask: np.ndarray) -> np.ndarray:
        total = np.bincount(features, values * member_mask[row_indices], _NUM_FEATURES)
        return (total / np.linalg.norm(total)).astype(np.float32)

    def compute_similarities(centroids: list[np.ndarray]) -> np.ndarray:
        return np.array(
            [
                np.add.reduceat(centroid[features] * values, offsets)
                for centroid in centroids
            ]
        )

    rng = np.random.default_rng(seed)
    vector_ids = np.arange(len(vectors))
    centroids = [compute_centroid(vector_ids >= 0)]
    for _ in range(min(max_clusters, len(vectors)) - 1):
        distances = np.maximum(
            1 - compute_similarities(centroids).max(axis=0), 1e-9
        ).astype(float)
        sampled_id = rng.choice(vector_ids, p=distances / distances.sum())
        centroids.append(compute_centroid(vector_ids == sampled_id))
    objective = 0.0
    while (similarities := compute_similarities(centroids)).max(
        axis=0
    ).mean() > objective + 1e-4:
        objective, assignments = similarities.max(axis=0).mean(), similarities.argmax(
            axis=0
        )
        centroids = [
            compute_centroid(assignments == cluster)
            for cluster in np.unique(assignments)
        ]
    return np.array(centroids)


def _calibrate_thresholds(model: LanguageModel, examples: DataFrame) -> LanguageModel:
    """Set each size bucket's threshold a fixed number of standard deviations below its mean score.

    The threshold is clamped to the fractions of that mean given by ``_THRESHOLD_RATIO_RANGE``.
    """
    schema = "lang_pred STRING, score DOUBLE, rejected BOOLEAN, size DOUBLE"
    scored = with_text_columns(examples, "text", schema, model.classifier)
    mean, (min_ratio, max_ratio) = F.avg("score"), _THRESHOLD_RATIO_RANGE
    unclamped = mean - _MAX_DEVIATIONS * F.stddev_pop("score")
    threshold = F.round(
        F.greatest(min_ratio * mean, F.least(max_ratio * mean, unclamped)), 4
    )
    by_size = (
        scored.groupBy((F.floor("size") + 1.0).alias("size")).agg(threshold).collect()
    )
    sizes, thresholds = zip((0.0, 0.0), *sorted(by_size))
    return replace(model, sizes=sizes, bars=thresholds)
