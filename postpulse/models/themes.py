"""Unsupervised theme discovery in posts, with no keyword list required."""

import logging

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions import aggregates as agg
from postpulse.functions.labels import dominant_sentiment
from postpulse.functions.text import distinct_words
from postpulse.models.features import UNLIMITED_ITERATIONS, partition_for_caching
from postpulse.operators.frames import union_by_name
from postpulse.operators.ordering import top_n_per_group
from postpulse.sources.workspace import cached, checkpoint, materialize

_NUM_FEATURES = 2**15
_CONVERGENCE_TOLERANCE = 0.002
_MERGE_COSINE_THRESHOLD = 0.5
_NO_CLUSTER = -1

_log = logging.getLogger(__name__)


def find_themes(
    posts: DataFrame, themes: int = 16, num_top_words: int = 10, seed: int = 0
) -> DataFrame:
    """Cluster posts by their words and return each theme's top words, post share and sentiment.

    Features are hashed TF-IDF vectors, excluding stop words and numbers. Posts are too short to mix
    themes, so each is assigned exactly one by k-means with cosine distance, run to convergence.
    Clusters with similar centroids are merged, so there may be fewer than ``themes``. Themes are
    numbered by descending size, and theme 0 holds the posts with no content words.
    """
    tokenized = materialize(
        posts.select(_content_words().alias("words"), "polarity", "sentiment")
    )
    assigned = checkpoint(
        tokenized.filter("size(words) = 0").withColumn("cluster", F.lit(_NO_CLUSTER))
    )
    if not (with_words := tokenized.filter("size(words) > 0")).isEmpty():
        assigned = union_by_name(assigned, _cluster_posts(with_words, themes, seed))

    is_theme = F.col("cluster") != _NO_CLUSTER
    rank = F.row_number().over(
        Window.orderBy(is_theme.desc(), F.desc("posts"), "typical_words")
    )
    theme = F.when(is_theme, rank).otherwise(0).alias("theme")
    share = (F.col("posts") / F.sum("posts").over(Window.partitionBy())).alias("share")
    return (
        _rank_theme_words(assigned, num_top_words)
        .join(assigned.groupBy("cluster").agg(*agg.mood()), "cluster", "right")
        .fillna({"typical_words": ""})
        .select(theme, "*", share, dominant_sentiment())
        .drop("cluster")
    )


def _content_words() -> Column:
    default_stop_words = StopWordsRemover.loadDefaultStopWords("english")
    stop_words = sorted({word.replace("'", "") for word in default_stop_words})
    return F.filter(
        distinct_words("text"),
        lambda word: word.rlike(r"\p{L}\p{L}") & ~word.isin(stop_words),
    )


def _cluster_posts(tokenized: DataFrame, themes: int, seed: int) -> DataFrame:
    hasher = HashingTF(
        inputCol="words", outputCol="terms", numFeatures=_NUM_FEATURES, binary=True
    )
    # Add an empty document so a word that appears in every post still gets a nonzero IDF.
    empty_doc = tokenized.sparkSession.range(1, numPartitions=1).select(
        F.array().alias("words")
    )
    idf_corpus = hasher.transform(tokenized.select("words").union(empty_doc))
    idf_model = IDF(inputCol="terms", outputCol="features").fit(idf_corpus)
    estimator = KMeans(k=themes, seed=seed, distanceMeasure="cosine")
    estimator.setMaxIter(UNLIMITED_ITERATIONS).setTol(_CONVERGENCE_TOLERANCE)
    hashed = hasher.transform(partition_for_caching(tokenized))
    with cached(idf_model.transform(hashed).drop("terms")) as vectors:
        model = estimator.fit(vectors)
        _log.info("the themes settled after %d iterations", model.summary.numIter)
        cluster = F.get(
            F.lit(_merge_similar_clusters(np.array(model.clusterCenters()))),
            "prediction",
        )
        clustered = model.transform(vectors).select(
            *tokenized.columns, cluster.alias("cluster")
        )
        return materialize(clustered)


def _merge_similar_clusters(centroids: np.ndarray) -> list[int]:
    """Map unit centroids to themes, merging the most similar pair while it meets the threshold."""
    theme_ids = np.arange(len(centroids))
    while True:
        same_theme = theme_ids[:, None] == theme_ids
        weights = same_theme / same_theme.sum(axis=1, keepdims=True)
        similarity = np.where(
            same_theme, 0, weights @ (centroids @ centroids.T) @ weights.T
        )
        i, j = np.unravel_index(similarity.argmax(), similarity.shape)
        if similarity[i, j] < _MERGE_COSINE_THRESHOLD:
            return theme_ids.tolist()
        theme_ids[same_theme[j]] = theme_ids[i]


def _rank_theme_words(assigned: DataFrame, limit: int) -> DataFrame:
    """Rank words by their post count in a theme times the theme's share of posts with that word."""
    cluster_share = F.col("posts") / F.sum("posts").over(Window.partitionBy("word"))
    word_scores = (
        assigned.select("cluster", F.explode("words").alias("word"))
        .groupBy("cluster", "word")
        .agg(agg.count())
        .withColumn("typicality", F.col("posts") * cluster_share)
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("position", "word"))).word
    return (
        top_n_per_group(word_scores, ["cluster"], [F.desc("typicality"), "word"], limit)
        .groupBy("cluster")
        .agg(F.array_join(sorted_words, ", ").alias("typical_words"))
    )
