"""Cluster authors by their mean scores into segments such as fans, critics and reporters."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions import aggregates as agg
from postpulse.sources.workspace import checkpoint_and_aggregate

_MAX_INITIALIZATIONS = 5
_TARGET_UNEXPLAINED_VARIANCE = 0.35


@dataclass(frozen=True)
class _ClusteringResult:
    """A model, its non-empty clusters by ascending polarity, and within-cluster sum of squares."""

    model: KMeansModel
    clusters: list[int]
    unexplained: float


def author_segments(posts: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each author's mean scores and ``segment``, numbered by ascending mean polarity.

    K-means can converge to a poor local optimum, so it is retried with a new seed, up to a few
    times, if a segment is empty or the segments explain too little of the variance.
    """
    scored = posts.dropna(subset=["author_id", "polarity", "subjectivity"])
    profiles = scored.groupBy("author_id").agg(agg.count(), *agg.mean_scores())
    authors, metrics = checkpoint_and_aggregate(profiles, _sum_squared_distances())
    if not metrics["spread"]:
        return authors.withColumn("segment", F.lit(1))

    features = array_to_vector(F.array("avg_polarity", "avg_subjectivity"))
    points = authors.withColumn("point", features)
    target_cost = _TARGET_UNEXPLAINED_VARIANCE * metrics["spread"]
    trials: list[_ClusteringResult] = []
    for seed in range(_MAX_INITIALIZATIONS):
        trial = _fit_kmeans(points, num_segments, seed)
        trials.append(trial)
        if len(trial.clusters) == num_segments and trial.unexplained <= target_cost:
            break

    best = max(trials, key=lambda trial: (len(trial.clusters), -trial.unexplained))
    segment = F.array_position(F.lit(best.clusters), F.col("prediction")).cast("int")
    return best.model.transform(points).select(
        *authors.columns, segment.alias("segment")
    )


def _sum_squared_distances() -> Column:
    """Return an aggregate that sums the squared distances from authors to their centroid."""
    variance = F.var_pop("avg_polarity") + F.var_pop("avg_subjectivity")
    return (F.count("*") * variance).alias("spread")


def _fit_kmeans(points: DataFrame, num_segments: int, seed: int) -> _ClusteringResult:
    model = KMeans(k=num_segments, seed=seed, featuresCol="point", tol=1e-3).fit(points)
    by_cluster = model.transform(points).groupBy("prediction")
    stats = by_cluster.agg(
        F.avg("avg_polarity").alias("mood"), _sum_squared_distances()
    ).collect()
    sorted_clusters = [
        row.prediction for row in sorted(stats, key=lambda row: row.mood)
    ]
    return _ClusteringResult(model, sorted_clusters, sum(row.spread for row in stats))
