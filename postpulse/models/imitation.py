"""A regression model that approximates another scorer's polarity from text alone."""

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.expressions import clamp
from postpulse.models.features import (
    FEATURES_COLUMN,
    UNLIMITED_ITERATIONS,
    partition_for_caching,
    build_text_stages,
)
from postpulse.sources.workspace import cached

# L2 regularization shrinks a term's weight about as much as this many zero-polarity posts would.
_PRIOR_POSTS = 2.0


def train_polarity_regressor(
    scored_posts: DataFrame, tolerance: float = 0.01
) -> PipelineModel:
    """Fit a ridge regression of ``polarity`` on ``text`` and return it with its preprocessing.

    The optimizer runs until it converges to the relative ``tolerance``, with no iteration limit.
    """
    stages = build_text_stages()
    # Empty text scores 0 under any scorer; adding it ensures the training set is never empty.
    prior = scored_posts.sparkSession.range(1, numPartitions=1).select(
        F.lit(""), F.lit(0.0)
    )
    examples = partition_for_caching(
        scored_posts.select("text", "polarity").union(prior)
    )
    with cached(
        PipelineModel(stages).transform(examples).select(FEATURES_COLUMN, "polarity")
    ) as vectors:
        estimator = LinearRegression(
            featuresCol=FEATURES_COLUMN,
            labelCol="polarity",
            predictionCol="_estimate",
            regParam=_PRIOR_POSTS / vectors.count(),
            standardization=False,
            solver="l-bfgs",
            maxIter=UNLIMITED_ITERATIONS,
            tol=tolerance,
        )
        return PipelineModel([*stages, estimator.fit(vectors)])


def predict_polarity(posts: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``predicted_polarity``, clamped to [-1, 1]."""
    prediction = clamp("_estimate", -1.0, 1.0).alias("predicted_polarity")
    return model.transform(posts).select(*posts.columns, prediction)
