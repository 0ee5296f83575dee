"""A sentiment classifier trained on hand-labeled posts, as an alternative to the lexicon.

Uses naive Bayes, which trains in a single pass regardless of the size of the data.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.labels import LABELS, NEUTRAL, all_labels
from postpulse.models.features import FEATURES_COLUMN, TERMS_COLUMN, build_text_stages
from postpulse.operators.frames import coalesce_by_cores
from postpulse.sources.versions import VersionStore

_SMOOTHING = 0.5


def train_classifier(judged_posts: DataFrame, path: str) -> None:
    """Train a model to predict ``hand_label`` from ``text`` and save it with its preprocessing."""
    label = F.array_position(all_labels(), F.col("hand_label")) - 1
    # Add one empty example per label so the model has all three classes even if the data does not.
    priors = judged_posts.sparkSession.range(len(LABELS), numPartitions=1).select(
        F.lit(""), "id"
    )
    examples = judged_posts.select("text", label.alias("label")).union(priors)
    stages = build_text_stages()
    estimator = NaiveBayes(
        featuresCol=FEATURES_COLUMN,
        smoothing=_SMOOTHING,
        probabilityCol="_chances",
        predictionCol="",
        rawPredictionCol="",
    )
    model = estimator.fit(PipelineModel(stages).transform(coalesce_by_cores(examples)))
    PipelineModel([*stages, model]).save(path)


def load_classifier(path: str) -> PipelineModel:
    """Load a saved classifier, using the latest version if ``path`` is a versioned directory."""
    return PipelineModel.load(VersionStore(SparkSession.active(), path).newest_path())


def predict_labels(posts: DataFrame, classifier: PipelineModel) -> DataFrame:
    """Add the ``predicted`` label and its ``confidence``. Posts with no terms are Neutral."""
    scored = classifier.transform(posts).withColumn(
        "_chances", vector_to_array("_chances")
    )
    argmax = F.array_position("_chances", F.array_max("_chances")).cast("int") - 1
    label_index = F.when(F.size(TERMS_COLUMN) == 0, LABELS.index(NEUTRAL)).otherwise(
        argmax
    )
    return scored.select(
        *posts.columns,
        F.get(all_labels(), label_index).alias("predicted"),
        F.get("_chances", label_index).alias("confidence"),
    )
