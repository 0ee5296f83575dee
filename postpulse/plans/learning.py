"""Machine learning jobs: classifiers, word weights, forecasts, author segments and themes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.models.classifier import (
    load_classifier,
    predict_labels,
    train_classifier,
)
from postpulse.models.forecast import forecast_last_day
from postpulse.models.imitation import predict_polarity, train_polarity_regressor
from postpulse.models.segments import author_segments
from postpulse.models.themes import find_themes
from postpulse.models.word_weights import (
    extend_lexicon,
    learn_weights,
    build_learned_lexicon,
)
from postpulse.operators.scoring import Lexicon
from postpulse.plans.inputs import Inputs
from postpulse.reports.evaluation import compare_accuracy, filter_valid_labels, rescore
from postpulse.sources.files import Folder
from postpulse.sources.triggers import AVAILABLE_NOW
from postpulse.sources.versions import VersionStore, store_and_read
from postpulse.sources.workspace import materialize, new_scratch_path
from postpulse.streaming.intake import read_posts, make_scoring_transform
from postpulse.streaming.labeling import ModelLabels


def _split_labeled_posts(inputs: Inputs) -> DataFrame:
    """Return the hand-labeled posts, with about 20% flagged as the ``held_out`` test set."""
    return filter_valid_labels(inputs.texts("labeled_posts")).withColumn(
        "held_out", F.col("post_id") % 5 == 0
    )


def train_sentiment_classifier(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Train, save and reload a classifier, then predict on both training and held-out posts."""
    posts = _split_labeled_posts(Inputs(spark, data_dir))
    folder = folder or new_scratch_path(spark, "model")
    model_path = VersionStore(spark, folder).add(
        partial(train_classifier, posts.filter("NOT held_out"))
    )
    predictions = predict_labels(posts, load_classifier(model_path))
    return predictions.select(
        "post_id", "held_out", "hand_label", "predicted", "confidence"
    )


def stream_model_labels(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Label the message stream with the lexicon and a classifier. Reruns reuse the saved model."""
    inputs = Inputs(spark, data_dir)
    folder = folder or new_scratch_path(spark, "model-labels")
    if not Folder(spark, folder).exists("model"):
        train_classifier(
            filter_valid_labels(inputs.texts("labeled_posts")), f"{folder}/model"
        )
    job = ModelLabels(spark, folder, f"{folder}/model")
    job.follow(
        read_posts(spark, inputs.topic(), folder),
        AVAILABLE_NOW,
        make_scoring_transform(inputs.lexicon()),
    )
    return job.read()


def learn_word_polarity(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Learn word polarities from hand labels and return them alongside the lexicon's values.

    Writes all weights to ``weights.parquet`` and a scoring lexicon to ``lexicon.parquet``.
    """
    inputs = Inputs(spark, data_dir)
    folder = folder or new_scratch_path(spark, "word-weights")
    weights = learn_weights(filter_valid_labels(inputs.texts("labeled_posts")))
    stored_weights = store_and_read(weights, f"{folder}/weights.parquet")
    store_and_read(build_learned_lexicon(stored_weights), f"{folder}/lexicon.parquet")
    return stored_weights.join(inputs.table("lexicon"), "word", "left").selectExpr(
        "word", "posts", "polarity AS lexicon_polarity", "learned_polarity"
    )


def evaluate_extended_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare held-out accuracy before and after adding learned slang to the lexicon."""
    inputs = Inputs(spark, data_dir)
    posts = _split_labeled_posts(inputs)
    extended = extend_lexicon(
        inputs.table("lexicon"), learn_weights(posts.filter("NOT held_out"))
    )
    return compare_accuracy(
        rescore(posts.filter("held_out"), inputs.lexicon(), Lexicon(extended))
    )


def imitate_retired_scorer(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Train and save a surrogate model for the retired scorer, then apply it to archived posts."""
    valid_posts = (
        Inputs(spark, data_dir)
        .archived_posts()
        .dropna(subset=["id", "text", "polarity"])
    )
    held_out = F.right("id", F.lit(1)).isin("0", "5").alias("held_out")
    posts = materialize(valid_posts.select("id", held_out, "polarity", "text"))
    model = train_polarity_regressor(posts.filter("NOT held_out"))
    VersionStore(spark, folder or new_scratch_path(spark, "model")).add(model.save)
    return predict_polarity(posts, model).drop("text")


def forecast_hourly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the archive's last day from earlier days and return predictions with actuals."""
    return forecast_last_day(Inputs(spark, data_dir).archive())


def segment_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group authors into five segments by polarity and subjectivity."""
    return author_segments(Inputs(spark, data_dir).archived_posts())


def discover_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the themes in the archive with their representative words and sentiment."""
    return find_themes(Inputs(spark, data_dir).archived_posts())
