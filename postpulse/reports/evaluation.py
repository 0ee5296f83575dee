"""Evaluation of sentiment scores against hand labels, another scorer or another lexicon."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions import aggregates as agg
from postpulse.functions.labels import LABELS, NEUTRAL, classify_polarity
from postpulse.functions.text import normalize_language_code
from postpulse.operators.frames import union_by_name
from postpulse.operators.scoring import Lexicon, score, score_tokens, with_tokens


def filter_valid_labels(labeled_posts: DataFrame) -> DataFrame:
    """Keep the posts whose ``hand_label`` is one of the three sentiment labels."""
    return labeled_posts.filter(F.col("hand_label").isin(*LABELS))


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Count the predicted labels per ``hand_label``, with recall, precision and F1."""
    is_predicted = {label: F.col("sentiment") == label for label in LABELS}

    def build_matrix_row(label: str) -> Column:
        is_actual = F.col("hand_label") == label
        cells = {
            prediction: F.count_if(is_actual & is_predicted[prediction])
            for prediction in LABELS
        }
        support = F.count_if(is_actual)
        predicted = F.count_if(is_predicted[label])
        true_positives = cells[label]
        return F.struct(
            F.lit(label).alias("hand_label"),
            support.alias("posts"),
            *(
                cell.alias(f"as_{prediction.lower()}")
                for prediction, cell in cells.items()
            ),
            F.try_divide(true_positives, support).alias("recall_score"),
            F.try_divide(true_positives, predicted).alias("precision_score"),
            F.try_divide(2 * true_positives, support + predicted).alias("f1_score"),
        )

    return scored.agg(F.array(*map(build_matrix_row, LABELS)).alias("matrix")).select(
        F.inline("matrix")
    )


def sweep_thresholds(
    scored: DataFrame, max_threshold_hundredths: int = 50
) -> DataFrame:
    """Compute the accuracy at each neutral threshold from 0 to the maximum, in steps of 0.01."""
    threshold_column = "threshold_hundredths"
    thresholds = F.explode(F.sequence(F.lit(0), F.lit(max_threshold_hundredths))).alias(
        threshold_column
    )
    # Many posts share a score, so evaluate thresholds per distinct score rather than per post.
    trials = (
        scored.groupBy("hand_label", "polarity")
        .agg(agg.count())
        .select("*", thresholds)
    )
    prediction = classify_polarity("polarity", F.col(threshold_column) / 100)
    correct_count = agg.sum_if(prediction == F.col("hand_label"), "posts")
    return (
        union_by_name(
            trials, scored.sparkSession.range(1, numPartitions=1).select(thresholds)
        )
        .groupBy(threshold_column)
        .agg(
            agg.sum_if(prediction == NEUTRAL, "posts").alias("neutral"),
            correct_count.alias("correct"),
            F.try_divide(correct_count, F.sum("posts")).alias("accuracy"),
        )
        .withColumn(
            "is_best",
            F.row_number().over(Window.orderBy(F.desc("correct"), threshold_column))
            == 1,
        )
    )


def _rename_old_scores(posts: DataFrame) -> DataFrame:
    column_mapping = {"polarity": "old_polarity", "sentiment": "old_sentiment"}
    return posts.drop("subjectivity").withColumnsRenamed(column_mapping)


def _correlation(col1: str, col2: str) -> Column:
    """Return the Pearson correlation, or null where a constant column would make ``corr`` fail."""
    both_vary = (F.min(col1) < F.max(col1)) & (F.min(col2) < F.max(col2))
    stddev_product = F.stddev_pop(col1) * F.stddev_pop(col2)
    return F.when(both_vary, F.try_divide(F.covar_pop(col1, col2), stddev_product))


def compare_with_stored_scores(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Measure agreement between the lexicon's scores and the stored scores, per language."""
    comparable = _rename_old_scores(
        posts.filter("text IS NOT NULL AND polarity IS NOT NULL")
    )
    old = F.col("old_sentiment")
    new = F.col("sentiment")
    return (
        score(comparable, lexicon)
        .groupBy(normalize_language_code("lang").alias("lang"))
        .agg(
            agg.count(),
            F.count_if(old == new).alias("same_label"),
            F.count_if((old != new) & (old != NEUTRAL) & (new != NEUTRAL)).alias(
                "opposite_label"
            ),
            F.avg(F.abs(F.col("polarity") - F.col("old_polarity"))).alias(
                "mean_abs_difference"
            ),
            _correlation("polarity", "old_polarity").alias("correlation"),
        )
    )


def rescore(posts: DataFrame, old_lexicon: Lexicon, new_lexicon: Lexicon) -> DataFrame:
    """Score with a new lexicon, adding ``old_polarity`` and ``old_sentiment`` for comparison."""
    baseline = _rename_old_scores(
        score_tokens(with_tokens(posts), old_lexicon, "tokens")
    )
    return score_tokens(baseline, new_lexicon, "tokens").drop("tokens")


def count_label_transitions(rescored: DataFrame) -> DataFrame:
    """Count rescored posts by old and new label."""
    return rescored.groupBy(
        "old_sentiment", F.col("sentiment").alias("new_sentiment")
    ).agg(
        agg.count(),
        agg.mean("old_polarity"),
        F.avg("polarity").alias("avg_new_polarity"),
    )


def compare_accuracy(rescored: DataFrame) -> DataFrame:
    """Count each lexicon's correct predictions per ``hand_label``, plus gains and regressions."""
    old_correct, new_correct = (
        F.col(name) == F.col("hand_label") for name in ("old_sentiment", "sentiment")
    )
    return rescored.groupBy("hand_label").agg(
        agg.count(),
        F.count_if(old_correct).alias("correct_before"),
        F.count_if(new_correct).alias("correct_after"),
        F.count_if(new_correct & ~old_correct).alias("gained"),
        F.count_if(old_correct & ~new_correct).alias("lost"),
    )
