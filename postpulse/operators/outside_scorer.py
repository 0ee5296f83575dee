"""Sentiment scoring with a user-supplied Python function instead of the lexicon."""

import math
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.expressions import clamp
from postpulse.functions.labels import NEUTRAL_THRESHOLD, classify_polarity
from postpulse.operators.scoring import with_cleaned_text
from postpulse.schemas import SCORE_COLUMNS

Scorer = Callable[[str], tuple[float, float]]


def score_with(
    posts: DataFrame,
    load_scorer: Callable[[], Scorer],
    threshold: float = NEUTRAL_THRESHOLD,
) -> DataFrame:
    """Add ``cleaned_text``, both scores, the label and ``scorer_failed`` using a custom scorer.

    ``load_scorer`` runs once per task, so it may load a model; if it raises, the job fails. The
    scorer it returns maps cleaned text to (polarity, subjectivity) and is called once per distinct
    text in an Arrow batch. If the scorer raises or returns anything but two finite numbers, the
    post scores 0, is labeled Neutral and is flagged as failed. Scores are clamped to their ranges.
    """

    @F.pandas_udf("polarity DOUBLE, subjectivity DOUBLE, failed BOOLEAN")
    def run_scorer(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = load_scorer()

        def score_text(text: str | None) -> tuple[float, float, bool]:
            if not isinstance(text, str):
                return 0.0, 0.0, False
            try:
                polarity, subjectivity = map(float, scorer(text))
            except Exception:
                return 0.0, 0.0, True
            if math.isfinite(polarity) and math.isfinite(subjectivity):
                return polarity, subjectivity, False
            return 0.0, 0.0, True

        for texts in batches:
            codes, unique_texts = pd.factorize(texts, use_na_sentinel=False)
            results = [score_text(text) for text in unique_texts]
            yield pd.DataFrame(
                results, columns=["polarity", "subjectivity", "failed"]
            ).take(codes)

    cleaned = with_cleaned_text(posts.drop(*SCORE_COLUMNS))
    return cleaned.withColumn("_outcome", run_scorer("cleaned_text")).select(
        *cleaned.columns,
        clamp("_outcome.polarity", -1.0, 1.0).alias("polarity"),
        clamp("_outcome.subjectivity", 0.0, 1.0).alias("subjectivity"),
        classify_polarity("_outcome.polarity", threshold).alias("sentiment"),
        F.col("_outcome.failed").alias("scorer_failed"),
    )
