"""Tests for the compression-based quality classifier on held-out prose and synthetic spam."""

from statistics import fmean

import pytest

from postpulse.llm.quality import fit_quality_model, score_quality
from tests.llm.corpus import (
    TextGenerator,
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
)
from tests.support import make_df, collect_column

LABELS_SCHEMA = "doc_id BIGINT, label INT"


def generate_labeled_texts(seed, count):
    generator = TextGenerator(seed)
    spam_formatters = [
        lambda words: " | ".join(words),
        lambda words: "!! ".join(words).upper(),
        lambda words: " ".join(
            f"${generator.random.randrange(999)}.99 {word}" for word in words
        ),
    ]
    for i in range(count):
        words = generator.words(generator.random.choice([30, 100, 600]))
        yield (" ".join(words), 1) if i % 4 else (spam_formatters[i % 3](words), 0)


def fit(spark, examples, **fit_kwargs):
    docs = documents(
        spark, [*enumerate(text for text, _ in examples), *make_edge_case_documents(-9)]
    )
    labels = [
        *enumerate(label for _, label in examples),
        (-1, 7),
        (-2, None),
        (None, 1),
    ]
    return fit_quality_model(
        docs, make_df(spark, LABELS_SCHEMA, 2 * labels), **fit_kwargs
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit(
        spark,
        [*generate_labeled_texts(1, 400), (None, 0), ("", 1)],
        sample_per_class=150,
    )


def scores(spark, model, samples):
    return collect_column(
        score_quality(documents(spark, enumerate(samples)), model), "score"
    )


def test_held_out_scores_are_accurate_and_calibrated(spark, model):
    samples, labels = zip(*generate_labeled_texts(2, 200))
    predicted_scores = scores(spark, model, samples)
    assert (
        fmean((score >= 0.5) == label for score, label in zip(predicted_scores, labels))
        >= 0.97
    )
    assert (
        fmean((score - label) ** 2 for score, label in zip(predicted_scores, labels))
        <= 0.03
    )


def test_score_reflects_whole_text_not_just_prefix(spark, model):
    generator = TextGenerator(3)
    prose = generator.prose(20_000)
    spam = "!! ".join(generator.words(20_000)).upper()
    mostly_spam, mostly_prose = scores(
        spark, model, [prose[:5_000] + spam, spam[:2_000] + prose]
    )
    assert mostly_spam < 0.5 < mostly_prose


def test_edge_case_rows_get_valid_scores(spark, model):
    rows = score_quality(documents(spark, make_edge_case_documents(0)), model).collect()
    assert all(0 <= row.score <= 1 for row in rows)
    assert rows[0].score == rows[1].score and rows[4] == rows[5]
    assert_extra_columns_preserved(rows)
    assert scores(spark, model, []) == []


def test_model_without_labels_returns_neutral_scores(spark):
    assert scores(spark, fit(spark, []), ["any text", None]) == [0.5, 0.5]


def test_fits_on_small_single_class_training_set(spark):
    examples = [(f"{i} " + "the same words " * 400, 1) for i in range(9)]
    assert scores(spark, fit(spark, examples), ["the same words"])[0] > 0.5
