"""Tests for the models, evaluated on held-out rows or synthetic data with known patterns."""

import random
from collections import Counter
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans

from postpulse import schemas
from postpulse.functions.text import tokenize
from postpulse.models.classifier import (
    load_classifier,
    predict_labels,
    train_classifier,
)
from postpulse.models.features import TERMS_COLUMN, build_text_stages
from postpulse.models.forecast import forecast_last_day
from postpulse.models.imitation import predict_polarity
from postpulse.models.segments import author_segments
from postpulse.models.themes import find_themes
from postpulse.plans import authors, learning
from postpulse.plans.shared_sql import ARCHIVE, TOKENS
from postpulse.session import session_settings
from postpulse.sources.scored import prepare_for_analysis
from postpulse.sources.versions import VersionStore
from tests.odd_rows import EDGE_CASE_TEXTS
from tests.support import (
    WORDS,
    assert_rows,
    at,
    make_df,
    collect_rows,
    partition_sizes,
    sql_rows,
    texts,
    collect_column,
    write_tables,
)


def archive(spark, rows):
    return prepare_for_analysis(make_df(spark, schemas.ARCHIVED_POST, rows))


def test_model_terms_match_lexicon_tokens(spark):
    features_df = PipelineModel(build_text_stages()).transform(
        texts(spark, EDGE_CASE_TEXTS)
    )
    for tokens, terms in collect_rows(
        features_df.select(tokenize("text"), TERMS_COLUMN)
    ):
        assert [term.removeprefix("not ") for term in terms] == tokens


@pytest.mark.parametrize(
    "size, least_accuracy", [("medium_dir", 0.55), ("large_dir", 0.7)]
)
def test_classifier_meets_min_held_out_accuracy(spark, request, size, least_accuracy):
    rows = learning.train_sentiment_classifier(
        spark, request.getfixturevalue(size)
    ).collect()
    assert (
        fmean(row.predicted == row.hand_label for row in rows if row.held_out)
        >= least_accuracy
    )
    assert all(0 <= row.confidence <= 1 for row in rows)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    # If they leaked, the negative held-out posts would outweigh the four positive training posts.
    labeled_rows = [(n, "splendid", "en", "Positive") for n in range(1, 5)]
    labeled_rows += [(n, "splendid", "en", "Negative") for n in range(-50, 50, 5)]
    data_dir = write_tables(
        tmp_path, labeled_posts=[*labeled_rows, (6, None, None, "Unsure")]
    )
    predicted = collect_column(
        learning.train_sentiment_classifier(spark, data_dir), "predicted"
    )
    assert predicted == ["Positive"] * len(labeled_rows)


def test_saved_classifier_cleans_text_and_handles_negation(spark, tmp_path):
    labeled_rows = [("good", "Positive"), ("not good", "Negative")] * 5
    path = str(tmp_path / "model")
    train_classifier(
        make_df(spark, "text STRING, hand_label STRING", labeled_rows), path
    )
    posts = texts(spark, ["#GOOD!", "isn't so good", None, "@good"])
    predicted = collect_column(
        predict_labels(posts, load_classifier(path)), "predicted"
    )
    assert predicted == ["Positive", "Negative", "Neutral", "Neutral"]


def test_stream_labeling_is_idempotent_and_mostly_agrees_with_lexicon(
    spark, medium_dir, tmp_path
):
    rows = learning.stream_model_labels(spark, medium_dir, str(tmp_path)).collect()
    assert [(len(rows),)] == sql_rows("SELECT count(*) FROM topic_messages", medium_dir)
    assert (
        fmean(
            row.predicted == row.sentiment for row in rows if abs(row.polarity) >= 0.3
        )
        >= 0.6
    )
    assert_rows(
        learning.stream_model_labels(spark, medium_dir, str(tmp_path)), map(tuple, rows)
    )


def test_learned_polarity_signs_agree_with_lexicon(spark, large_dir):
    word_counts_sql = f"""
        SELECT word, count(*) FROM (
            SELECT unnest(list_distinct({TOKENS})) AS word FROM labeled_posts
            WHERE hand_label IN ('Positive', 'Neutral', 'Negative'))
        GROUP BY 1 HAVING count(*) >= 5"""
    rows = learning.learn_word_polarity(spark, large_dir).collect()
    polar_rows = [
        row for row in rows if row.posts >= 10 and abs(row.lexicon_polarity or 0) >= 0.3
    ]
    assert {row.word: row.posts for row in rows} == dict(
        sql_rows(word_counts_sql, large_dir)
    )
    assert all(abs(row.learned_polarity) <= 1 for row in rows)
    assert (
        fmean(row.learned_polarity * row.lexicon_polarity > 0 for row in polar_rows)
        >= 0.75
    )


def test_learned_slang_improves_held_out_accuracy(spark, tmp_path):
    examples = [
        ("so zingy", "Positive"),
        ("so bad", "Negative"),
        ("so it goes", "Neutral"),
    ]
    labeled_rows = [
        (n, examples[n % 3][0], "en", examples[n % 3][1]) for n in range(60)
    ]
    data_dir = write_tables(tmp_path, labeled_posts=labeled_rows, lexicon=WORDS)
    assert_rows(
        learning.evaluate_extended_lexicon(spark, data_dir),
        [
            ("Positive", 4, 0, 4, 4, 0),
            ("Negative", 4, 4, 4, 0, 0),
            ("Neutral", 4, 4, 4, 0, 0),
        ],
    )


def test_surrogate_model_beats_mean_baseline_on_held_out_posts(
    spark, medium_dir, tmp_path
):
    path = str(tmp_path / "model")
    rows = learning.imitate_retired_scorer(spark, medium_dir, path).collect()
    train_mean = fmean(row.polarity for row in rows if not row.held_out)
    held_out = [row for row in rows if row.held_out]
    mse = fmean((row.predicted_polarity - row.polarity) ** 2 for row in held_out)
    assert mse <= 0.85 * fmean((train_mean - row.polarity) ** 2 for row in held_out)

    saved_model = PipelineModel.load(VersionStore(spark, path).newest_path())
    predicted = predict_polarity(texts(spark, EDGE_CASE_TEXTS), saved_model)
    assert all(
        -1 <= polarity <= 1
        for polarity in collect_column(predicted, "predicted_polarity")
    )


def test_forecast_ignores_outliers_and_target_day(spark):
    posts_per_day = {0: 2, 1: 50, 3: 2, 4: 9}
    times = [
        at(days=day, hours=7)
        for day, posts in posts_per_day.items()
        for _ in range(posts)
    ]
    posts = [{"timestamp": time.timestamp(), "polarity": 1.0} for time in times]
    forecast = forecast_last_day(archive(spark, [*posts, {}, {"timestamp": 1e18}]))
    assert forecast.count() == 72
    active_hours = forecast.filter("actual + forecast > 0")
    assert_rows(active_hours, [(at(days=4, hours=7), "Positive", 9, 2.0)])


def test_forecast_is_zero_without_history(spark):
    forecast = forecast_last_day(archive(spark, [{"timestamp": at().timestamp()}]))
    assert collect_column(forecast, "forecast") == [0.0] * 72


def test_forecast_error_is_comparable_to_hourly_median_baseline(spark, medium_dir):
    query = f"SELECT floor(timestamp / 3600)::INT, sentiment FROM {ARCHIVE} WHERE timestamp >= 0"
    counts = Counter(sql_rows(query, medium_dir))
    *earlier_days, _ = sorted({hour // 24 for hour, _ in counts})
    errors, baseline_errors = [], []
    for start, label, actual, forecast in collect_rows(
        learning.forecast_hourly_sentiment(spark, medium_dir)
    ):
        assert actual == counts[start.timestamp() // 3600, label]
        baseline = median(counts[day * 24 + start.hour, label] for day in earlier_days)
        errors.append(abs(forecast - actual))
        baseline_errors.append(abs(baseline - actual))
    assert fmean(errors) <= 1.1 * fmean(baseline_errors)


@pytest.mark.parametrize("size", ["odd_dir", "medium_dir"])
def test_segments_explain_most_author_variance(spark, request, size):
    rows = collect_rows(learning.segment_authors(spark, request.getfixturevalue(size)))
    points = np.array([row[2:4] for row in rows])
    labels = np.array([row[4] for row in rows])
    segments = [points[labels == label] for label in range(1, 6)]
    mean_polarities = [segment[:, 0].mean() for segment in segments]
    within_cluster_sse = sum(
        len(segment) * segment.var(axis=0).sum() for segment in segments
    )
    assert set(labels) == {1, 2, 3, 4, 5}
    assert mean_polarities == sorted(mean_polarities)
    assert within_cluster_sse <= 0.4 * len(points) * points.var(axis=0).sum()


@pytest.mark.parametrize(
    "moods, expected", [([0.5, 0.5], [1, 1]), ([0.5, -0.5, 0.5], [2, 1, 2])]
)
def test_segment_count_is_capped_by_distinct_author_profiles(spark, moods, expected):
    rows = [
        {"author_id": str(n), "polarity": p, "subjectivity": 0.5}
        for n, p in enumerate(moods)
    ]
    segments = author_segments(archive(spark, rows)).orderBy("author_id")
    assert collect_column(segments, "segment") == expected


def test_finds_synthetic_themes_with_average_polarity(spark):
    topics = {"goal keeper match referee": 0.5, "delay platform ticket train": -0.5}
    rng = random.Random(6)
    posts = [
        {"text": "the " + " ".join(rng.sample(words.split(), 3)), "polarity": polarity}
        for words, polarity in topics.items()
        for _ in range(20)
    ]
    themes = find_themes(
        archive(spark, [*posts, {}, {"text": "the 2025"}]), themes=2
    ).collect()
    actual = {
        " ".join(sorted(row.typical_words.split(", "))): row.avg_polarity
        for row in themes
    }
    assert actual == topics | {"": None}
    assert sorted((row.theme, row.posts) for row in themes) == [
        (0, 2),
        (1, 20),
        (2, 20),
    ]


def test_themes_cover_all_posts_and_words_without_duplicates(spark):
    topics = [
        {"robot", "model", "chatbot", "prompt"},
        {"goal", "keeper", "match", "referee"},
    ]
    rng = random.Random(6)
    common = [
        " ".join(rng.sample(sorted(words), 3)) for words in topics for _ in range(300)
    ]
    rare = [" ".join(f"word{post}x{n}" for n in range(700)) for post in range(32)]
    themes = find_themes(
        archive(spark, [{"text": text} for text in common + rare]), 12
    ).collect()
    assert sum(row.posts for row in themes if row.theme) == len(common + rare)
    assert sum(row.share for row in themes) == pytest.approx(1)
    top_words = [
        set(row.typical_words.split(", ")[:4]) for row in themes if row.posts >= 300
    ]
    assert sorted(top_words, key=sorted) == topics


def test_clustering_input_has_bounded_partition_sizes(spark, monkeypatch):
    rows_per_partition, original_fit = [], KMeans.fit

    def spy_fit(estimator, vectors):
        rows_per_partition.extend(partition_sizes(vectors))
        return original_fit(estimator, vectors)

    monkeypatch.setattr(KMeans, "fit", spy_fit)
    posts = archive(
        spark, 900 * [{"text": "robot model"}] + 100 * [{"text": "goal keeper"}]
    )
    with session_settings(spark, {"spark.postpulse.exampleBytesPerTask": 6_000}):
        themes = find_themes(posts, themes=2).select("theme", "typical_words", "posts")
    assert sum(rows_per_partition) == 1_000 and max(rows_per_partition) < 120
    assert_rows(themes, [(1, "model, robot", 900), (2, "goal, keeper", 100)])


@pytest.fixture
def robot_dir(spark, tmp_path):
    """Write synthetic data for a bot, a high-volume user, a link sharer and low-activity users."""
    rng = random.Random(7)

    def random_post_text():
        return "good " + "".join(rng.choices("abcdefgh", k=9))

    posts = [(1, f"bad news no. {n} https://news.example/{n}", n) for n in range(100)]
    posts += [(2, random_post_text(), n) for n in range(100)]
    posts += [
        (3, f"{random_post_text()} www.blog.example", n * 2_000) for n in range(25)
    ]
    posts += [(author, None, 0) for author in (*range(4, 12), None)]
    rows = [
        (post_id, text, at(minute), author, "en", None, at(minute + delay))
        for post_id, (author, text, minute) in enumerate(posts)
        for delay in (1, 2, 3)
    ]
    return write_tables(
        tmp_path, search_results=rows, accounts=[(1, "wire", 5)], lexicon=WORDS
    )


def test_automated_flag_requires_multiple_signals(spark, robot_dir):
    flags = authors.flag_automated_accounts(spark, robot_dir).filter("signs > 0")
    assert_rows(
        flags.select("author_id", "username", "posts", "signs", "is_automated"),
        [(1, "wire", 100, 3, True), (2, None, 100, 1, False), (3, None, 25, 1, False)],
    )


def test_bot_posts_do_not_affect_human_sentiment(spark, robot_dir):
    report = authors.sentiment_of_people_and_robots(spark, robot_dir).filter(
        "day = '2025-03-03'"
    )
    counts = report.select("is_automated", "posts", "negative")
    assert_rows(counts, [(True, 100, 100), (False, 110, 0)])
