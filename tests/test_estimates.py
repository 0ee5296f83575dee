"""Tests that compare approximate aggregations with exact results."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from postpulse.functions import sketches
from postpulse.plans import estimates, live
from postpulse.plans.shared_sql import (
    ARCHIVE,
    SCORED_MESSAGES,
    TOKENS,
    by_topic,
    extract_prefixed_words,
)
from postpulse.reports.estimates import estimate_frequent_words, sample_messages
from tests.support import collect_rows, sql_rows


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_sketches_stay_within_tolerance_at_high_cardinality(spark):
    id_col = F.col("id")
    sketches_df = spark.range(300_000).agg(
        sketches.estimate_distinct(id_col).alias("all"),
        sketches.theta_sketch(F.when(id_col < 200_000, id_col)).alias("a"),
        sketches.theta_sketch(F.when(id_col >= 100_000, id_col)).alias("b"),
    )
    union_size = sketches.estimate_union("a", "b")
    intersection_size = sketches.estimate_intersection("a", "b")
    actual = collect_rows(sketches_df.select("all", union_size, intersection_size))
    assert actual == [
        (approx_count(300_000), approx_count(300_000), approx_count(100_000))
    ]


def test_weekly_authors(spark, data_dir):
    query = f"""
        SELECT unnest(list_distinct({extract_prefixed_words("#")})), event_time::DATE, author_id
        FROM {ARCHIVE} WHERE event_time IS NOT NULL AND author_id IS NOT NULL"""
    authors = defaultdict(list)
    for hashtag, day, author in sql_rows(query, data_dir):
        authors[hashtag, day].append(author)

    def expected_author_count(window_days, hashtag, end_date):
        daily_authors = (
            authors.get((hashtag, end_date - timedelta(offset)), ())
            for offset in range(window_days)
        )
        return approx_count(len(set().union(*daily_authors)))

    actual = collect_rows(estimates.approx_weekly_hashtag_authors(spark, data_dir))
    assert sorted(actual) == [
        (
            *key,
            len(authors[key]),
            expected_author_count(1, *key),
            expected_author_count(7, *key),
        )
        for key in sorted(authors)
    ]


def test_audience_overlap(spark, odd_dir):
    query = f"""
        SELECT topic, list(author_id) FROM {by_topic("search_results")}
        WHERE author_id IS NOT NULL GROUP BY 1"""
    audiences = {topic: set(authors) for topic, authors in sql_rows(query, odd_dir)}
    assert sorted(
        collect_rows(estimates.approx_topic_audience_overlap(spark, odd_dir))
    ) == [
        (
            a,
            b,
            approx_count(len(audiences[a] | audiences[b])),
            approx_count(len(audiences[a] & audiences[b])),
        )
        for a, b in combinations(sorted(audiences), 2)
    ]


def test_polarity_quantiles(spark, data_dir):
    query = f"""
        SELECT event_time::DATE, list(polarity ORDER BY polarity) FROM {ARCHIVE}
        WHERE event_time IS NOT NULL AND polarity IS NOT NULL GROUP BY 1"""
    polarities_by_day = dict(sql_rows(query, data_dir))
    actual = collect_rows(estimates.approx_polarity_quantiles(spark, data_dir))
    assert len(actual) == 5 * len(polarities_by_day)
    for day, percentile, post_count, polarity in actual:
        ranks = [
            rank
            for rank, value in enumerate(polarities_by_day[day], 1)
            if value == polarity
        ]
        assert post_count == len(polarities_by_day[day])
        assert (
            min(abs(rank - post_count * percentile / 100) for rank in ranks)
            <= post_count / 100 + 1
        )


def assert_frequent(actual, exact_counts):
    totals = Counter()
    for (label, _), occurrences in exact_counts.items():
        totals[label] += occurrences
    for label, word, estimate, total in actual:
        assert total == totals[label]
        assert exact_counts[label, word] >= 0.004 * total
        assert abs(estimate - exact_counts[label, word]) <= 0.001 * total
    frequent_keys = {
        key
        for key, occurrences in exact_counts.items()
        if occurrences >= 0.005 * totals[key[0]]
    }
    assert frequent_keys and frequent_keys <= {row[:2] for row in actual}


def test_frequent_words(spark, data_dir):
    exact_counts = Counter(
        sql_rows(f"SELECT sentiment, unnest({TOKENS}) FROM {ARCHIVE}", data_dir)
    )
    assert_frequent(
        collect_rows(estimates.approx_frequent_words(spark, data_dir)), exact_counts
    )


def test_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark):
    text_expr = (
        "IF(id % 4 = 0, 'common' || floor(sqrt(id % 2000)), 'rare' || id) AS text"
    )
    posts = spark.range(120_000).selectExpr("'Neutral' AS sentiment", text_expr)
    assert_frequent(
        collect_rows(estimate_frequent_words(posts)), Counter(collect_rows(posts))
    )


def test_sampled_sentiment_shares(spark, data_dir):
    query = f"SELECT sentiment, count(*) FROM {SCORED_MESSAGES} GROUP BY 1"
    exact_counts = dict(sql_rows(query, data_dir))
    total = sum(exact_counts.values())
    actual = collect_rows(estimates.approx_shares_from_sample(spark, data_dir))
    total_sampled = sum(row[2] for row in actual)
    assert len(actual) == 3
    assert abs(total_sampled - total / 10) <= 1.5 * math.sqrt(total)
    for label, sample_size, label_count, share, margin in actual:
        assert (sample_size, share) == (total_sampled, label_count / total_sampled)
        assert abs(share - exact_counts[label] / total) <= 2.5 / math.sqrt(
            total_sampled
        )
        assert margin == pytest.approx(
            1.96 * math.sqrt(share * (1 - share) / total_sampled)
        )


def test_sampling_is_independent_of_partitioning(spark):
    messages = spark.range(2_000).selectExpr(
        "id % 3 AS partition_no", "id AS msg_offset"
    )
    first, second = (
        sorted(collect_rows(sample_messages(messages.repartition(n)))) for n in (1, 7)
    )
    assert first == second


def test_running_distinct_counts(spark, medium_dir):
    query = f"""
        SELECT sentiment, count(*), count(DISTINCT id), count(DISTINCT author_id)
        FROM {SCORED_MESSAGES} GROUP BY 1 ORDER BY 1"""
    assert sorted(
        collect_rows(live.stream_approx_distinct_posts(spark, medium_dir))
    ) == [
        (label, message_count, approx_count(post_count), approx_count(author_count))
        for label, message_count, post_count, author_count in sql_rows(
            query, medium_dir
        )
    ]
