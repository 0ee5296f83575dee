"""Tests for the reports, using small synthetic inputs and hand-computed expected values."""

from datetime import date

import pytest

from postpulse import schemas
from postpulse.operators.frames import filter_dated_posts
from postpulse.operators.scoring import score
from postpulse.reports import (
    amplification,
    collection,
    daily,
    entities,
    evaluation,
    hashtags,
    incidents,
    spread,
    trends,
    words,
)
from postpulse.sources.scored import prepare_for_analysis
from tests.support import WORDS, assert_rows, at, make_df, texts

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


def archive(spark, *posts):
    """Build an archive DataFrame from (creation minute, author, lang, polarity, text) tuples."""
    rows = [
        (str(post_id), text, str(at(minute)), author, lang, 0.0, polarity, 0.5)
        for post_id, (minute, author, lang, polarity, text) in enumerate(posts)
    ]
    return prepare_for_analysis(make_df(spark, schemas.ARCHIVED_POST, rows))


@pytest.fixture
def posts(spark):
    return archive(
        spark,
        (0, "a", "en", 1.0, "Drink #Tea #tea #cake @Shop"),
        (10, "a", "EN", 0.5, "#tea #cake https://www.Shop.example/x"),
        (130, "b", None, -0.9, "#tea @shop @ann"),
        (1_440, None, "en", 0.0, "#cake #rain"),
    )


@pytest.fixture
def fetches(spark):
    def make_row(post_id, created_at, fetched_at, author=None, likes=None, text=None):
        return (
            post_id,
            text,
            created_at,
            author,
            "en",
            {"like_count": likes},
            fetched_at,
        )

    rows = [
        make_row(1, at(0), at(1), 1, 3, "good"),
        make_row(2, at(5), at(70), 2, 1, "terrible #x #X @y"),
        make_row(3, at(80), at(75), None, -4, "fine"),
        make_row(4, None, at(85)),
    ]
    return make_df(spark, schemas.SEARCH_RESULT, rows)


def test_reposts_are_ranked_by_source_and_body(spark):
    rows = [
        ("a", 1.0, "RT @Ann: hi"),
        ("a", 0.0, "RT @ann: hi"),
        ("b", None, "RT @bob: hi"),
    ]
    posts = archive(
        spark, *((0, user, "en", *rest) for user, *rest in [*rows, ("c", 1.0, "hi")])
    )
    expected = [
        (MONDAY, 1, "ann", "hi", 2, 0.5, 1),
        (MONDAY, 2, "bob", "hi", 1, None, 1),
    ]
    assert_rows(amplification.get_top_reposts(posts), expected)


def test_copied_slogan_requires_three_authors_excluding_reposts(spark):
    user_texts = {
        "a": "Vote yes!",
        "b": "@x vote  YES",
        "c": "#vote yes",
        None: "vote yes",
    }
    user_texts |= {"d": "RT @a: Vote yes!", "e": "vote no"}
    rows = [
        (i, user, "en", i / 4, user_texts[user]) for i, user in enumerate(user_texts)
    ]
    expected = [("vote yes", 3, 4, 0.375, at(0), at(3))]
    assert_rows(amplification.find_copied_slogans(archive(spark, *rows)), expected)


def test_reports_ingest_lag_and_collection_gaps(fetches):
    assert_rows(
        collection.compute_ingest_lag(fetches),
        [(MONDAY, 4, 1, 1, 1, 60.0, 3_900.0, 3_900.0)],
    )
    assert_rows(collection.find_collection_gaps(fetches), [(at(1), at(70), 4_140.0, 1)])


def test_overlapping_polls_are_counted(spark):
    rows = [(1, at(0)), (1, at(2)), (1, at(days=1)), (2, at(5))]
    overlap = collection.compute_polling_overlap(
        make_df(spark, "post_id LONG, fetched_at TIMESTAMP", rows)
    )
    assert_rows(overlap, [(MONDAY, 2, 4, 1, 3, 0.5, 86_400.0)])


def test_lateness_ignores_implausible_event_times(spark):
    event_minutes = [30, 999, 20, 19]
    rows = [
        (0, offset, at(40), str(at(minute)))
        for offset, minute in enumerate(event_minutes)
    ]
    messages = make_df(spark, f"{schemas.ARRIVAL}, created_at STRING", rows)
    expected = [(0, 1, 3, 2, 2 / 3), (0, 10, 3, 1, 1 / 3)]
    assert_rows(collection.compute_lateness_profile(messages, [1, 10]), expected)


def test_day_language_cube_aggregates_all_grouping_levels(posts):
    cube = daily.build_day_language_cube(posts)
    assert_rows(
        cube.select(
            "grouping_level", "day", "lang", "posts", "authors", "avg_polarity"
        ),
        [
            ("day_lang", MONDAY, "en", 2, 1, 0.75),
            ("day_lang", MONDAY, "und", 1, 1, -0.9),
            ("day_lang", TUESDAY, "en", 1, 0, 0.0),
            ("day", MONDAY, None, 3, 2, 0.2),
            ("day", TUESDAY, None, 1, 0, 0.0),
            ("lang", None, "en", 3, 1, 0.5),
            ("lang", None, "und", 1, 1, -0.9),
            ("total", None, None, 4, 2, 0.15),
        ],
    )


def test_most_extreme_posts_rank_first(posts):
    extremes = daily.get_extreme_posts(posts).select("sentiment", "position", "id")
    assert_rows(
        extremes, [("Positive", 1, "0"), ("Positive", 2, "1"), ("Negative", 1, "2")]
    )


def test_duplicates_and_frequent_authors_bias_mean_polarity(posts):
    bias = daily.compute_repeat_bias(posts.union(posts.filter("id = '0'")), posts)
    expected = [
        (MONDAY, 4, 3, 2, 2, 0.4, 0.2, -0.075),
        (TUESDAY, 1, 1, 0, 0, 0.0, 0.0, None),
    ]
    assert_rows(bias, expected)


def test_polarity_shift_decomposes_into_sentiment_and_mix_effects(posts):
    shifts = daily.shift_by_language(posts).select("lang", "mood_effect", "mix_effect")
    assert_rows(shifts, [("en", -0.625, 0.125), ("und", 0.0, 0.3)])


def test_polarity_is_weighted_by_engagement_and_followers(spark, fetches, lexicon):
    accounts = make_df(spark, schemas.ACCOUNT, [(1, "a", 10), (2, "b", 30)])
    weighted = daily.compute_weighted_polarity(score(fetches, lexicon), accounts)
    assert_rows(weighted, [(MONDAY, 3, 4, -0.5 / 3, 0.125, -0.625)])


def test_max_score_falls_into_top_bin(posts):
    histogram = spread.build_score_histogram(posts)
    assert histogram.count() == 128
    assert_rows(
        histogram.filter("posts > 0"),
        [(bin_id, 4, 1, 0.25) for bin_id in (7, 4, -8, 0)],
    )


def test_reports_hashtag_sentiment_and_growth(posts):
    assert_rows(
        hashtags.sentiment_by_hashtag(posts),
        [
            ("tea", 3, 2, 0, 1, 0.2, 2, "Positive"),
            ("cake", 3, 2, 1, 0, 0.5, 1, "Positive"),
            ("rain", 1, 0, 1, 0, 0.0, 0, "Neutral"),
        ],
    )
    trending = [
        (MONDAY, 1, "tea", 3, 0, 4.0, 0.2),
        (TUESDAY, 1, "rain", 1, 0, 2.0, 0.0),
    ]
    assert_rows(hashtags.find_trending_hashtags(posts, limit=1), trending)


def test_cooccurring_hashtags_form_pairs_and_clusters(posts):
    assert_rows(hashtags.find_hashtag_pairs(posts), [("cake", "tea", 2, 0.75, 0.5)])
    clustered = [(hashtag, "cake", 2, 4, 0.15) for hashtag in ("cake", "tea")]
    assert_rows(
        hashtags.cluster_hashtags(posts), [*clustered, ("rain", "rain", 1, 1, 0.0)]
    )


def test_extracts_entities_and_aggregates_sentiment(spark, posts, fetches):
    assert_rows(
        entities.extract_post_entities(fetches),
        [(2, "hashtag", "x", 2), (2, "mention", "y", 1)],
    )
    assert_rows(
        entities.sentiment_by_host(posts),
        [("shop.example", 1, 1, 0, 0, 0.5, 1, "Positive")],
    )
    accounts = make_df(spark, schemas.ACCOUNT, [(7, "SHOP", 70), (5, "Shop", 50)])
    expected = [
        ("shop", 5, 50, 2, 1, 0, 1, 0.05),
        ("ann", None, None, 1, 0, 0, 1, -0.9),
    ]
    assert_rows(entities.sentiment_by_mention(posts, accounts), expected)


def test_post_polarity_is_split_into_word_contributions(spark, lexicon):
    actual = words.compute_word_contributions(
        texts(spark, ["very good, not good", "good bad"]), lexicon
    )
    assert_rows(
        actual, [("good", 3, 1, 1, 2, 0.625, -0.125), ("bad", 1, 0, 0, 1, 0.0, -0.25)]
    )


def test_coverage_distinguishes_empty_posts_from_unknown_words(spark, lexicon):
    rows = [("good good tea", "EN"), ("tea", "en"), ("!", "en"), (None, "en")]
    coverage = words.coverage_by_language(
        make_df(spark, "text STRING, lang STRING", rows), lexicon
    )
    assert_rows(coverage, [("en", 4, 4, 2, 1, 2, 1, 0.25)])


def test_finds_most_distinctive_word_per_label(spark, posts):
    assert_rows(
        words.find_distinctive_words(
            posts, make_df(spark, schemas.LEXICON, WORDS), limit=1
        ),
        [
            ("Positive", 1, "drink", 1, 0, 2.0),
            ("Neutral", 1, "rain", 1, 0, 2.0),
            ("Negative", 1, "tea", 1, 2, 2 / 3),
        ],
    )


def test_polarity_propagates_one_hop_per_iteration(spark, lexicon):
    df = make_df(
        spark, "post_id LONG, text STRING", [(1, "terrible zonk"), (2, "zonk blip")]
    )
    suggested = words.suggest_polarities(df, lexicon, passes=2, least_posts=1)
    assert_rows(suggested, [("zonk", 2, -0.375), ("blip", 1, -0.125)])


def test_trends_aggregate_by_hour_and_fill_gaps(posts):
    monday = posts.filter("id <> '3'")
    hourly = trends.sentiment_trend(filter_dated_posts(monday)).select(
        "window_start", "posts", "avg_polarity"
    )
    assert_rows(hourly, [(at(0), 2, 0.75), (at(120), 1, -0.9)])
    by_hour_of_week = trends.sentiment_by_hour_of_week(posts).select(
        "weekday", "hour", "posts"
    )
    assert_rows(by_hour_of_week, [(1, 0, 2), (1, 2, 1), (2, 0, 1)])
    assert_rows(
        trends.build_smoothed_series(monday, span_hours=2),
        [
            (at(0), 2, 2, 0.75, 0.75, 0.75),
            (at(60), 0, 2, None, 0.75, 0.75),
            (at(120), 1, 3, -0.9, -0.9, 0.2),
        ],
    )


def test_spike_hours_across_midnight_form_one_incident(spark):
    def make_posts(hour, *groups):
        return [
            (60 * hour, None, None, polarity, text)
            for n, polarity, text in groups
            for _ in range(n)
        ]

    baseline = make_posts(5, (98, 0.5, "#app"), (1, -0.5, "#app"), (1, -0.5, "#old"))
    first_spike = make_posts(23, (6, -0.5, "#App #app @help"), (4, 0.5, "#app"))
    second_spike = make_posts(24, (9, -0.5, None), (1, -0.5, "#app www.down.example"))
    incident = (at(hours=23), at(hours=25), 20, 16)
    assert_rows(
        incidents.explain_spikes(
            archive(spark, *baseline, *first_spike, *second_spike)
        ),
        [
            (*incident, "hashtag", "app", 7, 0.2, 6.8),
            (*incident, "mention", "help", 6, 0.0, 6.0),
            (*incident, "host", "down.example", 1, 0.0, 1.0),
            (*incident, "none", "", 9, 0.0, 9.0),
        ],
    )


def test_predictions_are_evaluated_against_hand_labels(spark, lexicon):
    rows = [
        ("good", "Positive"),
        ("okay", "Positive"),
        ("great", "Negative"),
        ("tea", "Neutral"),
    ]
    labeled = make_df(
        spark, "text STRING, hand_label STRING", [*rows, ("bad", "Unsure")]
    )
    scored = score(evaluation.filter_valid_labels(labeled), lexicon)
    assert_rows(
        evaluation.confusion_matrix(scored),
        [
            ("Positive", 2, 1, 1, 0, 0.5, 0.5, 0.5),
            ("Neutral", 1, 0, 1, 0, 1.0, 0.5, 2 / 3),
            ("Negative", 1, 1, 0, 0, 0.0, None, 0.0),
        ],
    )
    sweep = evaluation.sweep_thresholds(scored).filter(
        "threshold_hundredths IN (0, 9, 10)"
    )
    assert_rows(
        sweep, [(0, 1, 3, 0.75, True), (9, 1, 3, 0.75, False), (10, 2, 2, 0.5, False)]
    )


def test_stored_scores_are_compared_with_recomputed_scores(spark, lexicon):
    stored = archive(spark, (0, "a", "en", 0.25, "good"), (0, "a", "en", 0.75, "bad"))
    assert_rows(
        evaluation.compare_with_stored_scores(stored, lexicon),
        [("en", 2, 1, 1, 0.75, -1.0)],
    )
