"""Tests for keyword matching, language filtering and topic rules."""

import random
import re

import pytest

from postpulse import schemas
from postpulse.operators.search import TopicRules, filter_language, match_keywords
from postpulse.reports.topics import sentence_sentiment_by_topic
from postpulse.session import INLINE_BYTES, session_settings
from tests.support import assert_rows, make_df, texts, collect_column


def contains_keyword(text, keyword):
    return bool(re.search(rf"(?<!\w){re.escape(keyword)}(?!\w)", text, re.IGNORECASE))


def random_text(rng, max_length):
    return "".join(rng.choices("aAbéÉ_1  #+.\n𐐀😀", k=rng.randint(1, max_length)))


def test_keywords_match_whole_words_case_insensitively(spark):
    matching = ["#ai, really", "(#AI)", "ARTIFICIAL Intelligence!", "##AI"]
    others = [
        "#AIR",
        "AI",
        "x#AI",
        "#AIé",
        "# AI",
        "artificial  intelligence",
        "",
        None,
    ]
    actual = match_keywords(
        texts(spark, matching + others), ["#AI", "artificial intelligence", ""]
    )
    assert collect_column(actual, "text") == matching


def test_empty_keyword_list_matches_nothing(spark):
    assert match_keywords(texts(spark, ["anything"]), []).isEmpty()


@pytest.mark.parametrize("language, kept", [("en", 1), ("", 3), (None, 3)])
def test_language_filter_applies_only_when_set(spark, language, kept):
    posts = make_df(spark, "lang STRING", zip(["en", "EN", None]))
    assert filter_language(posts, language).count() == kept


@pytest.mark.parametrize(
    "inline_bytes", [INLINE_BYTES.default, 0], ids=["inline", "joined"]
)
def test_topic_rules_match_reference_regex(spark, inline_bytes):
    rng = random.Random(2)
    keywords = sorted({random_text(rng, 3) for _ in range(150)})
    posts = [random_text(rng, 10) for _ in range(500)]
    terms = make_df(
        spark, schemas.TRACKED_TERM, [(0, word, word, None) for word in keywords]
    )
    with session_settings(spark, {INLINE_BYTES.key: inline_bytes}):
        rules = TopicRules(terms)
    actual = rules.by_topic(make_df(spark, "text STRING, lang STRING", zip(posts)))
    expected = [
        (text, word)
        for text in posts
        for word in keywords
        if contains_keyword(text, word)
    ]
    assert_rows(actual.select("text", "topic"), expected)


def test_rule_with_language_requires_exact_match(spark):
    terms = [
        (1, "english", "tea", "en"),
        (2, "any", "tea", ""),
        (3, "any", "TEA", None),
    ]
    rules = TopicRules(make_df(spark, schemas.TRACKED_TERM, terms))
    posts = make_df(
        spark, "text STRING, lang STRING", [("tea", "en"), ("tea", "EN"), ("tea", None)]
    )
    expected = [("en", "english"), ("en", "any"), ("EN", "any"), (None, "any")]
    assert_rows(rules.by_topic(posts).select("lang", "topic"), expected)


def test_only_sentences_matching_a_topic_are_scored(spark, lexicon):
    rules = TopicRules(
        make_df(spark, schemas.TRACKED_TERM, [(1, "drinks", "tea", None)])
    )
    long_sentence = f"tea {'v1.' * 20_000}0 is good"
    text = f"Terrible day?! {long_sentence}; terrible\nbad tea\nbad tea"
    posts = make_df(
        spark, "post_id LONG, text STRING, lang STRING", [(1, text, "en"), (2, None)]
    )
    assert_rows(
        sentence_sentiment_by_topic(posts, rules, lexicon),
        [("drinks", 3, 1, 0, 2, -0.5 / 3, 1)],
    )
