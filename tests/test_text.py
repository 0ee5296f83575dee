"""Tests for text cleaning, tokenization and entity extraction."""

import duckdb
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postpulse.functions import entities
from postpulse.functions.expressions import array_value_counts
from postpulse.functions.text import (
    clean_text,
    normalize_language_code,
    split_words,
    tokenize,
)
from postpulse.plans import shared_sql
from tests.support import make_arrow_table, collect_rows, texts, collect_column

CLEANING_CASES = {
    "RT @news_bot: Big #AI day https://example.com/a?b=1": "Big AI day",
    "see www.example.org now": "see  now",
    "HTTP://EXAMPLE.COM": "HTTPEXAMPLECOM",
    "mail ana@example.com": "mail anacom",
    "SMART phone": "SMAphone",
    "R#T x": "x",
    "R.T x": "RT x",
    "rt this RT": "rt this RT",
    "don't stop :)": "dont stop",
    "up — down": "up  down",
    "@zoë café 東京 x_1 😀": "café 東京 x_1",
    "café x²": "cafe x²",
    "\t a\nb ": "a\nb",
    "https://example.com next": "next",
    "?!": "",
    None: None,
}

TEXT_FRAGMENTS = [*"RT@#_.:/aé7 \t\n  \x1f́東𐐀😀", "RT ", "www.", "http://", "https://"]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=3, max_size=14).map(
    "".join
)


def test_clean_text_applies_rules_in_order(spark):
    assert collect_column(texts(spark, CLEANING_CASES), clean_text("text")) == list(
        CLEANING_CASES.values()
    )


@given(st.lists(TEXT_STRATEGY, min_size=150, max_size=200))
def test_text_functions_match_reference_sql(spark, samples):
    query = f"""
        SELECT {shared_sql.clean_text_sql("text")}, {shared_sql.TOKENS}, {shared_sql.TOKENS},
               {shared_sql.extract_prefixed_words("#")}, {shared_sql.extract_prefixed_words("@")} FROM posts"""
    with duckdb.connect() as conn:
        conn.register("posts", make_arrow_table("text STRING", zip(samples)))
        expected = conn.sql(query).fetchall()
    actual = texts(spark, samples).select(
        clean_text("text"),
        tokenize("text"),
        split_words(clean_text("text")),
        entities.hashtags("text"),
        entities.mentions("text"),
    )
    assert collect_rows(actual) == expected


def test_null_text_has_no_tokens_or_entities(spark):
    extractors = (tokenize, entities.hashtags, entities.mentions, entities.link_hosts)
    actual = texts(spark, [None]).select(*(extract("text") for extract in extractors))
    assert collect_rows(actual) == [([], [], [], [])]


def test_link_hosts_strips_scheme_port_path_and_first_www(spark):
    links = texts(
        spark, ["https://WWW.A.example:80/x www.www.b.example?q http:///nothing"]
    )
    assert collect_column(links, entities.link_hosts("text")) == [
        ["a.example", "www.b.example"]
    ]


def test_emoji_extraction_drops_skin_tone_modifiers(spark):
    assert collect_column(texts(spark, ["ok 👍🏽 ❤️ é"]), entities.emoji("text")) == [
        ["👍", "❤"]
    ]


def test_repost_is_truncated_by_code_points(spark):
    originals = texts(spark, ["😀" * 133, "😀" * 134])
    assert collect_column(originals, entities.format_repost(F.lit("a"), "text")) == [
        "RT @a: " + "😀" * 133,
        "RT @a: " + "😀" * 132 + "…",
    ]


def test_missing_language_normalizes_to_und(spark):
    assert collect_column(
        texts(spark, ["EN", "", None]), normalize_language_code("text")
    ) == ["en", "und", "und"]


def test_array_value_counts_returns_count_per_value(spark):
    letters = F.array_remove(F.split("text", " "), "")
    assert collect_column(texts(spark, ["b a b", ""]), array_value_counts(letters)) == [
        [{"value": "a", "count": 1}, {"value": "b", "count": 2}],
        [],
    ]
