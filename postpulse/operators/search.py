"""Keyword and language filters for a single search or many tracked topics at once."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.keywords import fold_case, has_keyword, pad_symbols
from postpulse.operators.frames import compute_once
from postpulse.operators.word_index import WordIndex


def filter_language(posts: DataFrame, language: str | None) -> DataFrame:
    """Filter posts by exact language match, or return all posts if no language is given."""
    return posts.filter(F.col("lang") == language) if language else posts


def match_keywords(posts: DataFrame, keywords: Iterable[str]) -> DataFrame:
    """Keep posts whose raw text contains any of a small set of words, phrases or hashtags.

    Matching is case-insensitive and whole-word: ``#AI`` matches ``#ai,`` but not ``#AIR``.
    """
    return posts.filter(has_keyword("text", keywords))


def matched_topics() -> Column:
    """Return the distinct topics in a post's ``matches``."""
    return F.array_distinct("matches.topic")


class TopicRules:
    """Tracked terms (``term_id``, ``topic``, ``keyword``, ``lang``) indexed for matching.

    Keywords match as in ``match_keywords``; a rule without a language applies to all languages.
    Each rule is indexed by its keyword's longest word, so a post is tested only against rules that
    share a word with it and the cost per post does not grow with the total number of rules.
    """

    def __init__(self, terms: DataFrame):
        rules = terms.filter("keyword <> ''").select(
            "term_id",
            "topic",
            F.coalesce("lang", F.lit("")).alias("lang"),
            pad_symbols(fold_case("keyword")).alias("padded"),
        )
        words_with_length = F.transform(
            F.split("padded", " "),
            lambda word: F.struct(F.length(word), word.alias("word")),
        )
        grouped = rules.groupBy(F.array_max(words_with_length).word.alias("word"))
        self._index = WordIndex(
            grouped.agg(F.collect_list(F.struct(*rules.columns)).alias("entry"))
        )
        self.is_inline = self._index.is_inline

    def with_matches(self, posts: DataFrame) -> DataFrame:
        """Add ``matches``, the rules that a post's ``text`` and ``lang`` satisfy."""

        def is_satisfied(rule: Column) -> Column:
            language_matches = (rule.lang == "") | (rule.lang == F.col("lang"))
            return language_matches & F.contains("_padded", rule.padded)

        padded = compute_once(
            posts, "_padded", pad_symbols(fold_case(F.coalesce("text", F.lit(""))))
        )
        words = F.array_distinct(F.split("_padded", " "))
        candidates = self._index.with_known(padded, words, "_filed")
        matches = F.filter(F.flatten("_filed.entry"), is_satisfied)
        return compute_once(candidates, "matches", matches).drop("_padded", "_filed")

    def matching(self, posts: DataFrame) -> DataFrame:
        """Keep the posts that satisfy any rule, with their ``matches``."""
        return self.with_matches(posts).filter(F.size("matches") > 0)

    def by_topic(self, posts: DataFrame) -> DataFrame:
        """Return one row per post and matched ``topic``, regardless of how many rules match."""
        return explode_topics(self.with_matches(posts))


def explode_topics(matched_posts: DataFrame) -> DataFrame:
    """Explode each post into one row per distinct matched ``topic`` and drop ``matches``."""
    return matched_posts.withColumn("topic", F.explode(matched_topics())).drop(
        "matches"
    )


def route_posts(search_results: DataFrame, rules: TopicRules) -> DataFrame:
    """Return one row per post and topic, with the matching rule count and lowest ``term_id``.

    Post columns come from the latest fetch that matched.
    """
    post = F.struct("text", "created_at", "author_id", "lang").alias("post")
    return (
        rules.with_matches(search_results)
        .select("post_id", "fetched_at", post, F.inline("matches"))
        .groupBy("post_id", "topic")
        .agg(
            F.size(F.collect_set("term_id")).cast("long").alias("matched_terms"),
            F.min("term_id").alias("first_term_id"),
            F.max_by("post", "fetched_at").alias("post"),
        )
        .select("post_id", "topic", "matched_terms", "first_term_id", "post.*")
    )
