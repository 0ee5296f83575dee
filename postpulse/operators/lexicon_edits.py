"""Analysts' changes to the lexicon: checking them, merging them and scoring as of a moment."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.operators.frames import union_by_name
from postpulse.operators.scoring import WEIGHT_COLUMNS, score_readings, with_tokens
from postpulse.operators.word_index import WordIndex


def _rejection_reason() -> Column:
    """Why an edit cannot be applied, or null. NaN sorts above every number and so fails a bound."""

    def fails(test: Column) -> Column:
        return ~F.equal_null(test, F.lit(True))

    kind = F.col("edit_kind")
    intensity = F.col("intensity")
    return (
        F.when(fails(F.col("word") != ""), "no_word")
        .when(kind == "drop", None)
        .when(fails(kind == "set"), "unknown_kind")
        .when(fails(F.col("polarity").between(-1, 1)), "bad_polarity")
        .when(fails(F.col("subjectivity").between(0, 1)), "bad_subjectivity")
        .when(fails((intensity > 0) & (intensity < math.inf)), "bad_intensity")
    )


def rejected_edits(edits: DataFrame) -> DataFrame:
    """The edits that cannot be applied, untouched and with a ``reason``."""
    return edits.withColumn("reason", _rejection_reason()).filter("reason IS NOT NULL")


def _build_word_versions(lexicon: DataFrame, edits: DataFrame) -> DataFrame:
    """Every ``version`` that each ``word`` has had, as a struct that sorts by precedence.

    The lexicon's own version has neither a time nor an edit, and a dropped word has no weights.
    """
    valid = edits.filter(F.isnull(_rejection_reason())).withColumn(
        "word", F.lower("word")
    )
    weights = F.when(
        ~F.equal_null("edit_kind", F.lit("drop")), F.struct(*WEIGHT_COLUMNS)
    )
    since = F.unix_micros("edited_at")
    version = F.struct(since.alias("since"), "edit_id", weights.alias("weights"))
    return union_by_name(lexicon, valid).select("word", version.alias("version"))


def revise_lexicon(lexicon: DataFrame, edits: DataFrame) -> DataFrame:
    """The lexicon after each word's last valid edit, whose id is kept as ``last_edit_id``."""
    return (
        _build_word_versions(lexicon, edits)
        .groupBy("word")
        .agg(F.max("version").alias("last"))
        .filter("last.weights IS NOT NULL")
        .select("word", "last.weights.*", F.col("last.edit_id").alias("last_edit_id"))
    )


def score_as_of(
    posts: DataFrame, lexicon: DataFrame, edits: DataFrame, time: str
) -> DataFrame:
    """Score each post by the lexicon as the edits had left it at the post's own ``time``.

    Every word carries its history, so one pass serves all versions of the lexicon.
    """
    history = F.sort_array(F.collect_list("version"), asc=False).alias("entry")
    histories = WordIndex(
        _build_word_versions(lexicon, edits).groupBy("word").agg(history)
    )

    def has_begun(version: Column) -> Column:
        return F.coalesce(version.since <= F.unix_micros(time), F.lit(True))

    def as_of_post(known: Column) -> Column:
        return known.withField(
            "entry", F.get(F.filter(known.entry, has_begun), 0).weights
        )

    in_force = F.filter(
        F.transform("known", as_of_post), lambda known: F.isnotnull(known.entry)
    )
    looked_up = histories.with_known(with_tokens(posts), "tokens")
    read = looked_up.withColumn("reading", F.struct("tokens", in_force.alias("known")))
    return score_readings(read).drop("tokens", "known")
