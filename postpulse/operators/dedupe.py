"""Deduplicate the repeated deliveries caused by overlapping polls to one row per post.

Every function here reduces map-side first, so each task shuffles at most one row per post, however
many times it was delivered.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions import aggregates as agg
from postpulse.operators.ordering import top_n_per_group

# Order deliveries by ingest time; the other columns break ties deterministically.
_DELIVERY_ORDER = (
    "timestamp",
    "text",
    "created_at",
    "author_id",
    "lang",
    "polarity",
    "subjectivity",
)


def deduplicate_deliveries(posts: DataFrame) -> DataFrame:
    """Keep the earliest row per id. Rows with a null id cannot be deduplicated and are all kept."""
    order_by = [
        F.asc_nulls_last(name) for name in _DELIVERY_ORDER if name in posts.columns
    ]
    earliest = top_n_per_group(posts.filter("id IS NOT NULL"), ["id"], order_by, 1)
    return posts.filter("id IS NULL").unionByName(earliest.drop("position"))


def deduplicate_with_counts(posts: DataFrame) -> DataFrame:
    """Deduplicate like ``deduplicate_deliveries`` and add each post's ``deliveries`` count."""
    order_columns = [name for name in _DELIVERY_ORDER if name in posts.columns]
    nulls_last_keys = [
        field for name in order_columns for field in (F.isnull(name), name)
    ]
    other_columns = [name for name in posts.columns if name not in order_columns]
    deduplicated = (
        posts.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            F.min(F.struct(*nulls_last_keys, *other_columns)).alias("earliest"),
            agg.count("deliveries"),
        )
        .select(*(f"earliest.{name}" for name in posts.columns), "deliveries")
    )
    return deduplicated.unionByName(
        posts.filter("id IS NULL").withColumn("deliveries", F.lit(1))
    )


def get_latest_fetches(search_results: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``post_id`` and ``columns`` from each post's latest fetch."""
    return _select_fetch_per_post(
        search_results, F.max_by(F.struct(*columns), "fetched_at")
    )


def get_first_fetches(search_results: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``post_id`` and ``columns`` from each post's earliest fetch."""
    return _select_fetch_per_post(
        search_results, F.min_by(F.struct(*columns), "fetched_at")
    )


def _select_fetch_per_post(search_results: DataFrame, fetch_agg: Column) -> DataFrame:
    return (
        search_results.groupBy("post_id")
        .agg(fetch_agg.alias("fetch"))
        .select("post_id", "fetch.*")
    )
