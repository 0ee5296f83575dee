"""Graph analysis of mentions and reposts between accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions import aggregates as agg
from postpulse.functions.entities import (
    mentions,
    has_repost_source,
    extract_repost_source,
)
from postpulse.functions.labels import NEGATIVE, dominant_sentiment
from postpulse.operators.communities import detect_communities
from postpulse.operators.frames import union_by_name, compute_once
from postpulse.operators.graphs import page_rank, shortest_paths
from postpulse.operators.joins import fits_broadcast, lookup_join
from postpulse.operators.ordering import top_n
from postpulse.operators.scoring import Lexicon, score
from postpulse.reports.entities import accounts_by_name
from postpulse.sources.workspace import checkpoint, materialize


def _build_account_edges(
    mention_rows: DataFrame, accounts: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Build ``author_id`` to ``account_id`` edges weighted by mention count, without self-loops."""
    counts = mention_rows.groupBy("author_id", "name").agg(agg.count("weight"))
    account_ids = accounts_by_name(accounts).select("name", "account_id")
    edges = lookup_join(
        counts if can_broadcast else checkpoint(counts),
        account_ids,
        ["name"],
        small=can_broadcast,
    )
    return edges.filter("author_id <> account_id")


def _with_mentions(posts: DataFrame) -> DataFrame:
    """Replace ``text`` with ``names``, the distinct usernames that each post mentions."""
    return compute_once(posts, "names", F.array_distinct(mentions("text"))).drop("text")


def _build_mention_edges(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build edges from known authors to accounts they mention or repost, weighted by post count."""
    can_broadcast = fits_broadcast(accounts)
    edges = _build_account_edges(
        posts.withColumn("name", F.explode("names")), accounts, can_broadcast
    )
    known_author_edges = lookup_join(
        edges, accounts.select("author_id"), ["author_id"], "left_semi", can_broadcast
    )
    return known_author_edges.selectExpr(
        "author_id AS src", "account_id AS dst", "weight"
    )


def influence(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute each account's PageRank and in-degree in the mention graph."""
    edges = _build_mention_edges(_with_mentions(posts), accounts).drop("weight")
    ranks = page_rank(accounts.selectExpr("author_id AS id"), edges)
    return ranks.toDF("author_id", "mentioned_by", "influence")


def compute_negative_reach(
    posts: DataFrame, accounts: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Find shortest paths along Negative reposts from the account with the most such reposters."""
    negative_reposts = (
        score(
            posts.filter(F.isnotnull("author_id") & has_repost_source("text")), lexicon
        )
        .filter(F.col("sentiment") == NEGATIVE)
        .select("author_id", extract_repost_source("text").alias("name"))
    )
    repost_edges = _build_account_edges(
        negative_reposts, accounts, fits_broadcast(accounts)
    )
    edges = materialize(
        repost_edges.selectExpr("account_id AS src", "author_id AS dst")
    )
    out_degrees = edges.groupBy(F.col("src").alias("id")).agg(agg.count("reposters"))
    source = top_n(out_degrees, [F.desc("reposters"), "id"], 1)
    return shortest_paths(edges, source).toDF("author_id", "hops", "reached_via")


def camps(
    scored_posts: DataFrame, accounts: DataFrame, resolution: float = 1.0
) -> DataFrame:
    """Assign each account in the mention graph to a community, with its size and sentiment.

    ``camp`` identifies a community by its lowest author id. ``inside_share`` is the fraction of its
    members' mentions that stay within it. Sentiment is aggregated over all of its members' posts.
    """
    posts = materialize(_with_mentions(scored_posts).drop("post_id", "subjectivity"))
    edges = checkpoint(_build_mention_edges(posts, accounts))
    assignments = checkpoint(detect_communities(edges, resolution=resolution))
    can_broadcast = fits_broadcast(assignments)

    def with_community(
        df: DataFrame, join_key: str, output_column: str = "community"
    ) -> DataFrame:
        return lookup_join(
            df,
            assignments.toDF(join_key, output_column),
            [join_key],
            small=can_broadcast,
        )

    community_edges = with_community(with_community(edges, "src"), "dst", "mentioned")
    internal_weight = agg.sum_if(F.col("mentioned") == F.col("community"), "weight")
    community_stats = checkpoint(
        union_by_name(assignments, community_edges, with_community(posts, "author_id"))
        .groupBy("community")
        .agg(
            F.min("id").alias("camp"),
            F.count("id").alias("camp_size"),
            (internal_weight / F.sum("weight")).alias("inside_share"),
            F.count("sentiment").alias("camp_posts"),
            *agg.label_counts(),
            F.avg("polarity").alias("camp_polarity"),
        )
    )
    enriched = lookup_join(
        assignments.withColumnRenamed("id", "author_id"), community_stats, ["community"]
    )
    return enriched.drop("community").select("*", dominant_sentiment())
