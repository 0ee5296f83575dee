"""The latest record per post, upserted from incremental loads of search results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.schemas import column_names
from postpulse.sources.versions import UpsertTable

_LATEST_FIELDS = """
    text STRING, created_at TIMESTAMP, author_id BIGINT, lang STRING,
    repost_count BIGINT, reply_count BIGINT, like_count BIGINT, quote_count BIGINT"""
_SCHEMA = f"post_id BIGINT, {_LATEST_FIELDS}, first_fetched_at TIMESTAMP, last_fetched_at TIMESTAMP"


class CurrentPostsTable(UpsertTable):
    """The latest version of each post, with its first and last fetch timestamps.

    Merges always keep the most recently fetched record, so loads are idempotent and may arrive in
    any order. The table is merge-on-read: each load writes only its own posts. After
    ``compact_every`` loads, a load is compacted together with all earlier ones.
    """

    def __init__(self, spark: SparkSession, path: str, compact_every: int = 32):
        super().__init__(spark, path, _SCHEMA, ["post_id"], compact_every)

    def merge(self, search_results: DataFrame) -> None:
        """Atomically upsert a load of search results."""
        updates = search_results.select(
            "*",
            "public_metrics.*",
            F.col("fetched_at").alias("first_fetched_at"),
            F.col("fetched_at").alias("last_fetched_at"),
        )
        self.update(self.resolve(updates), self.next_version())

    def read(self) -> DataFrame:
        """Return the latest record for each post."""
        return self.current()

    def resolve(self, history: DataFrame) -> DataFrame:
        return (
            history.groupBy("post_id")
            .agg(
                F.max_by(
                    F.struct(*column_names(_LATEST_FIELDS)), "last_fetched_at"
                ).alias("latest"),
                F.min("first_fetched_at").alias("first_fetched_at"),
                F.max("last_fetched_at").alias("last_fetched_at"),
            )
            .select("*", "latest.*")
            .select(self.columns)
        )
