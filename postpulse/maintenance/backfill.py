"""Batch scoring of a retained message log into replaceable daily partitions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from postpulse import schemas
from postpulse.functions import aggregates as agg
from postpulse.functions.clock import is_on_date, utc_day
from postpulse.operators.codec import decode_messages
from postpulse.operators.scoring import Lexicon, enrich
from postpulse.sources.versions import VersionedTable


class ScoredPostsTable:
    """Scored posts partitioned by ``ingest_date``.

    Rewriting a day atomically overwrites its partition and leaves all others unchanged.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(
            spark, path, f"{schemas.SCORED_POST}, ingest_date DATE"
        )

    def backfill(self, messages: DataFrame, lexicon: Lexicon) -> None:
        """Score the messages and overwrite their daily partitions. Input must cover whole days."""
        scored = enrich(decode_messages(messages), lexicon)
        with_ingest_date = scored.withColumn("ingest_date", utc_day("broker_time"))
        self._table.write(
            with_ingest_date, self._table.next_version(), partition_by="ingest_date"
        )

    def redo(self, messages: DataFrame, lexicon: Lexicon, ingest_date: date) -> None:
        """Reprocess one day of the log."""
        self.backfill(messages.filter(is_on_date("broker_time", ingest_date)), lexicon)

    def read(self) -> DataFrame:
        """Read the latest version of every partition."""
        return self._table.partitions("ingest_date")

    def summary(self) -> DataFrame:
        """Return counts and mean scores per ingest date and sentiment."""
        return (
            self.read()
            .groupBy("ingest_date", "sentiment")
            .agg(
                agg.count("messages"),
                agg.distinct("id", "distinct_posts"),
                *agg.mean_scores(),
            )
        )
