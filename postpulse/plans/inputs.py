"""Load job inputs from the tables in a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators.codec import decode_messages
from postpulse.operators.dedupe import deduplicate_deliveries, get_latest_fetches
from postpulse.operators.scoring import Lexicon
from postpulse.operators.search import TopicRules
from postpulse.reports.dashboard import StoredDashboard
from postpulse.sources.replay import Replay
from postpulse.sources.scored import read_scored
from postpulse.sources.tables import read_table, read_text_table, table_path
from postpulse.sources.transport import LINE_LOG, TOPIC_FOLDER, Source


@dataclass(frozen=True)
class Inputs:
    """Readers for a data directory, bound to a Spark session."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a table without transforming it."""
        return read_table(self.spark, self.data_dir, name)

    def texts(self, name: str) -> DataFrame:
        """Read a table for a job that processes the text of every row."""
        return read_text_table(self.spark, self.data_dir, name)

    def lexicon(self) -> Lexicon:
        """Load the lexicon for scoring."""
        return Lexicon(self.table("lexicon"))

    def topic_rules(self) -> TopicRules:
        """Load the tracked terms as topic matching rules."""
        return TopicRules(self.table("tracked_terms"))

    def archive(self) -> DataFrame:
        """Read all archived deliveries with their sentiment label and event time."""
        return read_scored(self.spark, table_path(self.data_dir, "post_archive"))

    def dashboard(self) -> StoredDashboard:
        """Return a dashboard over the latest archived deliveries."""
        return StoredDashboard(self.spark, table_path(self.data_dir, "post_archive"))

    def archived_posts(self) -> DataFrame:
        """Read the archive with duplicate deliveries removed."""
        return deduplicate_deliveries(self.archive())

    def fetched_posts(self, *columns: str) -> DataFrame:
        """Return the given columns from the latest search result for each post."""
        return get_latest_fetches(self.table("search_results"), columns)

    def messages(self) -> DataFrame:
        """Read and decode the message log."""
        return decode_messages(self.texts("topic_messages"))

    def topic(self) -> Source:
        """Return the message log as a topic source that starts at the earliest offset."""
        return Source(
            TOPIC_FOLDER, table_path(self.data_dir, "topic_messages"), start="oldest"
        )

    def message_replay(self, min_batches: int = 2) -> Replay:
        """Return a replay that streams the message log in arrival order."""
        return Replay(self.texts("topic_messages"), "broker_time", min_batches)

    def line_feed(self) -> Source:
        """Return the socket line log as a source that starts at the earliest line."""
        return Source(
            LINE_LOG, table_path(self.data_dir, "socket_lines"), start="oldest"
        )
