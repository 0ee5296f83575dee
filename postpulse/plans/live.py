"""Streaming views. Each replays the data directory's log unless ``follow`` specifies a source."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators.codec import decode_messages
from postpulse.operators.scoring import score
from postpulse.operators.search import explode_topics
from postpulse.plans.inputs import Inputs
from postpulse.reports.dashboard import FEED_POSTS
from postpulse.sources.replay import Replay
from postpulse.sources.transport import Source
from postpulse.sources.triggers import EVERY_MINUTE, Trigger
from postpulse.sources.workspace import new_scratch_path
from postpulse.streaming.alerts import NegativeAlerts
from postpulse.streaming.dashboard import LiveDashboard
from postpulse.streaming.intake import (
    IDENTITY_TRANSFORM,
    StagedStream,
    RowTransform,
    read_posts,
    make_scoring_transform,
)
from postpulse.streaming.labeling import PointInTimeScores
from postpulse.streaming.live import LiveJob
from postpulse.streaming.repeats import DeduplicatedMessages
from postpulse.streaming.reposts import RepostMatches
from postpulse.streaming.sessions import AuthorSessions
from postpulse.streaming.statistics import RunningDistinctCounts, RunningStatistics
from postpulse.streaming.streaks import NegativeStreaks
from postpulse.streaming.trends import HashtagLeaderboard, LiveTrend


@dataclass(frozen=True)
class StreamConfig:
    """A streaming view's source, trigger, and folder for checkpoints and output."""

    source: Source
    folder: str
    trigger: Trigger = EVERY_MINUTE


class _MessageFeed:
    """The decoded message stream (live or replayed) and working folder for one view."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        follow: StreamConfig | None,
        least_batches: int = 2,
    ):
        self.inputs = Inputs(spark, data_dir)
        self.folder = follow.folder if follow else new_scratch_path(spark, "live")
        self._follow = follow
        if follow:
            self.messages = read_posts(spark, follow.source, follow.folder)
        else:
            self._replay = self.inputs.message_replay(least_batches)
            self.messages = decode_messages(self._replay.stream)

    def scored_through(self, job: LiveJob) -> DataFrame:
        """Run a job on the scored messages and return its final result."""
        return self.through(job, make_scoring_transform(self.inputs.lexicon()))

    def through(
        self, job: LiveJob, transform: RowTransform = IDENTITY_TRANSFORM
    ) -> DataFrame:
        """Run a job on the transformed messages and return its final result."""
        if self._follow:
            job.follow(self.messages, self._follow.trigger, transform)
        elif transform.needs_batches:
            staged = StagedStream(self.messages, transform, f"{self.folder}/relay")
            self._replay.run(
                lambda trigger: [
                    staged.start(trigger),
                    job.start(staged.stream(), trigger),
                ]
            )
        else:
            self._replay.run(
                lambda trigger: [job.start(transform.apply(self.messages), trigger)]
            )
        return job.read()


def stream_running_stats(
    spark: SparkSession, data_dir: str, follow: StreamConfig | None = None
) -> DataFrame:
    """Compute the running count and mean scores per label."""
    feed = _MessageFeed(spark, data_dir, follow, least_batches=3)
    return feed.scored_through(RunningStatistics(spark, feed.folder))


def stream_approx_distinct_posts(
    spark: SparkSession, data_dir: str, follow: StreamConfig | None = None
) -> DataFrame:
    """Compute running approximate distinct counts of posts and authors per label."""
    feed = _MessageFeed(spark, data_dir, follow)
    return feed.scored_through(RunningDistinctCounts(spark, feed.folder))


def live_dashboard_metrics(
    spark: SparkSession, data_dir: str, follow: StreamConfig | None = None
) -> DataFrame:
    """Compute metrics over the latest 1,000 messages, refreshed every micro-batch."""
    feed = _MessageFeed(spark, data_dir, follow)
    return feed.through(LiveDashboard(spark, feed.folder, feed.inputs.lexicon()))


def live_dashboard_feed(
    spark: SparkSession, data_dir: str, follow: StreamConfig | None = None
) -> DataFrame:
    """Return the feed of the latest 20 messages, refreshed every micro-batch."""
    feed = _MessageFeed(spark, data_dir, follow)
    job = LiveDashboard(spark, feed.folder, feed.inputs.lexicon(), FEED_POSTS)
    feed.through(job)
    return job.published.feed().drop("polarity_shown")


def stream_hourly_trend(
    spark: SparkSession, data_dir: str, follow: StreamConfig | None = None
) -> DataFrame:
    """Aggregate sentiment in hourly event-time windows, accepting posts up to two hours late."""
    feed = _MessageFeed(spark, data_dir, follow)
    return feed.scored_through(LiveTrend(spark, feed.folder))


def stream_topic_sliding_trend(
    spark: SparkSession, data_dir: str, follow: StreamConfig | None = None
) -> DataFrame:
    """Aggregate sentiment per tracked topic in one-hour windows that slide every 15 minutes."""
    feed = _MessageFeed(spark, data_dir, follow)
    rules = feed.inputs.topic_rules()
    lexicon = feed.inputs.lexicon()
    transform = RowTransform(
        lambda posts: explode_topics(score(rules.matching(posts), lexicon)),
        needs_batches=not (rules.is_inline and lexicon.is_inline),
    )
    job = LiveTrend(spark, feed.folder, slide="15 minutes", keys=["topic"])
    return feed.through(job, transform).drop("avg_subjectivity")


def stream_hashtag_leaders(
    spark: SparkSession, data_dir: str, follow: StreamConfig | None = None
) -> DataFrame:
    """Return the top ten hashtags per day with their label counts."""
    feed = _MessageFeed(spark, data_dir, follow)
    return feed.scored_through(HashtagLeaderboard(spark, feed.folder))


def stream_dedupe_posts(
    spark: SparkSession, data_dir: str, follow: StreamConfig | None = None
) -> DataFrame:
    """Deduplicate messages, dropping any whose post ID was seen in the preceding hour."""
    feed = _MessageFeed(spark, data_dir, follow)
    return feed.through(DeduplicatedMessages(spark, feed.folder))


def stream_negative_alerts(
    spark: SparkSession, data_dir: str, follow: StreamConfig | None = None
) -> DataFrame:
    """Aggregate each tracked topic by hour, alerting once for each mostly Negative hour."""
    feed = _MessageFeed(spark, data_dir, follow)
    job = NegativeAlerts(
        spark, feed.folder, feed.inputs.lexicon(), feed.inputs.topic_rules()
    )
    return feed.through(job)


def stream_author_sessions(
    spark: SparkSession, data_dir: str, follow: StreamConfig | None = None
) -> DataFrame:
    """Aggregate sentiment per author session, using a 30-minute inactivity gap."""
    feed = _MessageFeed(spark, data_dir, follow)
    return feed.scored_through(AuthorSessions(spark, feed.folder))


def stream_negative_streaks(
    spark: SparkSession, data_dir: str, follow: StreamConfig | None = None
) -> DataFrame:
    """Find streaks of three or more consecutive Negative messages by the same author."""
    feed = _MessageFeed(spark, data_dir, follow)
    job = NegativeStreaks(spark, feed.folder, feed.inputs.lexicon())
    return feed.through(job)


def stream_score_with_lexicon_edits(
    spark: SparkSession, data_dir: str, follow: StreamConfig | None = None
) -> DataFrame:
    """Score each message with the lexicon as of the message's arrival time."""
    feed = _MessageFeed(spark, data_dir, follow)
    read_edits = partial(feed.inputs.table, "lexicon_edits")
    job = PointInTimeScores(
        spark, feed.folder, feed.inputs.table("lexicon"), read_edits
    )
    return feed.through(job)


def stream_repost_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join reposts in the search results to their originals and compute the delay between them."""
    inputs = Inputs(spark, data_dir)
    folder = new_scratch_path(spark, "live")
    search_results = inputs.texts("search_results").select(
        "post_id", "author_id", "text", "fetched_at"
    )
    replay = Replay(search_results, "fetched_at")
    job = RepostMatches(spark, folder, inputs.lexicon(), inputs.table("accounts"))
    replay.run(lambda trigger: [job.start(replay.stream, trigger)])
    return job.read()
