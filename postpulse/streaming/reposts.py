"""Match reposts to their original posts as both are fetched."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.clock import SECONDS_PER_HOUR, MICROS_PER_SECOND
from postpulse.functions.entities import is_repost, format_repost
from postpulse.functions.expressions import div
from postpulse.operators.frames import union_by_name
from postpulse.operators.joins import fits_broadcast, lookup_join, tiled_join
from postpulse.operators.scoring import Lexicon, score
from postpulse.session import ROWS_PER_JOIN_TASK
from postpulse.sources.versions import TimeIndexedTable
from postpulse.sources.workspace import cached
from postpulse.streaming.live import PublishingJob

_OCCURRENCE_SCHEMA = (
    "form BINARY, is_original BOOLEAN, post_id BIGINT, sentiment STRING, seen BIGINT"
)
_MATCH_SCHEMA = (
    "original_id BIGINT, repost_id BIGINT, sentiment STRING, delay_seconds DOUBLE"
)
_BUCKETS_PER_HORIZON = 360


class RepostMatches(PublishingJob):
    """Matches each fetched repost with the originals fetched up to ``horizon`` seconds before it.

    A repost contains its original's text but not its ID, so each fetch is recorded once, keyed by
    a hash of the text its repost would have. A batch reads only the records that share one of its
    hashes and fall within the horizon of its fetch times, so batches may arrive in any order. A
    stream-stream join would produce a quadratic number of pairs for frequently fetched posts.
    ``accounts`` is used as of job start.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lexicon: Lexicon,
        accounts: DataFrame,
        horizon: int = 6 * SECONDS_PER_HOUR,
    ):
        super().__init__(spark, folder)
        self._lexicon = lexicon
        self._usernames = accounts.select("author_id", "username")
        self._few_accounts = fits_broadcast(self._usernames)
        self._horizon = horizon * MICROS_PER_SECOND
        self._noted = TimeIndexedTable(
            spark, f"{self.folder}/sightings", _OCCURRENCE_SCHEMA
        )
        self._matches = self.table("matches", _MATCH_SCHEMA)

    def publish(self, batch: DataFrame, batch_id: int) -> None:
        fetch_time = F.unix_micros("fetched_at")
        min_time, max_time = batch.agg(F.min(fetch_time), F.max(fetch_time)).first()
        if min_time is None:
            return
        self._noted.append(self._sightings(batch), batch_id, max_time)
        occurrences = self._noted.snapshot(batch_id)
        if self._noted.clock(batch_id - 1) >= min_time - self._horizon:
            lookback = F.when(F.col("is_original"), self._horizon).otherwise(0)
            history = self._noted.since(min_time - self._horizon, batch_id - 1)
            candidates = history.filter(
                (F.col("seen") + lookback).between(min_time, max_time + self._horizon)
            )
            text_hashes = occurrences.select("form").distinct()
            occurrences = union_by_name(
                occurrences, lookup_join(candidates, text_hashes, ["form"], "left_semi")
            )
        with cached(occurrences):
            join = (
                tiled_join
                if occurrences.count() > ROWS_PER_JOIN_TASK.of(self.spark)
                else _inner_join
            )
            pairs = join(
                self._reposts(occurrences),
                self._originals(occurrences),
                ["form", "period"],
            )
            self._matches.write(self._within_horizon(pairs), batch_id)

    def read(self) -> DataFrame:
        """Return each original-repost pair found so far, with the minimum delay between fetches."""
        return _min_delay_per_pair(self._matches.appended())

    def _sightings(self, batch: DataFrame) -> DataFrame:
        """Expand fetches into candidate originals (known authors only) and candidate reposts."""

        def build_candidate(is_original: bool, repost_text: Column) -> Column:
            digest = F.unhex(F.sha2(repost_text, 256))
            return F.struct(
                digest.alias("form"), F.lit(is_original).alias("is_original")
            )

        with_usernames = lookup_join(
            batch, self._usernames, ["author_id"], "left", self._few_accounts
        )
        candidates = F.array(
            build_candidate(True, format_repost("username", "text")),
            build_candidate(False, F.when(is_repost("text"), F.col("text"))),
        )
        occurrences = score(with_usernames, self._lexicon).select(
            F.inline(candidates),
            "post_id",
            "sentiment",
            F.unix_micros("fetched_at").alias("seen"),
        )
        return occurrences.filter("form IS NOT NULL")

    def _periods(self, fetch_time: Column) -> tuple[Column, Column, Column]:
        """Return join keys for a time's short bucket, horizon-length window and next window."""

        def period_key(length: int, time: Column) -> Column:
            return F.array(F.lit(length), div(time, length))

        bucket = period_key(self._horizon // _BUCKETS_PER_HORIZON, fetch_time)
        return (
            bucket,
            period_key(self._horizon, fetch_time),
            period_key(self._horizon, fetch_time + self._horizon),
        )

    def _originals(self, occurrences: DataFrame) -> DataFrame:
        """Return each original's ``fetches``, keyed by every ``period`` in which reposts need them.

        A repost needs all fetch times from its own bucket, but only the latest from earlier ones.
        """
        bucket, _, _ = self._periods(F.col("seen"))
        latest_fetch = F.array_max("fetches")
        periods = F.array(*self._periods(latest_fetch))
        is_bucket = F.col("place") == 0
        return (
            occurrences.filter("is_original")
            .groupBy("form", F.col("post_id").alias("original_id"), "sentiment", bucket)
            .agg(F.collect_set("seen").alias("fetches"))
            .select("*", F.posexplode(periods).alias("place", "period"))
            .filter(~is_bucket | (F.size("fetches") > 1))
            .withColumn(
                "fetches",
                F.when(is_bucket, F.col("fetches")).otherwise(F.array(latest_fetch)),
            )
            .select("form", "period", "original_id", "sentiment", "fetches")
        )

    def _reposts(self, occurrences: DataFrame) -> DataFrame:
        bucket, window, _ = self._periods(F.col("seen"))
        return (
            occurrences.filter("NOT is_original")
            .select("form", F.col("post_id").alias("repost_id"), "seen")
            .distinct()
            .withColumn("period", F.explode(F.array(bucket, window)))
        )

    def _within_horizon(self, pairs: DataFrame) -> DataFrame:
        repost_time = F.col("seen")
        delay = repost_time - F.array_max(
            F.filter("fetches", lambda fetch_time: fetch_time <= repost_time)
        )
        delays = pairs.withColumn("delay_seconds", delay / MICROS_PER_SECOND)
        min_delays = _min_delay_per_pair(delays.filter("original_id <> repost_id"))
        return min_delays.filter(
            F.col("delay_seconds") <= self._horizon / MICROS_PER_SECOND
        )


def _inner_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    return left.join(right, keys)


def _min_delay_per_pair(matches: DataFrame) -> DataFrame:
    pairs = matches.groupBy("original_id", "repost_id", "sentiment")
    return pairs.agg(F.min("delay_seconds").alias("delay_seconds"))
