"""Deduplicate a stream of decoded messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.functions.clock import SECONDS_PER_HOUR, MICROS_PER_SECOND, period_index
from postpulse.operators.frames import union_by_name
from postpulse.operators.joins import lookup_join
from postpulse.operators.ordering import top_n_per_group
from postpulse.sources.versions import TimeIndexedTable
from postpulse.sources.workspace import cached
from postpulse.streaming.live import PublishingJob

_ARRIVAL_ORDER = ("broker_time", *schemas.POSITION_COLUMNS)


class MessageDeduplicator:
    """Drops each message whose ID was last seen at most ``ttl_seconds`` earlier.

    Unlike ``dropDuplicatesWithinWatermark``, every duplicate refreshes the TTL. Messages are
    therefore bucketed into periods of one TTL. Only the first message per ID and period can be
    kept, and it is selected before the shuffle, even for hot keys. Each batch stores only the first
    and last arrival time per ID and period, which later batches read only within the TTL.

    Messages with a null ID are always kept. An out-of-order message within the TTL of a later,
    already processed message with the same ID is treated as the duplicate, so at most one is kept.
    """

    def __init__(
        self, spark: SparkSession, folder: str, ttl_seconds: int = SECONDS_PER_HOUR
    ):
        self._memory = ttl_seconds
        self.seen = TimeIndexedTable(
            spark, f"{folder}/seen", "id STRING, first BIGINT, last BIGINT"
        )

    def passing(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the deduplicated batch. Retries give the same result. Cache the batch first."""
        arrival_micros = F.unix_micros("broker_time")
        ttl_micros = self._memory * MICROS_PER_SECOND
        time_bounds = F.min(arrival_micros).alias("first"), F.max(arrival_micros).alias(
            "last"
        )
        min_arrival, max_arrival = batch.agg(*time_bounds).first()
        if min_arrival is None:
            return batch
        period = period_index("broker_time", self._memory)
        keyed_messages = batch.filter("id IS NOT NULL").withColumn("period", period)
        self.seen.append(
            keyed_messages.groupBy("id", "period").agg(*time_bounds),
            batch_id,
            max_arrival,
        )

        batch_state = self.seen.snapshot(batch_id)
        dedup_ranges = batch_state.withColumn("first", F.col("first") + 1)
        if self.seen.clock(batch_id - 1) >= min_arrival - ttl_micros:
            unexpired_state = self.remembered(min_arrival, batch_id - 1)
            prior_state = lookup_join(
                unexpired_state, batch_state.select("id"), ["id"], "left_semi"
            )
            dedup_ranges = union_by_name(
                dedup_ranges,
                prior_state.withColumn("first", F.col("first") - ttl_micros),
            )
        in_dedup_range = arrival_micros.between(
            F.col("first"), F.col("last") + ttl_micros
        )
        deduplicated = top_n_per_group(
            keyed_messages, ["id", "period"], _ARRIVAL_ORDER, 1
        ).join(
            dedup_ranges.withColumnRenamed("id", "seen_id"),
            (F.col("id") == F.col("seen_id")) & in_dedup_range,
            "left_anti",
        )
        return batch.filter("id IS NULL").union(deduplicated.select(batch.columns))

    def remembered(self, as_of_micros: int, up_to: int) -> DataFrame:
        """Return the state written through batch ``up_to`` that is unexpired at ``as_of_micros``."""
        cutoff = as_of_micros - self._memory * MICROS_PER_SECOND
        return self.seen.since(cutoff, up_to).filter(F.col("last") >= cutoff)


class DeduplicatedMessages(PublishingJob):
    """Appends each message kept by ``MessageDeduplicator`` to a table, exactly once."""

    minds_order = True

    def __init__(
        self, spark: SparkSession, folder: str, ttl_seconds: int = SECONDS_PER_HOUR
    ):
        super().__init__(spark, folder)
        self.repeats = MessageDeduplicator(spark, self.folder, ttl_seconds)
        self._messages = self.table("messages", f"{schemas.ARRIVAL}, {schemas.POST}")

    def publish(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self._messages.write(self.repeats.passing(batch, batch_id), batch_id)

    def read(self) -> DataFrame:
        return self._messages.appended()
