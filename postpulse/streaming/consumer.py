"""Consumer that decodes, cleans, scores and stores posts from a topic or JSON Lines source."""

import math
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postpulse import schemas
from postpulse.functions.payloads import encode_json_object
from postpulse.operators.outside_scorer import Scorer, score_with
from postpulse.operators.scoring import Lexicon, enrich
from postpulse.reports.dashboard import monitor_view
from postpulse.sources import triggers
from postpulse.sources.files import Folder
from postpulse.sources.scored import append_scored, read_stored
from postpulse.sources.transport import Source
from postpulse.sources.triggers import (
    IMMEDIATE,
    AVAILABLE_NOW,
    EVERY_MINUTE,
    Trigger,
    await_all,
)
from postpulse.streaming.intake import StagedStream, RowTransform, read_posts
from postpulse.streaming.statistics import RunningStatistics

CONSOLE = "console"

_PRINT_CHUNK_SIZE = 10_000

_SinkStarter = Callable[[Trigger], StreamingQuery]


@dataclass(frozen=True)
class Consumer:
    """Scores each post once and appends it to ``table``, partitioned by ingest date.

    With multiple sinks, posts are scored on arrival and staged in a journal under ``checkpoints``.
    Each sink reads the journal with its own checkpoint, so all sinks see the same posts from the
    same offset, and the monitor and statistics never wait for the table's next write.

    Attributes:
        scorer: A lexicon, or a factory for an external scorer as accepted by ``score_with``.
        statistics: Output directory for the running statistics.
        monitor: Output directory for rows as JSON, or ``CONSOLE`` to print every row and the
            statistics, which is suitable only for low volumes.
        keep_position: Whether to also store each message's partition and offset.
        live_trigger: Trigger for the journal, monitor and statistics queries.
    """

    spark: SparkSession
    scorer: Lexicon | Callable[[], Scorer]
    table: str
    checkpoints: str
    statistics: str | None = None
    monitor: str | None = None
    keep_position: bool = False
    live_trigger: Trigger = IMMEDIATE

    def run(self, source: Source, trigger: Trigger = EVERY_MINUTE) -> None:
        """Consume a source until a query fails or, with ``AVAILABLE_NOW``, until it is drained."""
        posts_df = read_posts(self.spark, source, self.checkpoints)
        if trigger == AVAILABLE_NOW:
            self.drain(posts_df)
        else:
            await_all(self.start(posts_df, trigger))

    def start(
        self, posts_df: DataFrame, trigger: Trigger = EVERY_MINUTE
    ) -> list[StreamingQuery]:
        """Start or resume all queries on a decoded stream. ``trigger`` affects only the table."""
        journal, (*live_sinks, table_sink) = self._queries(posts_df)
        starters = [
            partial(sink, self.live_trigger) for sink in (*journal, *live_sinks)
        ]
        return _start_all([*starters, partial(table_sink, trigger)])

    def drain(self, posts_df: DataFrame) -> None:
        """Write all available data from a decoded stream to every sink, then stop."""
        for starters in self._queries(posts_df):
            await_all(
                _start_all([partial(starter, AVAILABLE_NOW) for starter in starters])
            )

    def read_table(self) -> DataFrame:
        """Read the committed rows of the table."""
        return read_stored(self.spark, self.table, self._schema())

    def read_statistics(self) -> DataFrame:
        """Read the latest published statistics."""
        return RunningStatistics(self.spark, self.statistics).read()

    def read_monitor(self) -> DataFrame:
        """Read the rows written to the monitor directory."""
        return self.spark.read.schema(f"text STRING, {schemas.SCORES}").json(
            self.monitor
        )

    def _schema(self) -> str:
        position_ddl = f"{schemas.POSITION}, " if self.keep_position else ""
        return position_ddl + schemas.SCORED_POST

    def _queries(
        self, posts_df: DataFrame
    ) -> tuple[list[_SinkStarter], list[_SinkStarter]]:
        """Return the functions that start the journal query, if any, and the sink queries."""
        is_lexicon = isinstance(self.scorer, Lexicon)
        columns = schemas.column_names(self._schema())
        add_scores = enrich if is_lexicon else score_with
        transform = RowTransform(
            lambda df: add_scores(df, self.scorer).select(columns),
            needs_batches=is_lexicon and not self.scorer.is_inline,
        )
        optional_sinks = {
            self._start_statistics: self.statistics,
            self._start_monitor: self.monitor,
        }
        sinks = [*filter(optional_sinks.get, optional_sinks), self._start_table]
        if not self._uses_journal(is_needed=len(sinks) > 1 or transform.needs_batches):
            return [], [partial(self._start_table, transform.apply(posts_df))]
        journal = StagedStream(posts_df, transform, f"{self.checkpoints}/journal")
        return [journal.start], [partial(sink, journal.stream()) for sink in sinks]

    def _uses_journal(self, is_needed: bool) -> bool:
        """Return whether to stage posts in a journal.

        The table's checkpoint holds offsets for either the journal or the source, so the choice
        cannot change after the first run.
        """
        checkpoints = Folder(self.spark, self.checkpoints)
        if checkpoints.exists("journal"):
            return True
        if is_needed and checkpoints.exists("table"):
            raise ValueError(
                f"{self.checkpoints} was begun without a journal, which a monitor, statistics or a "
                "lexicon of this size need; start with a new table and new checkpoints"
            )
        return is_needed

    def _start_table(self, scored_df: DataFrame, trigger: Trigger) -> StreamingQuery:
        return append_scored(
            scored_df, self.table, f"{self.checkpoints}/table", trigger
        )

    def _start_statistics(
        self, scored_df: DataFrame, trigger: Trigger
    ) -> StreamingQuery:
        job = RunningStatistics(
            self.spark, self.statistics, echo=self.monitor == CONSOLE
        )
        return job.start(scored_df, trigger)

    def _start_monitor(self, scored_df: DataFrame, trigger: Trigger) -> StreamingQuery:
        writer = monitor_view(scored_df).writeStream
        if self.monitor == CONSOLE:
            writer = writer.foreachBatch(_print_rows)
        else:
            writer = writer.format("json").option("path", self.monitor)
        return triggers.start(writer, f"{self.checkpoints}/monitor", trigger)


def _print_rows(batch: DataFrame, _batch_id: int) -> None:
    """Print each row as a JSON line, fetching in chunks to limit driver memory use."""
    num_partitions = max(math.ceil(batch.count() / _PRINT_CHUNK_SIZE), 1)
    for (line,) in (
        batch.select(encode_json_object(*batch.columns))
        .repartition(num_partitions)
        .toLocalIterator()
    ):
        print(line)


def _start_all(
    starters: Sequence[Callable[[], StreamingQuery]],
) -> list[StreamingQuery]:
    """Start all queries. If one fails to start, stop those already started."""
    queries = []
    with ExitStack() as on_failure:
        for starter in starters:
            queries.append(starter())
            on_failure.callback(queries[-1].stop)
        on_failure.pop_all()
    return queries
