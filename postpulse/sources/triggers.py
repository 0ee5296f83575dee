"""Triggers and helpers for starting, awaiting and stopping streaming queries."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_POLL_SECONDS = 0.5


@dataclass(frozen=True)
class Trigger:
    """The micro-batch interval in ``seconds``, or None to process all available data and stop."""

    seconds: float | None


EVERY_MINUTE = Trigger(60)
IMMEDIATE = Trigger(0)
AVAILABLE_NOW = Trigger(None)


def start(
    writer: DataStreamWriter, checkpoint_dir: str, trigger: Trigger
) -> StreamingQuery:
    """Start a streaming query, resuming from its checkpoint if one exists."""
    if trigger == AVAILABLE_NOW:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger.seconds} seconds")
    return writer.option("checkpointLocation", checkpoint_dir).start()


@contextmanager
def running(queries: Sequence[StreamingQuery]) -> Iterator[None]:
    """Stop the queries when the context exits, even on error."""
    try:
        yield
    finally:
        for query in queries:
            query.stop()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    with running(queries):
        active = list(queries)
        while active:
            active = [
                query for query in active if not query.awaitTermination(_POLL_SECONDS)
            ]
