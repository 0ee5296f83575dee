"""Replay a stored log through a streaming job in arrival order."""

import math
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.session import REPLAY_ROWS_PER_CORE, SHUFFLE_PARTITIONS, session_settings
from postpulse.sources.files import Folder
from postpulse.sources.triggers import IMMEDIATE, Trigger, running
from postpulse.sources.workspace import new_scratch_path

_MIN_ROWS_PER_TASK = 10_000
_QUANTILES_PER_DELIVERY = 100


class Replay:
    """A log split by ``arrival_col`` into equal-sized batches that are fed to ``stream`` in order.

    The file source does not read in arrival order, so watermarks would drop much of a stored log.
    Larger logs are split into more batches, which keeps the job's streaming state bounded.
    """

    def __init__(self, log: DataFrame, arrival_col: str, least_deliveries: int = 2):
        self._spark = log.sparkSession
        self._folder = Folder(self._spark, new_scratch_path(self._spark, "replay"))

        arrival_micros = F.unix_micros(arrival_col)
        self._rows = log.count()
        cores = self._spark.sparkContext.defaultParallelism
        required_batches = math.ceil(
            self._rows / cores / REPLAY_ROWS_PER_CORE.of(self._spark)
        )
        self._count = max(least_deliveries, required_batches)
        quantiles = [(index + 1) / self._count for index in range(self._count)]
        accuracy = self._count * _QUANTILES_PER_DELIVERY
        [upper_bounds] = log.agg(
            F.percentile_approx(arrival_micros, quantiles, accuracy)
        ).first()
        batch_id = F.when(F.isnull(arrival_micros), 0)
        for index, upper_bound in enumerate(upper_bounds or ()):
            batch_id = batch_id.when(arrival_micros <= upper_bound, index)
        batched_log = log.withColumn("delivery", batch_id.otherwise(self._count - 1))
        # Each batch holds only part of the log, but still needs one file per core.
        rows_per_file = max(_MIN_ROWS_PER_TASK, self._rows // self._count // cores)
        writer = batched_log.write.option("maxRecordsPerFile", rows_per_file)
        writer.parquet(f"{self._folder.path}/waiting", partitionBy="delivery")

        self._folder.make_folder("arrived")
        reader = self._spark.readStream.schema(log.schema).option(
            "recursiveFileLookup", True
        )
        self.stream = reader.parquet(f"{self._folder.path}/arrived")

    def deliveries(self) -> Iterator[int]:
        """Publish batches to the stream one at a time, yielding the index of each.

        A batch is published by renaming its directory. This is atomic, regardless of file count,
        on any file system suitable for streaming checkpoints.
        """
        for index in range(self._count):
            if self._folder.exists(f"waiting/delivery={index}"):
                self._folder.move(f"waiting/delivery={index}", f"arrived/{index}")
                yield index

    def run(self, start_queries: Callable[[Trigger], Sequence[StreamingQuery]]) -> None:
        """Start the queries, process each batch as a single micro-batch, then stop them."""
        with session_settings(self._spark, {SHUFFLE_PARTITIONS: self._state_stores()}):
            queries = start_queries(IMMEDIATE)
        with running(queries):
            for _ in self.deliveries():
                for query in queries:
                    query.processAllAvailable()

    def _state_stores(self) -> int:
        """Return the number of state store partitions, reduced for small logs.

        Spark cannot coalesce these partitions, and each one writes its own files.
        """
        shuffle_partitions = int(self._spark.conf.get(SHUFFLE_PARTITIONS))
        return max(1, min(shuffle_partitions, self._rows // _MIN_ROWS_PER_TASK))
