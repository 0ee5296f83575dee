"""SparkSession setup and library-specific tuning settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import SparkConf
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@dataclass(frozen=True)
class Setting:
    """An integer setting read from the Spark configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured for this session, or the default."""
        return int(spark.conf.get(self.key, str(self.default)))


# Size thresholds at which operators switch strategy. They affect performance, never results.
BROADCAST_BYTES = Setting("spark.postpulse.broadcastBytes", 64 * 2**20)
INLINE_BYTES = Setting("spark.postpulse.inlineBytes", 16 * 2**20)
ROWS_PER_JOIN_TASK = Setting("spark.postpulse.rowsPerJoinTask", 500_000)
REPLAY_ROWS_PER_CORE = Setting("spark.postpulse.replayRowsPerCore", 500_000)

# Bytes of training examples cached per task. Random initialization is done per task, so changing
# this changes a randomly initialized model's starting point, just as changing the core count does.
EXAMPLE_BYTES_PER_TASK = Setting("spark.postpulse.exampleBytesPerTask", 16 * 2**20)

# Tolerance for out-of-order broker timestamps. A watermarked live view treats a message as late
# if it is older, by more than this, than everything the topic held just before it arrived.
ARRIVAL_DISORDER = Setting("spark.postpulse.arrivalDisorderSeconds", 300)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a UTC session with the Spark UI disabled. Jobs also run in any other session."""
    conf = SparkConf().setAppName("postpulse").setAll([*_DEFAULTS.items()])
    conf.setAll([*(settings or {}).items()])
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override settings. Streams started in the block keep them after it exits."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
