"""Compaction of an archive's small files into a compressed table partitioned by day."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.functions import aggregates as agg
from postpulse.functions.clock import ingest_time, utc_day
from postpulse.functions.expressions import null_to_zero
from postpulse.sources.versions import VersionedTable


class CompactionError(RuntimeError):
    """Raised when the compacted rows do not match the source rows."""


class CompactedArchive:
    """A compacted copy of stored posts. The source is never modified."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str = schemas.SCORED_POST
    ):
        self._columns = schemas.column_names(schema)
        self._table = VersionedTable(spark, path, f"{schema}, ingest_date DATE")

    def rewrite(self, source: DataFrame, rows_per_file: int = 2_000_000) -> None:
        """Write a new snapshot, which replaces the previous one only after it has been verified.

        Rebalancing coalesces small partitions and splits skewed ones to produce evenly sized files.
        """
        expected = self._fingerprint(source)

        def verify(written: DataFrame) -> None:
            actual = self._fingerprint(written)
            if actual != expected:
                raise CompactionError(f"expected {expected}, found {actual}")

        with_ingest_date = source.withColumn(
            "ingest_date", utc_day(ingest_time("timestamp"))
        )
        self._table.write(
            with_ingest_date.hint("rebalance", "ingest_date"),
            self._table.next_version(),
            partition_by="ingest_date",
            options={"compression": "zstd", "maxRecordsPerFile": rows_per_file},
            verify=verify,
        )

    def read(self) -> DataFrame:
        """Read the latest verified snapshot."""
        return self._table.snapshot()

    def inventory(self) -> DataFrame:
        """Return row statistics and file counts per ``ingest_date``."""
        valid_timestamp = F.when(F.isnotnull("ingest_date"), F.col("timestamp"))
        return (
            self.read()
            .withColumn("file", F.xxhash64(F.input_file_name()))
            .groupBy("ingest_date")
            .agg(
                agg.count("stored_rows"),
                agg.distinct("id", "distinct_posts"),
                F.sum(null_to_zero(F.length("text"))).alias("text_chars"),
                F.min(valid_timestamp).alias("first_timestamp"),
                F.max(valid_timestamp).alias("last_timestamp"),
                agg.distinct("file", "data_files"),
            )
        )

    def _fingerprint(self, df: DataFrame) -> Row:
        """Return the row count and an order-independent checksum that detects changed rows."""
        row_hash = F.xxhash64(*self._columns, *map(F.isnull, self._columns))
        checksum = F.sum(row_hash.cast("decimal(38, 0)")).alias("checksum")
        return df.agg(agg.count("rows"), checksum).first()
