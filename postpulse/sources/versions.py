"""Versioned storage with atomic, idempotent writes."""

import logging
import uuid
from bisect import bisect_left
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postpulse.sources.files import Folder
from postpulse.sources.tables import empty_dataframe

NO_VERSION = -1
MIN_TIMESTAMP_MICROS = -(2**62)

# Nest versions to keep directory listings to about 100 entries.
_PARTITION_LEVELS = (("era", 10_000), ("span", 100), ("version", 1))
_STAGING = "_staging"
_HIGH_WATERMARK = "_clock"
_FULL_SNAPSHOT_MARKER = "_full"

_log = logging.getLogger(__name__)


def _version_subpath(version: int) -> str:
    return "/".join(f"{name}={version // size}" for name, size in _PARTITION_LEVELS)


class VersionStore:
    """A directory of numbered versions: ``era=<n / 10000>/span=<n / 100>/version=<n>``.

    Each version is staged and then renamed into place, and nothing is overwritten, so partial
    writes are never visible. Using the micro-batch or load ID as the version makes retries
    idempotent. Finding the latest version takes three small directory listings, regardless of the
    number of versions. Only a single writer is supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def has(self, version: int) -> bool:
        """Return whether the version has been committed."""
        return self._folder.exists(_version_subpath(version))

    def newest_first(self, up_to: int | None = None) -> Iterator[int]:
        """Lazily list committed versions in descending order, optionally capped at ``up_to``."""

        def walk(parent: str, depth: int) -> Iterator[int]:
            name, size = _PARTITION_LEVELS[depth]
            folders = self._folder.find(f"{parent}{name}=*")
            by_number = {int(folder.rpartition("=")[2]): folder for folder in folders}
            for number in sorted(by_number, reverse=True):
                if up_to is None or number <= up_to // size:
                    yield from (
                        walk(f"{by_number[number]}/", depth + 1)
                        if size > 1
                        else [number]
                    )

        return walk("", 0)

    def newest(self, up_to: int | None = None) -> int:
        """Return the latest version, optionally capped at ``up_to``, or ``NO_VERSION`` if none."""
        if up_to is not None and self.has(up_to):
            return up_to
        return next(self.newest_first(up_to), NO_VERSION)

    def next_version(self) -> int:
        """Return the latest committed version plus one."""
        return self.newest() + 1

    def newest_path(self) -> str:
        """Return the path of the latest version, or the root path if there are no versions."""
        version = self.newest()
        return self._folder.path + (
            f"/{_version_subpath(version)}" if version != NO_VERSION else ""
        )

    def commit(self, version: int, write_fn: Callable[[str], object]) -> bool:
        """Stage and commit a version with ``write_fn``. Return False if it already exists."""
        if self.has(version):
            _log.info("%s already has version %d", self._folder.path, version)
            return False
        staging_dir = f"{_STAGING}/{uuid.uuid4().hex}"
        write_fn(f"{self._folder.path}/{staging_dir}")
        self._move_in(staging_dir, version)
        return True

    def add(self, write_fn: Callable[[str], object]) -> str:
        """Commit the next version, e.g. a retrained model, and return its path."""
        self.commit(self.next_version(), write_fn)
        return self.newest_path()

    def _move_in(self, name: str, version: int) -> None:
        self._folder.make_folder(_version_subpath(version).rpartition("/")[0])
        self._folder.move(name, _version_subpath(version))
        _log.info("%s now has version %d", self._folder.path, version)


class VersionedTable(VersionStore):
    """A versioned Parquet table, read with ``snapshot``, ``appended`` or ``partitions``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path)
        self._spark = spark
        self._schema = schema
        self.columns = StructType.fromDDL(schema).fieldNames()

    def write(
        self,
        df: DataFrame,
        version: int,
        partition_by: str | list[str] | None = None,
        options: Mapping[str, object] | None = None,
        verify: Callable[[DataFrame], None] | None = None,
        marker: str | None = None,
    ) -> bool:
        """Commit ``df`` as the given version. Return False if the version already exists.

        Columns outside the table schema are dropped. ``verify`` receives the staged data and may
        raise to abort the commit. ``marker`` names an empty marker file to write with the data.
        """

        def write_files(path: str) -> None:
            writer = df.select(self.columns).write.options(**(options or {}))
            writer.parquet(path, partitionBy=partition_by)
            if verify:
                verify(
                    self._spark.read.schema(self._schema)
                    .parquet(path)
                    .select(self.columns)
                )
            if marker:
                Folder(self._spark, path).touch(marker)

        return self.commit(version, write_files)

    def snapshot(self, version: int | None = None) -> DataFrame:
        """Read the latest version, or the latest one at or before ``version``."""
        return self.rows_of({self.newest(version)} - {NO_VERSION})

    def rows_of(self, versions: Iterable[int], *extra_columns: str) -> DataFrame:
        """Read the given committed versions, optionally including the ``version`` column."""
        return self._read(map(_version_subpath, versions), *extra_columns)

    def appended(self, *extra_columns: str) -> DataFrame:
        """Read all versions. Spark lists the files, on the executors if there are many versions."""
        return self._read(self._folder.find("era=*"), *extra_columns)

    def partitions(
        self, column: str, values: Iterable[object] | None = None
    ) -> DataFrame:
        """Read the latest version of each partition, optionally restricted to ``values``."""
        latest_dirs = {
            name.rpartition("/")[2]: name for name in self._partition_folders(column)
        }
        selected = (
            latest_dirs if values is None else [f"{column}={value}" for value in values]
        )
        return self._read(latest_dirs[name] for name in selected if name in latest_dirs)

    def stream(self) -> DataFrame:
        """Read all versions as a stream. Each version becomes visible atomically."""
        self._folder.make_folder(_STAGING)
        reader = self._spark.readStream.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self._folder.path)

    def _partition_folders(self, column: str) -> list[str]:
        """List the partition directories in ascending version order."""
        return sorted(self._folder.find(f"era=*/*/*/{column}=*"), key=_parse_version)

    def _read(self, subpaths: Iterable[str], *extra_columns: str) -> DataFrame:
        schema = f"{self._schema}, version BIGINT"
        paths = [f"{self._folder.path}/{subpath}" for subpath in subpaths]
        if paths:
            reader = self._spark.read.schema(schema).option(
                "basePath", self._folder.path
            )
            df = reader.parquet(*paths)
        else:
            df = empty_dataframe(self._spark, schema)
        return df.select(*self.columns, *extra_columns)


def _parse_version(name: str) -> int:
    return int(name.split("/")[len(_PARTITION_LEVELS) - 1].removeprefix("version="))


def versioned_table_like(df: DataFrame, path: str) -> VersionedTable:
    """Return a versioned table at ``path`` with the same schema as ``df``."""
    return VersionedTable(df.sparkSession, path, get_schema_ddl(df))


def get_schema_ddl(df: DataFrame) -> str:
    """Return the schema of ``df`` as a DDL string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes)


def store_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the next version at ``path``, so reruns are safe, and read it back."""
    table = versioned_table_like(df, path)
    table.write(df, table.next_version())
    return table.snapshot()


class SnapshotTable(VersionedTable):
    """A table of full snapshots that retains the last ``keep`` written by this instance.

    Snapshots from other instances are never deleted. A restart needs the previous snapshot; the
    older ones give slow readers time to finish.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, keep: int = 10):
        super().__init__(spark, path, schema)
        self._keep = keep
        self._written_here: deque[int] = deque()

    def commit(self, version: int, write_fn: Callable[[str], object]) -> bool:
        if not super().commit(version, write_fn):
            return False
        self._written_here.append(version)
        if len(self._written_here) > self._keep:
            self._folder.remove(_version_subpath(self._written_here.popleft()))
        return True


class PartitionOverwriteTable(VersionedTable):
    """A table partitioned by ``column`` where each version replaces only the partitions it writes.

    A superseded partition is deleted immediately if this instance wrote it.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, column: str):
        super().__init__(spark, path, schema)
        self._column = column
        self._written_here: set[int] = set()

    def commit(self, version: int, write_fn: Callable[[str], object]) -> bool:
        if not super().commit(version, write_fn):
            return False
        self._written_here.add(version)
        for subpath in self._replaced():
            if _parse_version(subpath) in self._written_here:
                self._folder.remove(subpath)
        return True

    def leftovers(self) -> list[str]:
        """Return the paths of superseded partitions from earlier runs, which are safe to delete."""
        return [f"{self._folder.path}/{subpath}" for subpath in self._replaced()]

    def _replaced(self) -> list[str]:
        partition_dirs = self._partition_folders(self._column)
        latest_dirs = {name.rpartition("/")[2]: name for name in partition_dirs}
        return sorted(set(partition_dirs) - set(latest_dirs.values()))


class TimeIndexedTable(VersionedTable):
    """An append-only table that records a high watermark with each version.

    The high watermark is the maximum row timestamp so far, in microseconds. It never decreases, so
    readers can find the versions for a recent time range without opening any data files.
    """

    def append(self, df: DataFrame, version: int, max_timestamp: int) -> bool:
        """Commit rows whose timestamps are at most ``max_timestamp``."""
        return self.write(
            df,
            version,
            marker=f"{_HIGH_WATERMARK}{max(max_timestamp, self.clock(version - 1))}",
        )

    def adopt(self, name: str, max_timestamp: int) -> None:
        """Atomically commit the hidden subdirectory ``name`` as the next version.

        Its row timestamps must be at most ``max_timestamp``.
        """
        self._folder.make_folder(
            f"{name}/{_HIGH_WATERMARK}{max(max_timestamp, self.clock())}"
        )
        self._move_in(name, self.next_version())

    def clock(self, version: int | None = None) -> int:
        """Return the high watermark, optionally as of ``version``."""
        markers = self._folder.find(
            f"{_version_subpath(self.newest(version))}/{_HIGH_WATERMARK}*"
        )
        return max(
            (int(name.rpartition(_HIGH_WATERMARK)[2]) for name in markers),
            default=MIN_TIMESTAMP_MICROS,
        )

    def last_before(self, timestamp: int, up_to: int) -> int:
        """Return the last version, at most ``up_to``, with a high watermark below ``timestamp``."""
        return bisect_left(range(up_to + 1), timestamp, key=self.clock) - 1

    def since(self, timestamp: int, up_to: int) -> DataFrame:
        """Read the versions through ``up_to`` that may contain rows at or after ``timestamp``."""
        cutoff = self.last_before(timestamp, up_to)
        return self.rows_of(
            takewhile(lambda version: version > cutoff, self.newest_first(up_to))
        )


class UpsertTable(VersionedTable):
    """A merge-on-read table with one current row per key. Each version stores the changed rows.

    A full snapshot is written every ``full_every`` versions to limit how much history readers scan.
    A row that fails the ``is_live`` predicate is a tombstone that deletes its key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        full_every: int,
        is_live: str = "true",
    ):
        super().__init__(spark, path, schema)
        self._keys = keys
        self._full_every = full_every
        self._is_live = is_live

    def update(self, changes_df: DataFrame, version: int) -> bool:
        """Upsert changed rows as the given version. Return False if the version already exists."""
        if len(self._since_full(version - 1)) < self._full_every:
            return self.write(changes_df, version)
        versioned_df = changes_df.select(*self.columns, F.lit(version).alias("version"))
        snapshot_df = self.resolve(versioned_df.unionByName(self.history(version - 1)))
        return self.write(snapshot_df, version, marker=_FULL_SNAPSHOT_MARKER)

    def current(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        return self.resolve(self.history())

    def history(self, up_to: int | None = None) -> DataFrame:
        """Read the last full snapshot and later changes, optionally as of version ``up_to``.

        The result includes the ``version`` column.
        """
        return self.rows_of(self._since_full(up_to), "version")

    def resolve(self, history_df: DataFrame) -> DataFrame:
        """Deduplicate the history of some or all keys by latest version and drop tombstones."""
        latest = F.max_by(F.struct(*self.columns), "version").alias("newest")
        return (
            history_df.groupBy(*self._keys)
            .agg(latest)
            .select("newest.*")
            .filter(self._is_live)
        )

    def _since_full(self, up_to: int | None) -> list[int]:
        versions = []
        for version in self.newest_first(up_to):
            versions.append(version)
            if self._folder.exists(
                f"{_version_subpath(version)}/{_FULL_SNAPSHOT_MARKER}"
            ):
                break
        return versions
