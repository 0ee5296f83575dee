"""Basic file operations for any Hadoop-compatible file system."""

import re

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path matches literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A directory on HDFS, an object store or a local disk. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._to_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or the named entry in it, exists."""
        return self._system.exists(self._at(name))

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._system.isFile(self._at(""))

    def extent(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes for this path."""
        summary = self._system.getContentSummary(self._at(""))
        return summary.getFileCount(), summary.getLength()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        matches = self._system.globStatus(
            self._to_path(f"{escape_glob(self.path)}/{pattern}")
        )
        depth = pattern.count("/") + 1
        paths = (match.getPath().toString() for match in matches or ())
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def make_folder(self, name: str) -> None:
        """Create a subdirectory and any missing parents."""
        self._system.mkdirs(self._at(name))

    def touch(self, name: str) -> None:
        """Create an empty file, failing if it exists."""
        self._system.create(self._at(name), False).close()

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry."""
        if not self._system.rename(self._at(name), self._at(new_name)):
            raise OSError(f"could not move {name} to {new_name} in {self.path}")

    def remove(self, name: str) -> None:
        """Recursively delete a subdirectory. Jobs only pass ones they created during this run."""
        self._system.delete(self._at(name), True)
