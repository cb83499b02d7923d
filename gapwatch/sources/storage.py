"""Path utilities for any file system accessible to the Spark session."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession

_MAX_CONCURRENT_CALLS = 32
# With fewer calls per thread, connecting a thread to Spark costs more than the calls themselves.
_CALLS_PER_THREAD = 4


def parallel_map(func: Callable, items: Sequence) -> list:
    """Apply ``func`` to each item, using threads on larger inputs to hide file system latency."""
    num_threads = min(_MAX_CONCURRENT_CALLS, len(items) // _CALLS_PER_THREAD)
    if num_threads < 2:
        return list(map(func, items))
    with ThreadPoolExecutor(num_threads) as pool:
        return list(pool.map(func, items))


class StoragePath:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = path.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self._text)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self._text}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._file_system.isFile(self._path)

    def make_folder(self) -> None:
        """Create this directory and its parents if they are missing."""
        self._file_system.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty marker file at this path."""
        self._file_system.createNewFile(self._path)

    def names(self) -> list[str]:
        """Return this directory's entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._path)
        ]

    def visible_names(self) -> list[str]:
        """Return this directory's entry names, excluding those Spark treats as hidden."""
        return [name for name in self.names() if not name.startswith(("_", "."))]

    def data_files(self) -> list[str]:
        """Return the relative paths of a table's files, recursing into partition directories."""
        files, paths = [], self.visible_names()
        while paths:
            partition_dirs = [path for path in paths if "=" in path.rpartition("/")[2]]
            files += sorted(set(paths) - set(partition_dirs))
            listings = parallel_map(
                lambda subdir: (self / subdir).visible_names(), partition_dirs
            )
            paths = [
                f"{subdir}/{name}"
                for subdir, names in zip(partition_dirs, listings)
                for name in names
            ]
        return files

    def data_folders(self) -> list[str]:
        """Return the relative paths of the leaf partition directories that contain data files."""
        return sorted({file.rpartition("/")[0] for file in self.data_files()})

    def holds_any(self, uris: Iterable[str]) -> bool:
        """Return whether the path component of any URI is under this directory."""
        prefix = self._file_system.makeQualified(self._path).toUri().getPath() + "/"
        return any(unquote(urlsplit(uri).path).startswith(prefix) for uri in uris)

    def move_to(self, target: StoragePath) -> None:
        """Rename this file or directory, creating the target's parent directory if needed."""
        self._file_system.mkdirs(target._path.getParent())
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def remove(self) -> None:
        """Recursively delete this directory. Only use on paths the caller created in this run."""
        self._file_system.delete(self._path, True)
