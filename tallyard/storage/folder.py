"""Basic file operations on any Hadoop-compatible file system available to Spark."""

from collections.abc import Iterable
from urllib.parse import urlsplit
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._hadoop = self._jvm.org.apache.hadoop.fs
        self._hadoop_path = self._hadoop.Path
        self._root = self._hadoop_path(path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, name: str = ".") -> bool:
        """Return whether the directory, or the named entry in it, exists."""
        return self._files.exists(self._entry(name))

    def is_file(self) -> bool:
        """Return whether the path points to a file."""
        return self._files.isFile(self._root)

    def names(self, subdir: str = ".") -> list[str]:
        """List sorted entry names, excluding dotfiles. A missing directory gives an empty list."""
        if not self.exists(subdir):
            return []
        statuses = self._files.listStatus(self._entry(subdir))
        # Fetch all paths as one string, since a JVM call per entry is slow for large directories.
        paths = self._hadoop.FileUtil.stat2Paths(statuses)
        joined_paths = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        basenames = (path.rpartition("/")[2] for path in joined_paths.split("\0"))
        return sorted(name for name in basenames if name and not name.startswith("."))

    def holds_any(self, uris: Iterable[str]) -> bool:
        """Return whether any URI, as listed by ``DataFrame.inputFiles``, is in this directory."""
        root_uri = urlsplit(self._files.makeQualified(self._root).toUri().toString())
        return any(
            file_uri[:2] == root_uri[:2]
            and file_uri.path.startswith(f"{root_uri.path}/")
            for file_uri in map(urlsplit, uris)
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str = "") -> None:
        """Atomically create a small text file, raising if it already exists."""
        temp_path = self._entry(f".{uuid4().hex}")
        stream = self._files.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._entry(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another run")

    def remove(self, name: str = ".") -> None:
        """Delete the directory or an entry in it. Only use on paths created by the current run."""
        self._files.delete(self._entry(name), True)
        self._files.cancelDeleteOnExit(self._entry(name))

    def _entry(self, name: str):
        return self._hadoop_path(self._root, name)


class TemporaryHadoopDirectory(HadoopDirectory):
    """A new, uniquely named directory that is deleted on application exit if it still exists."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")
        self._files.mkdirs(self._root)
        self._files.deleteOnExit(self._root)
