"""File system operations that Spark's readers and writers do not provide."""

import time
import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession


class FileSystemClient:
    """Client for small text files and directories on the Hadoop file system containing ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self._own_folders: set[str] = set()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def size(self, uri: str) -> int:
        """Return a file's size in bytes, given a percent-encoded URI as from ``inputFiles()``."""
        return self._system.getFileStatus(self._path(unquote(uri))).getLen()

    def names(self, directory: str) -> list[str]:
        """List the entry names in a directory, or return an empty list if it does not exist."""
        entries = (
            self._system.listStatus(self._path(directory))
            if self.exists(directory)
            else []
        )
        return [entry.getPath().getName() for entry in entries]

    def read_text(self, path: str) -> str:
        """Read a small text file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Write a new file atomically, failing if another writer has already created it."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        target_path = self._path(path)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{path} was published by another writer")

    def touch(self, path: str) -> None:
        """Set a file's modification time to now, strictly later than any previous touch."""
        time.sleep(0.002)
        self._system.setTimes(self._path(path), time.time_ns() // 1_000_000, -1)

    def make_folder(self, directory: str) -> None:
        """Create a directory, failing if it already exists."""
        path = self._path(directory)
        if self._system.exists(path) or not self._system.mkdirs(path):
            raise FileExistsError(f"cannot make {directory} as a new folder")
        self._own_folders.add(directory)

    def release_folder(self, directory: str, keep: bool) -> None:
        """Keep or delete a directory created by :meth:`make_folder`. Raise for any other path."""
        self._own_folders.remove(directory)
        if not keep:
            self._system.delete(self._path(directory), True)
