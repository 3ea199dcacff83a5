"""Lightweight metadata operations on any file system Spark is configured for."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder identified by a Hadoop URI, such as ``hdfs://``, ``s3a://`` or a plain path."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(location)
        self._system = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._system.makeQualified(path)
        self.uri: str = self._path.toString()
        self.path: str = self._path.toUri().getPath()

    def exists(self, name: str = ".") -> bool:
        """Return whether the folder, or the named entry in it, exists."""
        return self._system.exists(self._child(name))

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._system.mkdirs(self._path)

    def last_name(self, pattern: str) -> str | None:
        """Return the last child name, in sort order, that matches a glob, or ``None``."""
        sorted_entries = self._system.globStatus(self._child(pattern))
        return sorted_entries[-1].getPath().getName() if sorted_entries else None

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of entries that match a glob. Intended for small listings."""
        entries = self._system.globStatus(self._child(pattern))
        return [entry.getPath().getName() for entry in entries]

    def size(self, name: str) -> int:
        """Return the total size of a file or folder in bytes, or 0 if it is missing."""
        if not self.exists(name):
            return 0
        return self._system.getContentSummary(self._child(name)).getLength()

    def remove(self, name: str) -> None:
        """Recursively delete an entry that the caller created."""
        self._system.delete(self._child(name), True)

    def claim(self, name: str) -> bool:
        """Create an empty marker file if absent, and return whether this call created it."""
        return self._system.createNewFile(self._child(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small file by writing to a temporary path and renaming it."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._child(name)):
            raise OSError(f"Could not create {self.uri}/{name}")

    def _child(self, name: str):
        return self._new_path(self._path, name)
