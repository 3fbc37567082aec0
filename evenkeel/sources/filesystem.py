"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """An HDFS, object store or local path, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a regular file."""
        return self._fs.isFile(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, in the format Spark uses for input files."""
        return self._fs.makeQualified(self._path).toUri().toString()

    def modified_at(self) -> int:
        """Return the mtime in epoch milliseconds, or 0 if the path is missing or has no mtime."""
        return (
            self._fs.getFileStatus(self._path).getModificationTime()
            if self.exists()
            else 0
        )

    def children(self) -> dict[str, int]:
        """Map directory entry names to sizes in bytes; empty if the directory does not exist."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        return {entry.getPath().getName(): entry.getLen() for entry in entries}

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        self.publish(text.encode())

    def publish(self, content: bytes) -> None:
        """Atomically create a small file, so readers never see a partial write."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        temp_path = self._new_path(self._path.getParent(), f".draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._path):
            raise OSError(f"could not create {self._path.toString()}")

    def new_temporary_child(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self._new_path(self._path, f"{prefix}-{uuid4().hex}")
        self._fs.mkdirs(temp_dir)
        self._fs.deleteOnExit(temp_dir)
        return temp_dir.toString()

    @contextmanager
    def passing_child(self, keep_on_failure: bool = False) -> Iterator[str]:
        """Yield a new, uniquely named subdirectory that is deleted when the context exits."""
        temp_dir = self._new_path(self._path, uuid4().hex)
        self._fs.mkdirs(temp_dir)
        skip_cleanup = keep_on_failure
        try:
            yield temp_dir.toString()
            skip_cleanup = False
        finally:
            if not skip_cleanup:
                self._fs.delete(temp_dir, True)
