"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they work on any file system that Spark can read.
"""

import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


class Location:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def child_names(self) -> list[str]:
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    @property
    def path(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    @property
    def mounted_path(self) -> str | None:
        """The local OS path if the scheme is ``file``, otherwise None."""
        scheme, _, local_path = self.path.partition(":")
        return local_path if scheme == "file" else None

    def matches(self) -> list[tuple[str, int | None]]:
        """Return (path, size) for each match of this path or glob; size is None for directories."""
        return [
            _get_path_and_size(status)
            for status in self._files.globStatus(self._path) or ()
        ]

    def children(self) -> Iterator[tuple[str, int | None]]:
        """Lazily yield (path, size) for each directory entry; size is None for directories."""
        statuses = self._files.listStatusIterator(self._path)
        while statuses.hasNext():
            yield _get_path_and_size(statuses.next())

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write(self, *contents: "bytes | Location") -> None:
        """Create this file by concatenating the given bytes and file contents, in order."""
        with closing(self._files.create(self._path, False)) as stream:
            for content in contents:
                if isinstance(content, bytes):
                    stream.write(content)
                else:
                    with closing(content._files.open(content._path)) as source:
                        source.transferTo(stream)

    def draft(self) -> "Location":
        """Return a unique temporary path in the parent directory, which is created if needed."""
        self._files.mkdirs(self._path.getParent())
        return Location(
            self._spark, f"{self.path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        )

    def publish(self, temp_file: "Location") -> None:
        """Atomically rename a completed temporary file to this path; fail if the path exists."""
        if self.exists() or not self._files.rename(temp_file._path, self._path):
            raise FileExistsError(self._path.toString())

    def publish_text(self, text: str) -> None:
        """Atomically create this file with the given text; fail if it exists."""
        temp_file = self.draft()
        temp_file.write(text.encode())
        self.publish(temp_file)


def _get_path_and_size(status) -> tuple[str, int | None]:
    return status.getPath().toString(), (
        None if status.isDirectory() else status.getLen()
    )
