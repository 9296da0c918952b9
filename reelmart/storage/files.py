"""File listing and small text file I/O for any Hadoop-compatible file system: HDFS, object storage or local disk."""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Spark's file readers ignore names with these prefixes.
_HIDDEN_PREFIXES = ("_", ".")

_BLOCK_BYTES = 16 * 2**10


@dataclass(frozen=True, order=True)
class FileInfo:
    name: str
    path: str
    size: int
    modified: int

    @property
    def hidden(self) -> bool:
        return self.name.startswith(_HIDDEN_PREFIXES)


def _to_file_info(status) -> FileInfo:
    path = status.getPath().toString()
    return FileInfo(
        path.rpartition("/")[2], path, status.getLen(), status.getModificationTime()
    )


def read_blocks(spark: SparkSession, path: str) -> Iterator[bytes]:
    """Yield a file in blocks, decompressed based on its extension, so callers can stop reading early."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    file_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    codec = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(hadoop_conf).getCodec(file_path)
    stream = file_path.getFileSystem(hadoop_conf).open(file_path)
    try:
        stream = codec.createInputStream(stream) if codec else stream
        while block := bytes(stream.readNBytes(_BLOCK_BYTES)):
            yield block
    finally:
        stream.close()


class Folder:
    """A directory accessed through the session's Hadoop configuration. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_class(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def _entries(self):
        return self._fs.listStatus(self._root) if self._fs.exists(self._root) else []

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def total_bytes(self) -> int:
        return self._fs.getContentSummary(self._root).getLength()

    def files(self, recursive: bool = False) -> list[FileInfo]:
        """List files sorted by name, excluding those that Spark treats as hidden."""
        file_infos, pending = [], list(self._entries())
        while pending:
            status = pending.pop()
            path = status.getPath()
            if path.getName().startswith(_HIDDEN_PREFIXES):
                continue
            if status.isFile():
                file_infos.append(_to_file_info(status))
            elif recursive:
                pending.extend(self._fs.listStatus(path))
        return sorted(file_infos)

    def files_starting_with(self, prefix: str) -> list[FileInfo]:
        """List files starting with a plain (non-glob) prefix, sorted by name and including hidden files."""
        return sorted(
            _to_file_info(status)
            for status in self._fs.globStatus(self._child(f"{prefix}*")) or []
            if status.isFile()
        )

    def names(self, pattern: str) -> list[str]:
        """Return the names matching a glob pattern, in sorted order."""
        return [
            status.getPath().getName()
            for status in self._fs.globStatus(self._child(pattern)) or []
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the last name matching a glob pattern without fetching the others from the JVM."""
        matches = self._fs.globStatus(self._child(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, content: str) -> None:
        """Create a text file atomically, failing if it already exists."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another job")
