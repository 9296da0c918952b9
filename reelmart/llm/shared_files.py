"""Direct file I/O from tasks, on storage shared by all executors.

Each task attempt writes to a unique file name and emits that name as a row. Only rows from the attempt that
Spark commits reach the manifest, so orphaned files from lost executors are never read. Tasks access the
files through PyArrow, so they must be on a mounted disk, HDFS, S3 or GCS.
"""

import io
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def qualify_path(spark: SparkSession, directory: str) -> str:
    """Return the fully qualified path. Tasks would resolve a path without a scheme against their local disk."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(directory)
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toString()
    )


def as_uri(path: str) -> str:
    return quote(path, safe=":/@")


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("/"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(as_uri(path.replace("s3a://", "s3://", 1)))


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def create_file(directory: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a uniquely named file in the directory and return its path and output stream."""
    name = f"{uuid.uuid4().hex}{suffix}"
    filesystem, fs_path = _resolve_filesystem(directory.rstrip("/"))
    filesystem.create_dir(fs_path)
    return f"{directory.rstrip('/')}/{name}", filesystem.open_output_stream(
        f"{fs_path}/{name}", compression=None
    )


def write_manifest(files: DataFrame, directory: str) -> DataFrame:
    """Run the file-writing tasks, then save and return their output rows as the manifest."""
    files.write.parquet(f"{directory}/manifest")
    return files.sparkSession.read.schema(files.schema).parquet(f"{directory}/manifest")


def read_manifest(spark: SparkSession, directory: str) -> DataFrame:
    return spark.read.parquet(f"{directory}/manifest")


def list_files(spark: SparkSession, directory: str, pattern: str) -> DataFrame:
    """Recursively list the ``path`` and ``size`` of files whose names match a glob, without opening them."""
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=pattern, recursiveFileLookup=True)
        .load(directory)
    )
    return files.select("path", F.col("length").alias("size"))


class ByteRangeReader(io.RawIOBase):
    """A read-only stream over a byte range of an open file."""

    def __init__(self, file: pa.NativeFile, start: int, length: int):
        self._file = file
        self._position = start
        self._stop = start + length

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        n_bytes = min(len(buffer), self._stop - self._position)
        data = self._file.read_at(n_bytes, self._position) if n_bytes else b""
        if len(data) < n_bytes:
            raise EOFError(f"the file ends before byte {self._stop}")
        buffer[:n_bytes] = data
        self._position += n_bytes
        return n_bytes
