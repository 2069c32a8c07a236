"""Lightweight metadata operations on any Spark-accessible file system, using the Hadoop FileSystem API."""

from __future__ import annotations

import uuid
from contextlib import closing

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def join_path(base_path: str, *segments: str) -> str:
    """Join path segments onto a base path or URI."""
    return "/".join([str(base_path).rstrip("/"), *segments])


class HadoopFileSystem:
    """File system client using the session's Hadoop configuration. For metadata only; use Spark for table data."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark._jvm
        self._path_class = self._hadoop("fs.Path")
        self._settings = spark._jsc.hadoopConfiguration()

    def _hadoop(self, class_name: str) -> JavaClass:
        return getattr(self._jvm, f"org.apache.hadoop.{class_name}")

    def resolve(self, path: str) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop `FileSystem` and `Path` for a path."""
        hadoop_path = self._path_class(str(path))
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self.resolve(path)
        return fs.exists(hadoop_path)

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self.resolve(path)
        fs.mkdirs(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self.resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def matches(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern, sorted by name."""
        fs, hadoop_path = self.resolve(pattern)
        return [
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
        ]

    def file_sizes(self, path: str) -> dict[str, int]:
        """Map qualified paths to byte sizes for a file or a directory's files. Empty if the path does not exist."""
        fs, hadoop_path = self.resolve(path)
        statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
        return dict(
            sorted(
                (status.getPath().toString(), status.getLen())
                for status in statuses
                if status.isFile()
            )
        )

    def last_match(self, pattern: str) -> str | None:
        """Return the last path matching a glob pattern, if any, without fetching the others from the JVM."""
        fs, hadoop_path = self.resolve(pattern)
        matches = fs.globStatus(hadoop_path)
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def read_bytes(self, path: str, length: int | None = None) -> bytes:
        """Read a small file, or the first `length` bytes of any file, decompressing based on its extension."""
        fs, hadoop_path = self.resolve(path)
        codec = self._hadoop("io.compress.CompressionCodecFactory")(
            self._settings
        ).getCodec(hadoop_path)
        raw_stream = fs.open(hadoop_path)
        with closing(
            raw_stream if codec is None else codec.createInputStream(raw_stream)
        ) as stream:
            return bytes(
                stream.readAllBytes() if length is None else stream.readNBytes(length)
            )

    def first_line(self, path: str) -> bytes:
        """Read up to the first line feed. A file with none in its first 16 MiB is rejected as non-text."""
        for length in (1 << 14, 1 << 24):
            line = self.read_bytes(path, length).partition(b"\n")[0]
            if len(line) < length:
                return line
        raise ValueError(f"The first line of {path} does not end")

    def create_once(self, path: str, text: str) -> bool:
        """Create a file atomically via rename. Return False without overwriting if it already exists."""
        fs, target_path = self.resolve(path)
        temp_path = self._path_class(
            target_path.getParent(), f".{uuid.uuid4().hex}.tmp"
        )
        with closing(fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if not fs.exists(target_path) and fs.rename(temp_path, target_path):
            return True
        if not fs.exists(target_path):
            raise OSError(f"Could not create {path}")
        return False


class TemporaryFolder:
    """A uniquely named directory, created on construction and deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = join_path(parent, f"{prefix}-{uuid.uuid4().hex}")
        self._system, self._created = HadoopFileSystem(spark).resolve(self.path)
        self._system.mkdirs(self._created)
        self._system.deleteOnExit(self._created)

    def remove(self) -> None:
        self._system.delete(self._created, True)
        self._system.cancelDeleteOnExit(self._created)
