"""Utilities for paths and small metadata files on any Hadoop-compatible file system."""

import json
import posixpath
import uuid
from typing import Any

from pyspark.sql import SparkSession


def join(base_dir: str, *parts: str) -> str:
    """Join path components onto ``base_dir``, which may be a URI."""
    return posixpath.join(str(base_dir), *parts)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path for ``path`` via the JVM, since PySpark has no API for them."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def compute_fingerprint(spark: SparkSession, pattern: str) -> str:
    """Return a fingerprint of the paths matching a glob pattern. It changes when files are added or rewritten."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = [
        (status.getPath(), status.getModificationTime())
        for status in fs.globStatus(hadoop_path) or []
    ]
    return repr(
        sorted(
            (path.toString(), mtime, fs.getContentSummary(path).getLength())
            for path, mtime in matches
        )
    )


def remove_created_dir(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only on directories that the caller created in this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


class TemporaryFolder:
    """A uniquely named temporary directory under ``parent``.

    It is deleted when the application exits or, if used as a context manager, at the end of the block.
    """

    def __init__(self, spark: SparkSession, parent: str, purpose: str):
        self.path = join(parent, f"{purpose}-{uuid.uuid4().hex}")
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, creating parent directories as needed."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, creating parent directories as needed."""
    write_bytes(spark, path, text.encode())


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file under a hidden name and rename it, so readers never see a partial write."""
    parent_dir, file_name = posixpath.split(path)
    temp_path = join(parent_dir, f"_{file_name}")
    write_text(spark, temp_path, text)
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, path)[1]):
        raise OSError(f"Could not publish {path}.")


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small JSON document."""
    write_text(spark, path, json.dumps(value, indent=1, default=str))


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
