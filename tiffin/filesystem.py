"""Helpers for small files and managed directories on any Hadoop file system configured in Spark."""

import os
import uuid
from functools import cache

from pyspark.sql import SparkSession

_ATOMIC_PUBLISH_SCHEMES = ("file", "hdfs", "webhdfs", "swebhdfs", "abfs", "abfss")


@cache
def _get_hadoop_handles(spark: SparkSession):
    """Return Hadoop's `Path` class and configuration, since PySpark has no file system API.

    Cached because resolving a JVM class searches the whole classpath.
    """
    return spark._jvm.org.apache.hadoop.fs.Path, spark._jsc.hadoopConfiguration()


def _resolve_path(spark: SparkSession, path: str):
    path_class, hadoop_conf = _get_hadoop_handles(spark)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.isFile(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = _resolve_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def supports_atomic_publish(spark: SparkSession, path: str) -> bool:
    """Return whether the file system guarantees that only one concurrent writer can publish to `path`."""
    filesystem, _ = _resolve_path(spark, path)
    return filesystem.getUri().getScheme() in _ATOMIC_PUBLISH_SCHEMES


def publish_text(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically write `text` to `path` unless it already exists. Return whether the file was created."""
    filesystem, target_path = _resolve_path(spark, path)
    temp_path = target_path.suffix(f".draft-{uuid.uuid4().hex}")
    try:
        stream = filesystem.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if filesystem.getUri().getScheme() != "file":
            return filesystem.rename(temp_path, target_path)
        # A POSIX rename overwrites an existing target, so use a hard link, which fails instead.
        os.link(temp_path.toUri().getPath(), target_path.toUri().getPath())
        return True
    except FileExistsError:
        return False
    finally:
        filesystem.delete(temp_path, False)


class ManagedDirectory:
    """A directory with a unique random name. These are the only directories this library deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"

    def remove(self) -> None:
        filesystem, hadoop_path = _resolve_path(self._spark, self.path)
        filesystem.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        filesystem, hadoop_path = _resolve_path(self._spark, self.path)
        filesystem.mkdirs(hadoop_path)
        filesystem.deleteOnExit(hadoop_path)
