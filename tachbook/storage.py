"""File operations that the DataFrame API lacks, for any Hadoop file system URI."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class StoredFile(NamedTuple):
    name: str
    size_bytes: int
    modified_ms: int


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    file_system = hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    return file_system, file_system.makeQualified(hadoop_path)


def _list_entries(spark: SparkSession, folder: str):
    file_system, hadoop_path = _resolve_path(spark, folder)
    return (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else ()
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI."""
    return _resolve_path(spark, path)[1].toString()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directories, overwriting any existing file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.create(hadoop_path, True).close()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the direct children of ``folder``, or an empty list if it does not exist."""
    return [entry.getPath().getName() for entry in _list_entries(spark, folder)]


def total_bytes(spark: SparkSession, folder: str) -> int:
    file_system, hadoop_path = _resolve_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def walk(spark: SparkSession, root: str, name: str) -> Iterator[StoredFile]:
    """Recursively yield the files at or under ``root/name``, with names relative to ``root``.

    Spark's file sources skip empty files and names with a leading underscore, so they cannot list
    completion markers.
    """
    file_system, hadoop_path = _resolve_path(spark, f"{root}/{name}")
    if file_system.exists(hadoop_path):
        files = file_system.listFiles(hadoop_path, True)
        prefix = hadoop_path.toString()
        while files.hasNext():
            entry = files.next()
            suffix = entry.getPath().toString().removeprefix(prefix)
            yield StoredFile(name + suffix, entry.getLen(), entry.getModificationTime())


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary directory under ``parent`` and delete only that directory on exit."""
    file_system, hadoop_path = _resolve_path(
        spark, f"{parent}/temporary-{uuid.uuid4().hex}"
    )
    file_system.mkdirs(hadoop_path)
    try:
        yield hadoop_path.toString()
    finally:
        file_system.delete(hadoop_path, True)
