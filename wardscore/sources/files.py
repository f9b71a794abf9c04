"""File system utilities that use Spark's Hadoop client, so they work with any supported path scheme."""

import uuid
from collections.abc import Collection, Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class StorageUsage(NamedTuple):
    """Data file count and total size in bytes."""

    n_files: int
    n_bytes: int


def total_usage(usages: Collection[StorageUsage]) -> StorageUsage:
    return StorageUsage(
        sum(item.n_files for item in usages), sum(item.n_bytes for item in usages)
    )


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which is independent of the working directory."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as a URI, with special characters escaped."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def ensure_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder in `parent` and delete only that folder on exit."""
    folder = f"{parent}/temporary-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith("."))


def usage(spark: SparkSession, folder: str) -> StorageUsage:
    """Return the storage usage of a Spark output folder, excluding marker and checksum files."""
    file_system, hadoop_path = _resolve(spark, folder)
    statuses = file_system.listStatus(hadoop_path)
    sizes = [
        status.getLen()
        for status in statuses
        if not status.getPath().getName().startswith((".", "_"))
    ]
    return StorageUsage(len(sizes), sum(sizes))


def total_below(spark: SparkSession, path: str) -> StorageUsage:
    """Return the storage usage of all files at or under `path`, recursively."""
    file_system, hadoop_path = _resolve(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    return StorageUsage(summary.getFileCount(), summary.getLength())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Raises `OSError` if `target` already exists or the rename fails."""
    (file_system, source_path), (_, target_path) = _resolve(spark, source), _resolve(
        spark, target
    )
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"{source} could not be moved to {target}")


def merge_folder(spark: SparkSession, source: str, target: str) -> None:
    """Recursively move the contents of `source` into `target`, using as few renames as possible."""
    file_system, hadoop_path = _resolve(spark, target)
    if not file_system.isDirectory(hadoop_path):
        move(spark, source, target)
        return
    for name in list_names(spark, source):
        merge_folder(spark, f"{source}/{name}", f"{target}/{name}")


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file. Fails if the file already exists."""
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())
