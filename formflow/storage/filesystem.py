"""Access small metadata files through the same Hadoop file systems that Spark writes its tables to."""

from __future__ import annotations

import os
import uuid
import warnings
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import SparkSession

# File systems whose rename is atomic and fails if the destination exists.
_EXCLUSIVE_RENAME_SCHEMES = (
    "hdfs",
    "webhdfs",
    "viewfs",
    "abfs",
    "abfss",
    "ofs",
    "o3fs",
)


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a location."""
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    path = path_class(location)
    return path.getFileSystem(hadoop_conf), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path with its scheme, so that it resolves identically on every node."""
    filesystem, path = resolve_hadoop_path(spark, location)
    return filesystem.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    filesystem, path = resolve_hadoop_path(spark, location)
    return filesystem.exists(path)


def has_file_with_suffix(spark: SparkSession, directory: str, suffix: str) -> bool:
    """Return whether the directory exists and contains a file with the given suffix (non-recursive)."""
    filesystem, path = resolve_hadoop_path(spark, directory)
    files = filesystem.listFiles(path, False) if filesystem.exists(path) else None
    while files is not None and files.hasNext():
        if files.next().getPath().getName().endswith(suffix):
            return True
    return False


def list_names(spark: SparkSession, directory: str) -> list[str]:
    filesystem, path = resolve_hadoop_path(spark, directory)
    return sorted(status.getPath().getName() for status in filesystem.listStatus(path))


def read_text(spark: SparkSession, location: str) -> str:
    filesystem, path = resolve_hadoop_path(spark, location)
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def warn_unless_exclusive(location: str) -> None:
    """Warn if two concurrent ``create_text_file`` calls could both succeed at this qualified location."""
    if location.partition(":")[0] not in ("file", *_EXCLUSIVE_RENAME_SCHEMES):
        warnings.warn(
            f"{location} cannot keep two writers apart; run only one job at a time on it.",
            stacklevel=3,
        )


def create_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Create a text file atomically, or raise ``FileExistsError`` if it already exists."""
    filesystem, path = resolve_hadoop_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    try:
        if filesystem.getUri().getScheme() == "file":
            # Use a hard link because a local rename would overwrite an existing destination.
            os.link(
                *(
                    filesystem.makeQualified(file_path).toUri().getPath()
                    for file_path in (temp_path, path)
                )
            )
        elif filesystem.exists(path) or not filesystem.rename(temp_path, path):
            raise FileExistsError(location)
    finally:
        filesystem.delete(temp_path, False)


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext):
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()
