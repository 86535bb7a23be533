"""File utilities built on the Hadoop FileSystem API, so they work with any path Spark can read."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the existing paths that match a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def has_success_marker(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the ``_SUCCESS`` marker that Spark adds after a completed write."""
    file_system, marker = resolve_hadoop_path(spark, f"{folder}/_SUCCESS")
    return file_system.exists(marker)


def write_success_marker(spark: SparkSession, folder: str) -> None:
    """Mark a multi-table directory as complete by writing the marker that ``has_success_marker`` checks."""
    file_system, marker = resolve_hadoop_path(spark, f"{folder}/_SUCCESS")
    file_system.create(marker).close()


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path, including the file system scheme."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves the same way on every node."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def file_listing(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """Fingerprint the data files under ``path`` by name, size and modification time. Return None if it is missing."""
    if not glob_paths(spark, path):
        return None
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return tuple(
        files_df.selectExpr(
            "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()
    )


def replace_folder(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> None:
    """Create or replace the directory ``path`` using ``write``. A replacement is staged until it is complete.

    The previous version is then moved to a sibling ``_replaced`` directory. Nothing is deleted.
    """
    file_system, target = resolve_hadoop_path(spark, path)
    if not file_system.exists(target):
        write(path)
        return
    parent = file_system.makeQualified(target).getParent().toString()
    version = f"{target.getName()}-{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    staging_path, backup_path = (
        resolve_hadoop_path(spark, f"{parent}/{subdir}/{version}")[1]
        for subdir in ("_staged", "_replaced")
    )
    write(staging_path.toString())
    file_system.mkdirs(backup_path.getParent())
    if not file_system.rename(target, backup_path):
        raise OSError(
            f"cannot move {path} aside; its replacement is in {staging_path.toString()}"
        )
    if not file_system.rename(staging_path, target):
        file_system.rename(backup_path, target)
        raise OSError(f"cannot move {staging_path.toString()} to {path}")


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
