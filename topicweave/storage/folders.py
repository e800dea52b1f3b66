"""Helpers for the file system shared by all executors.

Paths are Hadoop path strings, so `hdfs://`, `s3a://` and local paths all work.
"""

import functools
import tempfile
import uuid

from pyspark.sql import SparkSession

from topicweave.session import is_local_mode


def new_folder_path(spark: SparkSession, label: str) -> str:
    """Name an unused folder under `spark.checkpoint.dir`."""
    return f"{_shared_root(spark)}/{label}-{uuid.uuid4().hex}"


def resolve_work_folder(spark: SparkSession, work_dir: str | None, label: str) -> str:
    """Return the folder for a job's outputs and checkpoints: `work_dir` if set, else a new path."""
    return work_dir.rstrip("/") if work_dir else new_folder_path(spark, label)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file rather than a folder."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.isFile(hadoop_path)


def is_on_local_disk(spark: SparkSession, path: str) -> bool:
    """Return whether the path resolves to the local (`file:`) file system."""
    file_system, _ = _get_fs_and_path(spark, path)
    return file_system.getUri().getScheme() == "file"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme Spark would resolve it to."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a folder's contents."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def count_files(spark: SparkSession, path: str) -> int:
    """Count the files in a folder recursively."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getFileCount()


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern, sorted by name."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    statuses = file_system.globStatus(hadoop_path) or []
    return sorted(status.getPath().toString() for status in statuses)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.createNewFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file within the same file system."""
    file_system, source_path = _get_fs_and_path(spark, source)
    if not file_system.rename(source_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"cannot move {source} to {target}")


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects, which PySpark does not wrap."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not is_local_mode(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _local_root()


@functools.cache
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="topicweave-")
