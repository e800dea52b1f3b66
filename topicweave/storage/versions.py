"""Versioned writes that replace an output without deleting it.

Each write goes to a new numbered subfolder, which gets a marker file once complete. Readers use the
latest complete version, so they never see a partial write, and a retry supersedes the previous
attempt. This does not depend on atomic renames, which object stores lack.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from topicweave.storage import folders

_MARKER = "_COMPLETE"


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a path to write to, which becomes the current version if the block succeeds."""
    versions = folders.matching(spark, f"{folder}/version-*")
    path = f"{folder}/version-{parse_folder_number(versions[-1]) + 1 if versions else 1:08d}"
    yield path
    folders.touch(spark, f"{path}/{_MARKER}")


def complete_versions(spark: SparkSession, pattern: str) -> list[str]:
    """List the complete versions of every folder that matches a glob pattern, oldest first."""
    markers = folders.matching(spark, f"{pattern}/version-*/{_MARKER}")
    return [marker.removesuffix(f"/{_MARKER}") for marker in markers]


def current_version(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest complete version, or None if there is none."""
    return max(complete_versions(spark, folder), default=None)


def parse_folder_number(path: str) -> int:
    """Parse the numeric suffix of a folder name."""
    return int(path.rpartition("-")[2])


def write_version(df: DataFrame, folder: str) -> DataFrame:
    """Write a DataFrame as a new version in `folder` and read it back."""
    spark = df.sparkSession
    with new_version(spark, folder) as path:
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_once(
    spark: SparkSession, folder: str, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Return the table stored in `folder`, building it first if no complete version exists."""
    if path := current_version(spark, folder):
        return spark.read.parquet(path)
    return write_version(build_fn(), folder)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate result under `spark.checkpoint.dir` and read it back.

    That cuts its lineage in a way that survives lost executors. It also shows Spark the result's
    true size, by which Spark chooses between a broadcast and a shuffle.
    """
    spark = df.sparkSession
    path = folders.new_folder_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
