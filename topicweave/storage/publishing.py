"""Publish output to plain folders that any reader can load given only the path and format.

Spark writes to a hidden staging subfolder first, and the files are moved into place once complete.
"""

import hashlib
import posixpath
from collections.abc import Callable

from pyspark.sql import SparkSession

from topicweave.storage import folders
from topicweave.storage.versions import current_version, new_version

# Callback that writes rows to a new folder at the given path.
WriteFn = Callable[[str], None]

_FULL_TABLE_PREFIX = "part-whole"


def publish_batch(
    spark: SparkSession, path: str, stream_folder: str, batch_id: int, write_fn: WriteFn
) -> None:
    """Idempotently add a micro-batch's files to the folder at `path`.

    `stream_folder` holds the stream's checkpoint and distinguishes streams that share a `path`.
    """
    stream_id = hashlib.sha256(
        folders.qualify_path(spark, stream_folder).encode()
    ).hexdigest()[:16]
    staging_folder = f"{path}/_staging/{stream_id}/batch-{batch_id:012d}"
    if not (staged_path := current_version(spark, staging_folder)):
        with new_version(spark, staging_folder) as staged_path:
            write_fn(staged_path)
    _commit_staged_files(spark, staged_path, f"{path}/part-batch{batch_id}")


def publish_table(spark: SparkSession, path: str, write_fn: WriteFn) -> None:
    """Publish a full table to `path`, replacing any files from a previous call.

    Nothing is deleted: previous files are moved to the staging subfolder and marked as superseded.
    Raises `FileExistsError` if the folder contains other data files. Readers may see an incomplete
    table while files are being moved; if that step is interrupted, the next call repairs the table.
    """
    existing_files = folders.matching(spark, f"{path}/[^_.]*")
    if unexpected_files := [
        file
        for file in existing_files
        if not posixpath.basename(file).startswith(_FULL_TABLE_PREFIX)
    ]:
        raise FileExistsError(
            f"{unexpected_files[0]} is not part of an earlier export to {path}"
        )
    with new_version(spark, f"{path}/_staging") as staged_path:
        write_fn(staged_path)
    for file in existing_files:
        folders.move(
            spark, file, f"{staged_path}/_{posixpath.basename(file)}.superseded"
        )
    _commit_staged_files(spark, staged_path, f"{path}/{_FULL_TABLE_PREFIX}")


def _commit_staged_files(spark: SparkSession, staged_path: str, prefix: str) -> None:
    for file in folders.matching(spark, f"{staged_path}/part-*"):
        folders.move(
            spark, file, prefix + posixpath.basename(file).removeprefix("part")
        )
