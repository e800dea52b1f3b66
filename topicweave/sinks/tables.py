"""Parquet tables with exactly-once writes from `foreachBatch`.

After a failure, Spark retries a micro-batch with the same batch ID. These tables store each batch
under its ID, so a retry replaces the earlier attempt and writes are idempotent.
"""

import math
import posixpath
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from topicweave.operators.joins import null_safe_semi_join
from topicweave.storage.versions import (
    complete_versions,
    current_version,
    new_version,
    parse_folder_number,
)

RewriteFn = Callable[[DataFrame], DataFrame]


class BatchTable:
    """A table that stores each micro-batch in its own folder."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str):
        self._spark = spark
        self._folder = folder
        self._schema = schema

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch, replacing any earlier attempt, and return the stored rows."""
        with new_version(self._spark, self._folder_of(batch_id)) as path:
            df.write.parquet(path)
        return _read(self._spark, df.schema, [path])

    def path(self, batch_id: int) -> str | None:
        """Return a batch's data path, or None if it is missing, without listing other batches."""
        return current_version(self._spark, self._folder_of(batch_id))

    def paths(self, since: int = 0, before: float = math.inf) -> dict[int, str]:
        """Map each stored batch ID in [since, before) to its data path."""
        versions = complete_versions(self._spark, f"{self._folder}/batch-*")
        latest = {
            parse_folder_number(posixpath.dirname(path)): path for path in versions
        }
        return {
            batch_id: path
            for batch_id, path in latest.items()
            if since <= batch_id < before
        }

    def read(self, since: int = 0, before: float = math.inf) -> DataFrame:
        """Read the batches with IDs in [since, before). Reads all batches by default."""
        return _read(self._spark, self._schema, self.paths(since, before).values())

    def _folder_of(self, batch_id: int) -> str:
        return f"{self._folder}/batch-{batch_id:012d}"


class CompactedTable:
    """A table that compacts as it grows, so a micro-batch reads a bounded number of folders.

    Earlier batches are compacted by `fold` into at most `max_parts` parts. The number of batches
    per part depends only on the total batch count. With 16 parts, a row is rewritten about three
    times in a thousand batches and eight times in a million.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        fold: RewriteFn,
        max_parts: int = 16,
    ):
        if max_parts < 1:
            raise ValueError(f"a table needs at least one part, not {max_parts}")
        self._spark = spark
        self._schema = schema
        self._fold = fold
        self._max_parts = max_parts
        self._changes = BatchTable(spark, f"{folder}/changes", schema)
        # Compacted part n covers the batches just before n, which Spark will not retry.
        self._folds = BatchTable(spark, f"{folder}/folds", schema)

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write the next batch in sequence, compacting if needed, and return its stored rows."""
        part_length = last_part_length(batch_id, self._max_parts)
        if part_length > 1 and not self._folds.path(batch_id):
            paths = self._paths_in_use(batch_id, since=batch_id - part_length)
            self._folds.write(
                self._fold(_read(self._spark, self._schema, paths)), batch_id
            )
        return self._changes.write(df, batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its snapshot before the given batch ID."""
        return _read(self._spark, self._schema, self._paths_in_use(before))

    def batch_count(self) -> int:
        """Return the number of stored batches."""
        return max([*self._folds.paths(), max(self._changes.paths(), default=-1) + 1])

    def superseded_paths(self) -> list[str]:
        """List the paths superseded by compaction, for a retention job to delete."""
        stored_paths = {*self._changes.paths().values(), *self._folds.paths().values()}
        return sorted(stored_paths.difference(self._paths_in_use()))

    def _paths_in_use(self, before: int | None = None, since: int = 0) -> list[str]:
        """Return paths for batches in [since, before), newest first, preferring compacted parts."""
        end = self.batch_count() if before is None else before
        paths = []
        while end > since:
            part_length = last_part_length(end, self._max_parts)
            if part_length == 1 or not (path := self._folds.path(end)):
                part_length, path = 1, self._changes.path(end - 1)
            if not path:
                raise FileNotFoundError(
                    f"batch {end - 1} is missing from a table that needs it"
                )
            paths.append(path)
            end -= part_length
        return paths


class MergeTable(CompactedTable):
    """A keyed merge-on-read table that supports upserts without a full rewrite per batch.

    `fold` reduces rows to those retained for each key. It must preserve its input columns and be
    commutative and associative, like sum or max, so row order and partial aggregation do not affect
    the result. Each batch stores only its own reduced rows, which are merged on read.
    """

    def merge(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch and return its reduced rows."""
        return self.append(self._fold(df), batch_id)

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its snapshot before the given batch ID.

        `keys` holds distinct key column values. Unmatched rows are filtered out before reducing.
        """
        paths = self._paths_in_use(before)
        df = _read(self._spark, self._schema, paths)
        if keys is not None:
            # Reduce even a single part. Otherwise a downstream join would reuse this join's
            # partitioning, and Spark could not apply skew optimization to either join.
            return self._fold(null_safe_semi_join(df, keys))
        return self._fold(df) if len(paths) > 1 else df


def last_part_length(n_batches: int, max_parts: int) -> int:
    """Return the number of batches in the newest part of a table with `n_batches` batches.

    In the combinatorial number system, every number is a unique sum C(a, max_parts) +
    C(b, max_parts - 1) + ... with a > b > ..., and incrementing it only merges trailing terms.
    """
    part_length = 0
    for k in range(max_parts, 0, -1):
        if not n_batches:
            break
        n = k
        while math.comb(n + 1, k) <= n_batches:
            n += 1
        part_length = math.comb(n, k)
        n_batches -= part_length
    return part_length


def _read(
    spark: SparkSession, schema: StructType | str, paths: Collection[str]
) -> DataFrame:
    return spark.read.schema(schema).parquet(*paths)
