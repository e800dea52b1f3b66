"""Stream-stream interval joins that use a watermark to evict old state."""

from collections.abc import Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, unix_micros

from topicweave.functions.times import to_micros
from topicweave.operators.joins import interval_join
from topicweave.sinks.tables import BatchTable
from topicweave.storage import folders
from topicweave.streaming.joins import JoinStateStore
from topicweave.streaming.outputs import for_each_batch
from topicweave.streaming.runner import BatchRejectedError
from topicweave.streaming.tandem import (
    union_join_sides,
    unpack_left_rows,
    unpack_right_rows,
)

# Sentinel watermarks, in microseconds, before and after any possible event time.
_START, _END = -(2**62), 2**62


class LateRowsError(BatchRejectedError):
    """Rows arrived behind the watermark, so their matches may have been evicted."""


class InputEndedError(LateRowsError):
    """Rows arrived after the input was declared to have ended."""


class _WatermarkState(NamedTuple):
    """The sequence number, micro-batch count and value of a watermark update."""

    number: int = 0
    batches: int = 0
    watermark: int = _START


class IntervalJoin:
    """A join of rows with equal `keys` whose `times` differ by at most `bound` in either direction.

    The watermark advances only once a run has caught up, so splitting a backlog into micro-batches
    never makes a row late. It is set to the slower side's maximum event time minus `lateness`.
    If `lanes` names a column on each side, such as the partition, the slowest group is used instead.
    Rows that cannot match anything at or after the watermark are skipped on read and dropped during
    compaction.

    With `timeouts`, an unmatched left row is emitted once the watermark passes its join window.
    """

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame,
        folder: str,
        *,
        keys: tuple[str, str],
        times: tuple[str, str],
        bound: timedelta,
        lateness: timedelta,
        lanes: tuple[str, str] | None = None,
        timeouts: bool = False,
    ):
        self._spark = left.sparkSession
        self._folder = folder
        self._keys = keys
        self._times = times
        self._lanes = lanes
        self._bound, self._lateness = bound, lateness
        self._both = union_join_sides(left, right)
        self._settled = self._last_settlement()

        # A pending left row can be up to one bound behind the watermark, and its match up to two.
        retention_cutoff = self.watermark - to_micros(bound) * (2 if timeouts else 1)
        retention_filter = col("micros") >= retention_cutoff
        self.history = JoinStateStore(
            self._with_micros(self._both), keys, folder, retention_filter
        )
        self._pairs = BatchTable(
            self._spark, f"{folder}/rows", self._join(left, right).schema
        )
        timeouts_table = BatchTable(self._spark, f"{folder}/timeouts", left.schema)
        self._alone = timeouts_table if timeouts else None

    @property
    def watermark(self) -> int:
        """The earliest event time, in microseconds, accepted for a new row."""
        return self._settled.watermark

    def run(self, input_ends: bool = False) -> DataFrame:
        """Join all available rows, advance the watermark, and return the `result`."""
        for_each_batch(self._both, self._folder, self.add)
        self.settle(input_ends)
        return self.result()

    def has_settled(self, batch_id: int) -> bool:
        """Return whether a micro-batch was processed before the last watermark update."""
        return batch_id < self._settled.batches

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Join a micro-batch of the unioned left and right streams and write the new matches.

        A batch with late rows raises `LateRowsError` before anything is written. It is never
        committed, so every subsequent run replays it.
        """
        if self.has_settled(batch_id):
            return
        timed_df = self._with_micros(batch_df)
        if (
            self.watermark > _START
            and not timed_df.filter(col("micros") < self.watermark).isEmpty()
        ):
            if self.watermark == _END:
                raise InputEndedError(
                    f"the input of {self._folder} has ended; use a new folder"
                )
            raise LateRowsError(
                f"rows reached {self._folder} too late; start anew with more lateness"
            )
        new_df = self.history.append(timed_df, batch_id)
        time_filter = self._in_reach_of(new_df) if batch_id else None
        with self.history.joining(batch_id):
            self._pairs.write(
                self.history.pairs_of(new_df, batch_id, self._join, time_filter),
                batch_id,
            )

    def settle(self, input_ends: bool = False) -> None:
        """Advance the watermark after catching up. `input_ends` flushes all pending rows."""
        previous = self._settled
        watermark = _END if input_ends else self._trailing_time()
        if watermark <= previous.watermark:
            return
        if self._alone:
            state_df = self.history.read()
            deadline = col("micros") + to_micros(self._bound)
            expired_df = unpack_left_rows(
                state_df.filter(deadline.between(previous.watermark, watermark - 1))
            )
            right_df = (
                unpack_right_rows(state_df)
                .select(self._keys[1], self._times[1])
                .distinct()
            )
            self._alone.write(
                self._join(expired_df, right_df, "left_anti"), previous.number
            )
        self._settled = _WatermarkState(
            previous.number + 1, self.history.batch_count(), watermark
        )
        marker_name = "_".join(map(str, self._settled))
        folders.touch(self._spark, f"{self._folder}/watermarks/{marker_name}")

    def result(self) -> DataFrame:
        """Return all matches so far, plus timed-out left rows with null right-side columns."""
        if not self._alone:
            return self._pairs.read()
        unmatched_df = self._alone.read(before=self._settled.number)
        return self._pairs.read().unionByName(unmatched_df, allowMissingColumns=True)

    def _join(self, left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        left_key, right_key = map(col, self._keys)
        return interval_join(
            left, right, left_key == right_key, self._times, self._bound, how
        )

    def _with_micros(self, union_df: DataFrame) -> DataFrame:
        return union_df.withColumn("micros", unix_micros(_coalesce_sides(self._times)))

    def _in_reach_of(self, new_df: DataFrame) -> Column:
        min_micros, max_micros = new_df.agg(F.min("micros"), F.max("micros")).first()
        if min_micros is None:
            return lit(False)
        bound_micros = to_micros(self._bound)
        return col("micros").between(
            min_micros - bound_micros, max_micros + bound_micros
        )

    def _trailing_time(self) -> int:
        partition_cols = [_coalesce_sides(self._lanes)] if self._lanes else []
        grouped = self.history.read().groupBy(
            isnull("left_row").alias("side"), *partition_cols
        )
        max_times_df = grouped.agg(F.max("micros").alias("newest"))
        slowest_micros, has_both_sides = max_times_df.agg(
            F.min("newest"), F.min("side") < F.max("side")
        ).first()
        return slowest_micros - to_micros(self._lateness) if has_both_sides else _START

    def _last_settlement(self) -> _WatermarkState:
        paths = folders.matching(self._spark, f"{self._folder}/watermarks/*")
        states = (
            _WatermarkState(*map(int, path.rpartition("/")[2].split("_")))
            for path in paths
        )
        return max(states, default=_WatermarkState())


def _coalesce_sides(column_names: Sequence[str]) -> Column:
    left_name, right_name = column_names
    return coalesce(col("left_row")[left_name], col("right_row")[right_name])
