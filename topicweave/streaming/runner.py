"""Start streaming queries from their checkpoints and wait for them to catch up."""

import threading
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from topicweave.session import changed_settings, get_shuffle_parallelism
from topicweave.storage import folders

BatchHandler = Callable[[DataFrame, int], object]

_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"

# Use RocksDB because state can outgrow the heap. Joins use one state store per task instead of
# four. Row count tracking is disabled because it requires a read before every write.
_STATE_SETTINGS = {
    _STATE_PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.join.stateFormatVersion": "3",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On local disk, the default checkpoint file manager spawns several processes per file rename.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

_POLL_SECONDS = 0.02
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class TriggerSchedule:
    """A schedule that triggers a micro-batch every `interval` for `follow_seconds`.

    The first micro-batch starts immediately and always finishes. Use `math.inf` to run indefinitely.
    """

    interval: str
    follow_seconds: float = 0


class BatchRejectedError(RuntimeError):
    """Raised when a handler rejects a micro-batch. The query stops without committing it."""


class _PausableBatchHandler:
    """Wraps a batch handler so new micro-batches can be rejected while the current one finishes."""

    def __init__(self, folder: str, handler: BatchHandler):
        self._folder, self._handle = folder, handler
        self._lock = threading.Lock()
        self._is_open, self._last_batch = True, None
        self.refusal: BatchRejectedError | None = None

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._lock:
            if not self._is_open:
                raise BatchRejectedError(
                    f"batch {batch_id} is left for the stream's next start"
                )
            self._last_batch = batch_id
        try:
            self._handle(batch_df, batch_id)
        except BatchRejectedError as error:
            self.refusal = error
            raise

    def set_open(self, is_open: bool) -> None:
        with self._lock:
            self._is_open = is_open

    def is_idle(self, spark: SparkSession) -> bool:
        commit_path = f"{self._folder}/checkpoint/commits/{self._last_batch}"
        return self._last_batch is None or folders.exists(spark, commit_path)


def run_streams(
    spark: SparkSession,
    writers: Mapping[str, DataStreamWriter],
    schedule: TriggerSchedule | None = None,
    handlers: Mapping[str, BatchHandler] | None = None,
) -> None:
    """Run streaming queries concurrently until all available input is processed.

    `writers` maps each query's folder to its writer. For writers without a sink, `handlers` maps
    the folder to a `foreachBatch` handler. Each query checkpoints to its folder and resumes from
    any existing checkpoint. If one query fails, all are stopped. A handler receives the same
    micro-batch twice only after a failure.
    """
    pausable_handlers = {
        folder: _PausableBatchHandler(folder, handler)
        for folder, handler in (handlers or {}).items()
    }
    for folder, pausable_handler in pausable_handlers.items():
        writers[folder].foreachBatch(pausable_handler)
    try:
        if schedule:
            with _start_managed_queries(
                spark, writers, processingTime=schedule.interval
            ) as queries:
                _await_deadline(queries, time.monotonic() + schedule.follow_seconds)
                _stop_between_batches(
                    spark, queries, list(map(pausable_handlers.get, writers))
                )
        # After a scheduled run, this drains the remaining input without waiting another interval.
        with _start_managed_queries(spark, writers, availableNow=True) as queries:
            for query in queries:
                query.awaitTermination()
    except StreamingQueryException:
        for pausable_handler in pausable_handlers.values():
            if pausable_handler.refusal:
                raise pausable_handler.refusal from None
        raise


def _stop_between_batches(
    spark: SparkSession,
    queries: Sequence[StreamingQuery],
    handlers: Sequence[_PausableBatchHandler | None],
) -> None:
    """Stop each query that has a handler once its in-flight micro-batch is committed."""
    for query, handler in zip(queries, handlers):
        if handler:
            handler.set_open(False)
            while query.isActive and not handler.is_idle(spark):
                time.sleep(_POLL_SECONDS)
            if not handler.is_idle(spark):
                query.awaitTermination()
            query.stop()
            handler.set_open(True)


@contextmanager
def _start_managed_queries(
    spark: SparkSession, writers: Mapping[str, DataStreamWriter], **trigger
) -> Iterator[list[StreamingQuery]]:
    queries = []
    try:
        for folder, writer in writers.items():
            writer = writer.trigger(**trigger).option(
                "checkpointLocation", f"{folder}/checkpoint"
            )
            with _query_start_lock, changed_settings(
                spark, _stream_settings(spark, folder)
            ):
                queries.append(writer.start())
        yield queries
    finally:
        for query in queries:
            query.stop()


def _await_deadline(queries: list[StreamingQuery], deadline: float) -> None:
    """Wait until the deadline has passed and every query has completed its first trigger."""
    while time.monotonic() < deadline or not all(
        map(_has_completed_first_trigger, queries)
    ):
        if any(query.awaitTermination(_POLL_SECONDS) for query in queries):
            return


def _has_completed_first_trigger(query: StreamingQuery) -> bool:
    return (
        query.status["message"].startswith("Waiting") or query.lastProgress is not None
    )


def _stream_settings(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return the settings to start a query with. Explicit session settings take precedence."""
    defaults = {}
    if spark.conf.get(_STATE_PROVIDER, None) in (
        None,
        _STATE_SETTINGS[_STATE_PROVIDER],
    ):
        defaults |= _STATE_SETTINGS
    if folders.is_on_local_disk(spark, folder):
        defaults |= _LOCAL_DISK_SETTINGS
    unset = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    return unset | {"spark.sql.shuffle.partitions": str(get_shuffle_parallelism(spark))}
