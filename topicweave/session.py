"""Build Spark sessions for the CLI, and inspect and tune a job's session configuration."""

import math
import re
import threading
import weakref
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

MAX_ROWS_SETTING = "spark.topicweave.maxRowsPerTask"

_ROWS_PER_TASK = 500_000
# Size of a narrow row in a compressed shuffle. It is about eight times larger in memory.
_SHUFFLED_ROW_BYTES = 16

_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_SKEW_FACTOR = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
_TASK_SIZE_RATIOS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": 0.2,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1,
}

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Beyond 2,000 shuffle partitions Spark averages block sizes, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Recording the Python call site of every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_join_locks = weakref.WeakKeyDictionary()


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's default settings, overridden by `settings`."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a shuffle.

    This is the session's shuffle partition count, capped at the core count in local mode. On a
    cluster where the count is not set explicitly, it is at least two tasks per core.
    """
    conf_key = "spark.sql.shuffle.partitions"
    cores = spark.sparkContext.defaultParallelism
    n_partitions = int(spark.conf.get(conf_key))
    if is_local_mode(spark):
        return min(n_partitions, cores)
    return (
        n_partitions if spark.conf.get(conf_key, None) else max(n_partitions, 2 * cores)
    )


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Estimate the task count needed for `n_rows` so that each task's rows fit in memory."""
    return max(
        get_shuffle_parallelism(spark), math.ceil(n_rows / _rows_per_task(spark))
    )


@contextmanager
def bounded_join_tasks(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Temporarily tune AQE to keep task size bounded for joins of up to `n_rows` rows.

    AQE sizes partitions by compressed bytes, so by default it assigns millions of narrow rows to a
    task and splits a hot key only at tens of millions. Stricter session limits are preserved.
    These settings are session-wide, so a lock serializes large joins within a session.
    """
    rows_per_task = _rows_per_task(spark)
    if n_rows <= rows_per_task:
        yield
        return
    with _join_locks.setdefault(spark, threading.RLock()):
        get_conf = spark.conf.get
        task_bytes = rows_per_task * _SHUFFLED_ROW_BYTES
        n_partitions = int(
            get_conf(_INITIAL_PARTITIONS, None)
            or get_conf("spark.sql.shuffle.partitions")
        )
        settings = {
            name: str(min(_parse_size_bytes(get_conf(name)), int(ratio * task_bytes)))
            for name, ratio in _TASK_SIZE_RATIOS.items()
        }
        settings[_INITIAL_PARTITIONS] = str(
            max(n_partitions, estimate_task_count(spark, n_rows))
        )
        settings[_SKEW_FACTOR] = str(min(float(get_conf(_SKEW_FACTOR)), 2))
        with changed_settings(spark, settings):
            yield


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Streams started in this context keep the overrides."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _parse_size_bytes(size: str) -> int:
    """Convert a Spark size string, such as `64MB`, `8m` or `100`, to bytes."""
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def _rows_per_task(spark: SparkSession) -> int:
    max_rows = int(spark.conf.get(MAX_ROWS_SETTING, None) or _ROWS_PER_TASK)
    if max_rows < 1:
        raise ValueError(f"{MAX_ROWS_SETTING} must be at least 1, not {max_rows}")
    return max_rows
