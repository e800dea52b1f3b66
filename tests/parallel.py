"""Run slow parametrized tests concurrently, since a job on tiny tables leaves most cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.java_gateway import ensure_callback_server_started
from pyspark.sql import SparkSession


@contextmanager
def cases_in_parallel(
    request: pytest.FixtureRequest, spark: SparkSession, test: Callable, check: Callable
) -> Iterator[dict[str, Future]]:
    """Submit `check(session, **params)` for each selected case of `test`; yield futures by node ID.

    Each case gets its own SparkSession to isolate temporary views and configuration.
    """
    # The first `foreachBatch` would start the callback server, but that is not thread-safe.
    ensure_callback_server_started(spark.sparkContext._gateway)
    cases = [item for item in request.session.items if item.function is test]
    pool = ThreadPoolExecutor(max_workers=4)
    try:
        yield {
            case.nodeid: pool.submit(check, spark.newSession(), **case.callspec.params)
            for case in cases
        }
    finally:
        pool.shutdown(cancel_futures=True)
