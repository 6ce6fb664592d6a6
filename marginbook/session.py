"""Helpers for creating a Spark session and running independent actions concurrently."""

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# None of these options affect results, so the library also works with an externally created session.
RECOMMENDED_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Adaptive query execution regenerates the full plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
    # The jobs add no JARs, so all sessions can share one class loader and its compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    # The main job alone exceeds the default codegen cache size of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streams retain per-project totals indefinitely, so state must not be limited by heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
MAX_CONCURRENT_ACTIONS = 8


def start_session(
    name: str = "marginbook", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended options, overridden by ``options``."""
    builder = SparkSession.builder.appName(name)
    return builder.config(map={**RECOMMENDED_OPTIONS, **(options or {})}).getOrCreate()


@contextmanager
def with_option(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session option, restoring it on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value != value:
            spark.conf.set(key, previous_value)


def is_local_master(spark: SparkSession) -> bool:
    """Return whether the master is ``local``, meaning tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    Writing many small tables sequentially leaves most of a cluster idle. Worker threads
    inherit the caller's job group and scheduler pool. If one action fails, the others
    finish before its exception is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def run_once(action: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe memoized action: the first caller runs it, and the others wait for its result."""
    lock = threading.Lock()
    cached_action = cache(action)

    def get_result() -> Result:
        with lock:
            return cached_action()

    return get_result
