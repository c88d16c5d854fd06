"""Helpers for creating a Spark session and running independent actions concurrently."""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 8

_holders, _holders_lock = Counter(), Lock()


def get_session(
    app_name: str = "rationlens", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults; master, memory and storage are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def default_setting(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    """Set a Spark config if it has no value, and unset it again when the last overlapping context exits."""
    with _holders_lock:
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
            _holders[spark, name] += 1
        elif _holders[spark, name]:
            _holders[spark, name] += 1
        holds_reference = bool(_holders[spark, name])
    try:
        yield
    finally:
        if holds_reference:
            with _holders_lock:
                _holders[spark, name] -= 1
                if not _holders[spark, name]:
                    del _holders[spark, name]
                    spark.conf.unset(name)


def run_concurrently(
    spark: SparkSession, actions: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run independent Spark actions concurrently and return their results under the same keys.

    Fitting a model runs many short jobs in sequence, so a single fit leaves most of the cluster idle.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(action))
            for key, action in actions.items()
        }
        return {key: future.result() for key, future in futures.items()}
