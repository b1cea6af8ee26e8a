"""Spark session defaults and concurrent execution of independent Spark actions."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def build_session(
    app_name: str = "reelspark", settings: dict | None = None
) -> SparkSession:
    """Get or create a session with adaptive query execution, which the skew-aware joins rely on."""
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Jobs generate more classes than the default codegen cache holds, and streams reuse them.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # The JVM does not JIT-compile larger methods, so skip whole-stage codegen for those stages.
        "spark.sql.codegen.hugeMethodLimit": "8000",
        # Capturing the Python call site costs several JVM calls per column expression.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
    }
    options = defaults | (settings or {})
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


@contextmanager
def changed_settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings and restore them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently and return their results in argument order.

    This lets small jobs use the cores that large ones leave idle. The actions inherit the caller's
    job group, so cancelling the caller cancels them too.
    """
    # Each decorator holds one copy of the caller's local properties, where Spark also tracks the
    # running query. Actions sharing a decorator would overwrite each other's properties.
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
        return [future.result() for future in futures]
