"""Tests for running Spark actions concurrently."""

from functools import partial
from threading import Barrier

from reelspark.session import run_concurrently


def test_concurrent_actions_inherit_isolated_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(3, timeout=30)

    def set_and_get_properties(name: str) -> tuple[str, str]:
        sc.setLocalProperty("action", name)
        barrier.wait()
        return sc.getLocalProperty("caller"), sc.getLocalProperty("action")

    sc.setLocalProperty("caller", "test")
    try:
        results = run_concurrently(
            spark, *(partial(set_and_get_properties, name) for name in "abc")
        )
    finally:
        sc.setLocalProperty("caller", None)
    assert results == [("test", name) for name in "abc"]
