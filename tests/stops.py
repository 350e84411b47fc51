"""Fault injection helpers that simulate executor loss or a crash between write and commit."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event
from unittest.mock import patch

from hangarcast.sources import filesystem

# Spark aborts a stage after four consecutive failures.
FAILURE_COUNT = 3
SECONDS_BETWEEN_FAILURES = 0.6


class Stop(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopped_before_commit(table: str = "") -> Iterator[None]:
    """Within the block, raise `Stop` instead of committing to any table whose path starts with `table`."""
    original_publish = filesystem.publish_text

    def publish_or_raise(spark, path, text):
        if path.startswith(table):
            raise Stop(path)
        original_publish(spark, path, text)

    with patch.object(filesystem, "publish_text", publish_or_raise):
        yield


@contextmanager
def losing_executors(spark) -> Iterator[None]:
    """Within the block, simulate executor loss by removing shuffle output and cached blocks up to `FAILURE_COUNT` times."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    done = Event()

    def inject_failures() -> None:
        for _ in range(FAILURE_COUNT):
            if done.wait(SECONDS_BETWEEN_FAILURES):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(spark._jsc.getPersistentRDDs()):
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            done.set()
        future.result()
