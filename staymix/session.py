"""Spark session setup and parallelism helpers."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

INPUT_BYTES_PER_TASK = 64 * 1024 * 1024
_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
}


def build_session(
    app_name: str = "staymix",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create the Spark session. If ``master`` is omitted, it is left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def task_count(spark: SparkSession, input_bytes: int = 0) -> int:
    """Return the task count for a compute-heavy stage that AQE would coalesce into too few partitions.

    Uses one task per core, or more if the configured shuffle partitions or the input size require it.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    return max(
        spark.sparkContext.defaultParallelism,
        shuffle_partitions,
        math.ceil(input_bytes / INPUT_BYTES_PER_TASK),
    )


def get_source_bytes(rows: DataFrame) -> int:
    """Return the total size of the source files of ``rows`` without triggering a Spark job."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(index) for index in range(leaves.size()))
    return sum(
        {
            source.relation().sizeInBytes()
            for source in sources
            if source.nodeName() == "LogicalRelation"
        }
    )


def task_count_for(rows: DataFrame) -> int:
    """Return the :func:`task_count` for ``rows``, based on the size of its source files."""
    return task_count(rows.sparkSession, get_source_bytes(rows))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently to keep the cluster busy, and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
