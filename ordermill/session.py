"""Helpers to build a Spark session with the recommended settings and run independent actions concurrently."""

import re
import tempfile
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cache
from pathlib import Path
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Exceptions raised when query analysis, a job or a catalog call fails.
SPARK_ERRORS = (PySparkException, Py4JJavaError)

# Performance tuning only. Every job returns the same result in an externally built session.
RECOMMENDED_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Tables are partitioned by month; listing a few years of partitions is faster on the driver than in a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # A refresh or micro-batch compiles more plans than the default cache holds, evicting them before the next run.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("ordermill").config(
        map=RECOMMENDED_SPARK_CONF | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder that all executors can reach, from ``spark.checkpoint.dir``. The session isn't changed.

    Only a session that runs in a single process may go without the setting.
    """
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _create_local_root()


@cache
def _create_local_root() -> str:
    return f"file:{Path(tempfile.mkdtemp(prefix='ordermill-')).resolve().as_posix()}"


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run ``action`` in one thread per item so that small Spark jobs share the cluster. Intended for a few items."""
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
