"""Spark runtime helpers: session setup, shared storage and concurrent job execution."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 8

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single panel build compiles more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Recording a call site for every column expression doubles the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Reference counts for the settings applied by ``unless_set``, by session and config key.
_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_conf_lock = threading.Lock()


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Start a session with the recommended settings, overridden by ``settings``."""
    conf = SESSION_SETTINGS | (settings or {})
    return SparkSession.builder.appName("areacast").config(map=conf).getOrCreate()


@contextmanager
def unless_set(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session.

    Streams started inside the context retain them. Concurrent jobs share the session, so each
    setting is reference-counted and unset only when the last job releases it.
    """
    with _conf_lock:
        missing = {key for key in settings if spark.conf.get(key, None) is None}
        for key in missing:
            spark.conf.set(key, settings[key])
        acquired = [
            key for key in settings if key in missing or _conf_ref_counts[spark, key]
        ]
        _conf_ref_counts.update((spark, key) for key in acquired)
    try:
        yield
    finally:
        with _conf_lock:
            for key in acquired:
                _conf_ref_counts[spark, key] -= 1
                if not _conf_ref_counts[spark, key]:
                    del _conf_ref_counts[spark, key]
                    spark.conf.unset(key)


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="areacast-", ignore_cleanup_errors=True)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the application's directory under ``spark.checkpoint.dir``, shared by all executors.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or _get_local_temp_dir().name)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/scratch-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``job`` concurrently on independent items so that short stages share the cluster."""
    get_shared_dir(spark)
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}
