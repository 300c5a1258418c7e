"""Spark session setup for the CLI, and helpers for running independent jobs concurrently."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Ledger files compress well and every cell has to be parsed, so even small files are worth
    # splitting across all cores.
    "spark.sql.files.openCostInBytes": "512k",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs repeat many small plan fragments. These options ensure each is compiled only once.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Clean up unreferenced checkpoints, which would otherwise accumulate in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Reference count and original value of each overridden option, keyed by (session, option).
_CONF_LOCK = Lock()
_CONF_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()
_ORIGINAL_CONF_VALUES: dict[tuple[SparkSession, str], str] = {}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The library works in any session and restores options it sets."""
    builder = SparkSession.builder.appName("ledgerloom")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_OPTIONS, **(options or {})}).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def session_option(spark: SparkSession, option: str, value: str) -> Iterator[None]:
    """Temporarily set a session option, restoring it when the last thread using it exits."""
    key = spark, option
    with _CONF_LOCK:
        if key not in _CONF_REF_COUNTS:
            _ORIGINAL_CONF_VALUES[key] = spark.conf.get(option)
            spark.conf.set(option, value)
        _CONF_REF_COUNTS[key] += 1
    try:
        yield
    finally:
        with _CONF_LOCK:
            _CONF_REF_COUNTS[key] -= 1
            if not _CONF_REF_COUNTS[key]:
                del _CONF_REF_COUNTS[key]
                spark.conf.set(option, _ORIGINAL_CONF_VALUES.pop(key))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so straggler tasks don't leave the cluster idle.

    Waits for all actions, then returns their results in order or raises the first failure.
    """
    inherit_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inherit_session(action))
            for action in actions
        ]
    return [future.result() for future in futures]
